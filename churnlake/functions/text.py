"""String helpers with ASCII-only whitespace and case handling."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all whitespace. Return null for null input."""
    return ~text.rlike(r"\S")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text for comparison."""
    return F.translate(strip(text), string.ascii_uppercase, string.ascii_lowercase)


def to_indicator(text: Column, positive_value: str) -> Column:
    """Return 1 if the text equals `positive_value`, otherwise 0 (including for null)."""
    return text.eqNullSafe(positive_value).cast("int")
