"""Lenient numeric parsing: invalid text becomes null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType

from churnlake.functions.text import is_blank

_INTEGER_PART_PATTERN = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?\.[0-9]*+\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?"
    r"|(?i:[+-]?inf(?:inity)?|nan))\s*+\z"
)
# Types that can be inferred for a string column, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def to_int(text: Column, kind: DataType | str = "int") -> Column:
    """Parse signed ASCII digits, truncating any fraction. Return null for exponents or overflow."""
    integer_part = F.substring_index(text, ".", 1).try_cast(kind)
    return F.when(text.rlike(_INTEGER_PART_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_amount_billed(text: Column) -> Column:
    """Like `to_double`, but treat blank as 0: the source leaves it blank until the first bill."""
    return F.when(is_blank(text), 0.0).otherwise(to_double(text))


def read_as(text: Column, kind: DataType) -> Column:
    """Cast text to the given type, returning null if the cast fails."""
    if isinstance(kind, IntegerType | LongType):
        return to_int(text, kind)
    if isinstance(kind, DoubleType | FloatType):
        return to_double(text).cast(kind)
    return text.try_cast(kind)


def narrowest_type(text: Column) -> Column:
    """Infer the narrowest of `INFERRED_TYPES` that fits every value, as an aggregate expression.

    Defaults to string if there are no non-null values.
    """
    integer_value = F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))
    type_index = F.coalesce(
        (~integer_value.between(-(2**31), 2**31 - 1)).cast("int"),
        F.when(to_double(text).isNotNull(), INFERRED_TYPES.index("double")),
        F.when(text.isNotNull(), INFERRED_TYPES.index("string")),
    )
    return F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.max(type_index)), F.lit("string")
    )


def is_finite(number: Column) -> Column:
    """Check whether the number is neither NaN nor infinite. Return null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(number.cast("double")) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(number), number)


def clamp(number: Column, limit: float) -> Column:
    """Clamp a non-null number between `-limit` and `limit`."""
    return F.greatest(F.least(number, F.lit(limit)), F.lit(-limit))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))
