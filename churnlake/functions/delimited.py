"""Parsing and validation of delimited lines with any number of fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^|"]*+)'
_VALID_LINE_PATTERN = rf"(?s)\A{_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*+\z"


def has_malformed_quotes(line: Column) -> Column:
    """Check for an unclosed quote, text after a closing quote, or a quote in an unquoted field."""
    return line.contains('"') & ~line.rlike(_VALID_LINE_PATTERN)


def split_fields(line: Column, separator: str = "|") -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside them."""
    field_pattern = rf"(?s)\G({_QUOTED_FIELD_PATTERN}|[^{separator}]*+)\{separator}"
    return F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(field_pattern))


def parse_field_values(
    line: Column, separator: str, num_fields: int, null_value: str
) -> Column:
    """Parse the values of the first `num_fields` fields.

    Enclosing quotes are removed; inside them, a backslash escapes a quote or a backslash. A field
    is null if it is empty and unquoted, or if it equals `null_value`, quoted or not.
    """

    def parse_unquoted_field(field: Column) -> Column:
        return F.when(~field.isin("", null_value), field)

    def parse_field(field: Column) -> Column:
        unescaped = F.regexp_replace(
            field.substr(F.lit(2), F.length(field) - 2), r'\\(["\\])', "$1"
        )
        is_quoted = field.startswith('"') & field.rlike(
            rf"(?s)\A{_QUOTED_FIELD_PATTERN}\z"
        )
        return F.when(is_quoted, F.when(unescaped != null_value, unescaped)).otherwise(
            parse_unquoted_field(field)
        )

    split_values = F.transform(
        F.split(line, "\\" + separator, num_fields + 1), parse_unquoted_field
    )
    quote_aware_values = F.transform(
        F.slice(split_fields(line, separator), 1, num_fields), parse_field
    )
    return F.when(line.contains('"'), quote_aware_values).otherwise(
        F.slice(split_values, 1, num_fields)
    )


def field_count(line: Column) -> Column:
    """Count the fields in a line. Most lines have no quotes, so counting pipes is the fast path."""
    pipe_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("|")))
    return F.when(line.contains('"'), F.size(split_fields(line))).otherwise(
        pipe_count + 1
    )
