"""Parsing and editing of schemaless JSON documents, preserving their JSON types.

`from_json` parses the string "1" and the number 1 to the same text, and `parse_json` rejects
documents with duplicate keys. As a workaround, a space is inserted after every quote before
parsing. After a closing quote it is ignored; after an opening quote it marks the value as a
string. `json_type` and the `as_` functions interpret these marked values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from churnlake.functions.evaluation import bind_once
from churnlake.schemas import text_schema

_STRING_MARKER = " "
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches JSON text up to and including the next bracket, brace or comma outside a string.
_NEXT_DELIMITER_PATTERN = (
    rf'(?s)\G(?:{_JSON_STRING_PATTERN}|[^"{{}}\[\],]++)*+[{{}}\[\],]'
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Options for converting typed rows to and from JSON: keep null fields and microsecond precision.
ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_json_object(document: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return _parse_json_object(document, StructType()).isNotNull()


def fields(document: Column, names: Sequence[str]) -> Column:
    """Return an array of the marked values of the named top-level fields, null where missing.

    Names are case-sensitive. For duplicate keys, the last value is used.
    """
    parsed = _parse_json_object(
        document, text_schema(_STRING_MARKER + name for name in names)
    )
    # Spark resolves struct fields case-insensitively, so access them by position.
    positional_names = [f"_{index}" for index in range(len(names))]
    positional_struct = parsed.cast(text_schema(positional_names))
    return bind_once(
        positional_struct,
        lambda row: F.array(*(row[name] for name in positional_names)),
    )


def members(document: Column) -> Column:
    """Return each top-level field as a marked `key` and `value`, keeping the last entry per key."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = F.array_distinct(entries["key"])
        reversed_entries = F.reverse(entries)
        last_entries = F.transform(
            keys,
            lambda key: F.get(
                reversed_entries, F.array_position(reversed_entries["key"], key) - 1
            ),
        )
        return F.when(F.size(keys) < F.size(entries), last_entries).otherwise(entries)

    parsed = _parse_json_object(document, MapType(StringType(), StringType()))
    return bind_once(F.map_entries(parsed), deduplicate_keys)


def json_type(value: Column) -> Column:
    """Return a marked value's type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return a marked value as a string, or null if it is not a JSON string."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def as_number(value: Column) -> Column:
    """Return a marked value as a double, or null if it is not a JSON number."""
    # The parser returns a number that overflows a double as "Infinity", including the quotes.
    return F.when(
        json_type(value) == "number", F.btrim(value, F.lit('"')).try_cast("double")
    )


def as_boolean(value: Column) -> Column:
    """Return a marked value as a boolean, or null if it is not a JSON boolean."""
    return F.when(value.isin("true", "false"), value == "true")


def has_field(document: Column, name: str) -> Column:
    """Check whether an object has the top-level field `name`, even if its value is null.

    `name` must not contain characters that need JSON escaping.
    """
    may_have_field = document.contains(f'"{name}"') | document.contains("\\u")
    return may_have_field & F.exists(
        _split_members(document), lambda member: _extract_member_name(member) == name
    )


def set_fields(document: Column, columns: Sequence[str]) -> Column:
    """Return the object with `columns` set as fields, followed by its other fields verbatim."""
    other_members = F.filter(
        _split_members(document),
        lambda member: ~_extract_member_name(member).isin(list(columns)),
    )
    new_members = _strip_outer_brackets(F.to_json(F.struct(*columns), ROW_JSON_OPTIONS))
    return F.concat(
        F.lit("{"), F.concat_ws(",", new_members, other_members), F.lit("}")
    )


def _parse_json_object(document: Column, schema: DataType) -> Column:
    """Mark strings and parse with `schema`; return null unless the text is one JSON object."""
    # The parser stops after the first value, so wrap the document and add an "end" sentinel,
    # which is only reached if the object has no trailing content.
    marked_json = _replace_quotes(document, '"', '"' + _STRING_MARKER)
    wrapped_json = F.concat(F.lit('{"values":['), marked_json, F.lit('],"end":""}'))
    wrapper_schema = text_schema(["end", "error"]).add("values", ArrayType(schema))

    def extract_single_value(parsed: Column) -> Column:
        is_fully_parsed = parsed["error"].isNull() & parsed["end"].isNotNull()
        return F.when(
            is_fully_parsed & (F.size(parsed["values"]) == 1),
            F.get(parsed["values"], 0),
        )

    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    return bind_once(
        F.from_json(wrapped_json, wrapper_schema, options), extract_single_value
    )


def _replace_quotes(json_text: Column, old: str, new: str) -> Column:
    """Replace string-delimiting quotes, first protecting escaped quotes as Unicode escapes."""
    for character in ("\\", '"'):
        unicode_escape = rf"\u{ord(character):04x}"
        json_text = F.replace(json_text, F.lit("\\" + character), F.lit(unicode_escape))
    return F.replace(json_text, F.lit(old), F.lit(new))


def _split_members(document: Column) -> Column:
    """Split an object into its top-level `"name": value` strings without parsing the values."""

    def update_state(state: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        token_count = state["count"] + 1
        depth_delta = (
            F.when(delimiter.isin("{", "["), 1).when(delimiter == ",", 0).otherwise(-1)
        )
        boundaries = F.when(
            (state["depth"] == 1) & (depth_delta < 1),
            F.array_append(state["ends"], token_count),
        )
        return build_state(
            token_count,
            state["depth"] + depth_delta,
            boundaries.otherwise(state["ends"]),
        )

    def build_state(token_count: Column, depth: Column, boundaries: Column) -> Column:
        return F.struct(
            token_count.alias("count"), depth.alias("depth"), boundaries.alias("ends")
        )

    def assemble_members(tokens: Column) -> Column:
        def join_token_range(start: Column, end: Column) -> Column:
            text = F.array_join(F.slice(tokens, start + 1, end - start), "")
            return bind_once(
                text, lambda member_text: F.left(member_text, F.length(member_text) - 1)
            )

        def extract_members(state: Column) -> Column:
            boundaries = state["ends"]
            return F.zip_with(
                boundaries, F.slice(boundaries, 2, F.size(boundaries)), join_token_range
            )

        return F.aggregate(
            tokens,
            build_state(F.lit(0), F.lit(0), F.lit([1])),
            update_state,
            extract_members,
        )

    tokens = F.regexp_extract_all(document, F.lit(_NEXT_DELIMITER_PATTERN), 0)
    return F.filter(
        bind_once(tokens, assemble_members), lambda text: text.contains('"')
    )


def _extract_member_name(member_text: Column) -> Column:
    json_array = F.concat(
        F.lit("["), F.regexp_extract(member_text, _JSON_STRING_PATTERN, 0), F.lit("]")
    )
    return F.coalesce(F.get_json_object(json_array, "$[0]"), F.lit(""))


def _strip_outer_brackets(json_text: Column) -> Column:
    """Remove the outer brackets or braces."""
    return F.regexp_extract(json_text, r"(?s)\A.(.*).\z", 1)
