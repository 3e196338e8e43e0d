"""JSON Lines encoding for keyed documents.

A JSON object is stored as `{"_id": key, ...its fields}`. Objects that already have an `_id`, and
text that is not a JSON object, are wrapped verbatim as `{"_text": text, "_id": key}`. This keeps
the encoding lossless and makes every line valid JSON with exactly one document key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.documents import has_field, is_json_object
from churnlake.functions.text import replace_line_breaks
from churnlake.sources.versions import UpsertFolder

KEY_FIELD = "_id"

_TEXT_FIELD = "_text"
_LEADING_KEY_PATTERN = rf'\A(\{{"{KEY_FIELD}":"(?:[^"\\]++|\\.)*+"),?'


class JsonLinesFolder(UpsertFolder):
    """A folder that stores the `line` column as text and extracts each line's `doc_id` on read."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "doc_id string, line string", "doc_id")

    def _save(self, df: DataFrame, folder: str) -> None:
        df.select("line").write.mode("append").text(folder)

    def _load(self, folder: str) -> DataFrame:
        line = F.col("value")
        return self.spark.read.text(folder).select(
            _key(line).alias("doc_id"), line.alias("line")
        )


def keyless_line(key: Column, document: Column) -> Column:
    """Encode a JSON object as a keyed line. The object must have no line breaks and no `_id`."""
    key_prefix = F.btrim(F.to_json(F.struct(key.alias(KEY_FIELD))), F.lit("}"))
    separator = F.when(document.contains('"'), ",").otherwise("")
    return F.concat(
        key_prefix, separator, F.substr(document, F.instr(document, "{") + 1)
    ).alias("line")


def object_line(key: Column, document: Column) -> Column:
    """Encode a JSON object as a keyed line. It may have an `_id` but must have no line breaks."""
    wrapped = F.when(has_field(document, KEY_FIELD), _wrap_text(key, document))
    return wrapped.otherwise(keyless_line(key, document)).alias("line")


def encode_document_line(key: Column, text: Column) -> Column:
    """Encode arbitrary document text as a keyed line."""
    # Line breaks in valid JSON only occur between tokens, so they are safe to replace.
    encoded_object = F.when(
        is_json_object(text), object_line(key, replace_line_breaks(text))
    )
    return F.coalesce(encoded_object, _wrap_text(key, text)).alias("line")


def decode_document_line(line: Column) -> Column:
    """Extract the document from a line, without its key."""
    unwrapped_text = F.get_json_object(line, f"$.{_TEXT_FIELD}")
    return F.when(_is_wrapped(line), unwrapped_text).otherwise(
        F.regexp_replace(line, _LEADING_KEY_PATTERN, "{")
    )


def _key(line: Column) -> Column:
    """Extract the document key, parsing only the leading `_id` field unless the line is wrapped."""
    key_json = F.concat(F.regexp_extract(line, _LEADING_KEY_PATTERN, 1), F.lit("}"))
    return F.get_json_object(
        F.when(_is_wrapped(line), line).otherwise(key_json), f"$.{KEY_FIELD}"
    )


def _wrap_text(key: Column, text: Column) -> Column:
    return F.to_json(F.struct(text.alias(_TEXT_FIELD), key.alias(KEY_FIELD)))


def _is_wrapped(line: Column) -> Column:
    return line.startswith(f'{{"{_TEXT_FIELD}":')
