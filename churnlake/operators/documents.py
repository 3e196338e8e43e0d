"""Extract typed columns from schemaless documents stored in a `doc_json` column."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.documents import as_number, as_string, fields
from churnlake.functions.evaluation import evaluate_once

# Maps each output column to its source document field and the parser for its JSON type.
FieldParsers = Mapping[str, tuple[str, Callable[[Column], Column]]]

ID_FIELD: FieldParsers = {"customerid": ("customerid", as_string)}
LABEL_FIELD: FieldParsers = {"label": ("label", as_number)}
SAMPLE_FIELDS: FieldParsers = {
    **ID_FIELD,
    "monthlycharges": ("monthlycharges", as_number),
    "cltv": ("CLTV", as_number),
}


def with_fields(documents_df: DataFrame, parsers: FieldParsers) -> DataFrame:
    """Add top-level `doc_json` fields as columns; null if missing or of the wrong JSON type."""
    field_names = list(dict.fromkeys(name for name, _ in parsers.values()))
    parsed_df = documents_df.withColumn(
        "_fields", evaluate_once(fields(F.col("doc_json"), field_names))
    )
    columns = {
        column: parse(F.get("_fields", field_names.index(name)))
        for column, (name, parse) in parsers.items()
    }
    return parsed_df.withColumns(columns).drop("_fields")
