"""Export the feature table and validate the exported data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlake.errors import validate_row_count
from churnlake.functions.documents import as_number, as_string, fields, json_type
from churnlake.functions.evaluation import evaluate_once
from churnlake.operators.documents import LABEL_FIELD, SAMPLE_FIELDS, with_fields
from churnlake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from churnlake.sources.catalog import Table
from churnlake.sources.delimited import (
    TextFiles,
    read_export,
    read_inferred,
    write_export,
)
from churnlake.sources.document_store import DocumentStore

log = logging.getLogger(__name__)


def export_csv(table: Table, output_dir: str, file_count: int | None = 1) -> TextFiles:
    """Overwrite the CSV export in `output_dir`. If None, `file_count` is based on data size."""
    return write_export(table.read(), output_dir, file_count)


def load_documents(
    spark: SparkSession,
    export_files: TextFiles,
    store: DocumentStore,
    infer_schema: bool = False,
    names: Sequence[str] | None = None,
) -> int:
    """Overwrite the collection with the records of a CSV export and return the record count.

    Uses the feature table schema unless `infer_schema` is set, in which case column names come
    from `names` or, by default, the CSV header.
    """
    df = (
        read_inferred(spark, export_files, names)
        if infer_schema
        else read_export(spark, export_files)
    )
    return export_documents(df, store)


def export_documents(df: DataFrame, store: DocumentStore) -> int:
    """Overwrite the collection with one document per row; raise if the stored count differs."""
    row_count = df.count()
    log.info("sending %d records to the collection", row_count)
    store.replace(df)
    validate_row_count("the collection", row_count, store.count())
    return row_count


def check_collection(
    documents_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return one row with the total, expected and churned document counts and a sample."""
    sample = F.any_value(F.struct(*SAMPLE_FIELDS))
    summary_df = with_fields(documents_df, {**SAMPLE_FIELDS, **LABEL_FIELD}).agg(
        F.count("*").alias("total_documents"),
        F.count_if(F.col("label") == 1).alias("churned_documents"),
        sample.alias("sample"),
    )
    expected_count = (
        F.lit(None) if expected_df is None else expected_df.agg(F.count("*")).scalar()
    )
    return summary_df.withColumn(
        "expected_documents", expected_count.cast("bigint")
    ).select(
        "total_documents",
        "expected_documents",
        (F.col("total_documents") == F.col("expected_documents")).alias("counts_match"),
        "churned_documents",
        *(F.col("sample")[name].alias(f"sample_{name}") for name in SAMPLE_FIELDS),
    )


def extract_stored_features(documents_df: DataFrame) -> DataFrame:
    """Extract each document's ten feature fields and list their value types in `field_types`.

    NaN and infinities are serialized as JSON strings. They are treated as decimals if the field
    contains no other string value in any document.
    """
    raw_fields = fields(F.col("doc_json"), GOLD_COLUMNS)
    parsed_df = documents_df.select(evaluate_once(raw_fields).alias("fields"))
    values = [F.get("fields", index) for index in range(len(GOLD_COLUMNS))]
    non_finite_flags = [
        as_string(value).isin("NaN", "Infinity", "-Infinity") for value in values
    ]
    text_flags = parsed_df.agg(
        *(F.bool_or(~is_non_finite) for is_non_finite in non_finite_flags)
    ).first()

    feature_columns, field_types = [], []
    for name, value, is_non_finite, is_text in zip(
        GOLD_COLUMNS, values, non_finite_flags, text_flags
    ):
        number = F.when(
            is_non_finite & F.lit(not is_text), as_string(value).try_cast("double")
        )
        number = number.otherwise(as_number(value))
        is_numeric = GOLD_SCHEMA[name].dataType != StringType()
        feature_columns.append(
            (number if is_numeric else F.coalesce(as_string(value), value)).alias(name)
        )
        field_types.append(
            F.when(value.rlike(r"\A-?[0-9]+\z"), "integer")
            .when(number.isNotNull(), "decimal")
            .otherwise(json_type(value))
        )
    return parsed_df.select(
        *feature_columns, F.concat_ws(",", *field_types).alias("field_types")
    )
