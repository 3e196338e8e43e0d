"""Entry points for running the data quality reports on a lake or a data folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from churnlake.plans.lake import Lake
from churnlake.plans.layers import write_curated
from churnlake.plans.run import LakeRun
from churnlake.quality import (
    documents,
    reconcile,
    record_schemas,
    records,
    source_files,
    values,
)
from churnlake.quality.repairs import to_repaired
from churnlake.schemas import HEADER_ALIASES
from churnlake.sources.dataset import DatasetOrPath, open_dataset
from churnlake.sources.delimited import read_export_text
from churnlake.sources.line_archive import export_records
from churnlake.sources.scratch import create_scratch_folder


def source_line_quarantine(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Quarantine and return source lines that the load would pad, truncate or misread as data."""
    lines_df = open_dataset(spark, data).table("source_lines")
    return source_files.quarantine_lines(
        lines_df, f"{create_scratch_folder(spark, 'quarantine')}/lines"
    )


def source_header_check(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Compare each source file's header with the expected columns."""
    return source_files.check_headers(open_dataset(spark, data).table("source_lines"))


def source_file_faults(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Compare each source file's fault rate with that of the other files."""
    return source_files.summarise_file_faults(
        open_dataset(spark, data).table("source_lines")
    )


def source_records_by_header(
    spark: SparkSession,
    data: DatasetOrPath,
    aliases: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Parse source records, mapping fields by each file's header instead of by position."""
    return source_files.parse_records_by_header(
        open_dataset(spark, data).table("source_lines"), aliases
    )


def column_profile(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Profile each column of the customer extract.

    Run this first on a new batch to spot missing, inconsistently spelled or oversized values.
    """
    return values.profile_columns(open_dataset(spark, data).raw())


def cast_loss_report(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Report data loss from casting each numeric column of the customer extract.

    The casts never raise, so these losses are only visible in this report.
    """
    return values.count_cast_losses(open_dataset(spark, data).raw())


def flag_coercion_report(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Report unexpected curated values that the binary features coerce to 0.

    Values marked `near_positive` were probably meant to be 1, and bias the features downwards.
    """
    return values.find_flag_coercions(open_dataset(spark, data).curated())


def csv_schema_inference(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Infer the type of each column in the CSV export from all of its values.

    A single nonconforming value widens the column type, so the document load uses an explicit schema.
    """
    return values.infer_column_types(
        read_export_text(spark, open_dataset(spark, data).export_files())
    )


def schema_violation_report(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Count the customer extract rows that each record schema would reject, per field.

    Run this before adopting a stricter schema to assess the impact of enforcing it.
    """
    data = open_dataset(spark, data)
    return record_schemas.count_schema_violations(
        data.raw(), data.table("record_schemas")
    )


def curated_quarantine(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Quarantine and return rows that fail the quality rules, with their rejection reason.

    Raw values are preserved so that they can be corrected upstream and resent.
    """
    raw_df = open_dataset(spark, data).raw()
    return records.curate_with_quarantine(Lake.scratch(spark), raw_df).read()


def curated_load_repaired(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Normalize categorical and numeric strings, then write and return the curated table."""
    return write_curated(
        Lake.scratch(spark), to_repaired(open_dataset(spark, data).raw())
    ).read()


def duplicate_customer_report(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Report duplicate customer ids in the curated table.

    Loads do not deduplicate, so reports overcount these ids. A `version_count` of 1 means exact
    duplicates.
    """
    return records.find_duplicate_customers(open_dataset(spark, data).curated())


def customer_id_variants(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Report accounts with multiple id variants across the curated table and the updates."""
    data = open_dataset(spark, data)
    return records.find_id_variants(data.curated(), data.curated_updates())


def cross_field_check(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Report curated customers with inconsistent services or charges.

    Each value is valid by itself, so no load rule catches these rows.
    """
    return records.find_consistency_violations(open_dataset(spark, data).curated())


def layer_count_reconcile(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Load the four layers and reconcile their row counts per contract.

    A contract that is not `balanced` has lost or gained rows that no rule accounts for.
    """
    lake = Lake.scratch(spark)
    LakeRun(lake, open_dataset(spark, data).source_files()).start(until="functional")
    return reconcile.reconcile_layer_counts(lake)


def document_field_census(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Profile the fields and JSON types in the document collection.

    The collection enforces no schema, so this shows which fields and types consumers can rely on.
    """
    return documents.profile_document_fields(
        open_dataset(spark, data).table("churn_documents")
    )


def store_export_diff(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Report per-customer mismatches between the CSV export and the document collection."""
    data = open_dataset(spark, data)
    export_df = export_records(data.table("export_lines"))
    return documents.diff_export_and_documents(export_df, data.table("churn_documents"))
