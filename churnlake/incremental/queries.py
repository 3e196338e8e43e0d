"""Entry points for running incremental jobs and history reports on a lake or a data folder.

Each job runs on a scratch copy of the table or collection it modifies and returns that copy.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.documents import as_string
from churnlake.functions.numbers import finite_or_null
from churnlake.incremental import compaction, history, merge, monthly, retention
from churnlake.incremental.changes import diff_export
from churnlake.incremental.documents import repair_labels, upsert_documents
from churnlake.incremental.full_lake import load_all_stores
from churnlake.operators.counts import churn_counts
from churnlake.operators.curation import per_contract
from churnlake.operators.documents import LABEL_FIELD, SAMPLE_FIELDS, with_fields
from churnlake.plans.lake import Lake
from churnlake.plans.layers import (
    ensure_functional_table,
    write_curated,
    write_functional,
)
from churnlake.schemas import LAYER_COLUMNS
from churnlake.sources.dataset import DatasetOrPath, open_dataset
from churnlake.sources.line_archive import LINE_KEY_COLUMNS, export_records
from churnlake.sources.scratch import materialize

MID_YEAR = datetime(2025, 7, 1)


def curated_upsert(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Upsert the updates into the curated table and return its contents.

    Each customer's latest valid update is kept, regardless of batching or arrival order.
    """
    data = open_dataset(spark, data)
    table = write_curated(Lake.scratch(spark), data.curated())
    merge.upsert_curated(table, data.updates())
    return table.read().select(*LAYER_COLUMNS, "update_id", "changed_at")


def gold_incremental_refresh(
    spark: SparkSession, data: DatasetOrPath, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Refresh the feature table in two batches, split at `cutoff`, and return its contents.

    Each refresh reads only new updates and rewrites only affected partitions. The final result
    matches a full rebuild.
    """
    data = open_dataset(spark, data)
    table = write_functional(Lake.scratch(spark), data.gold())
    merge.refresh_gold(table, data.updates(), received_before=cutoff)
    merge.refresh_gold(table, data.updates())
    return table.read()


def gold_compaction(
    spark: SparkSession,
    data: DatasetOrPath,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the feature table in batches, compact it, and return totals and file counts per partition.

    Many small files slow down later scans. Compaction merges them without changing any rows.
    """
    gold_df = materialize(open_dataset(spark, data).gold())
    table = ensure_functional_table(Lake.scratch(spark))
    for tenure_band in (
        gold_df.tenure < 12,
        gold_df.tenure.between(12, 47),
        gold_df.tenure > 47,
    ):
        table.append(gold_df.filter(tenure_band))
    files_before = compaction.compact(table, target_bytes)
    return (
        table.scan()
        .groupBy("contract")
        .agg(
            *churn_counts(),
            F.sum("tenure").alias("tenure_months"),
            per_contract(files_before).alias("files_before"),
            F.count_distinct("_metadata.file_path").alias("files_after"),
        )
    )


def document_upsert(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Upsert the exported records and return every stored document with its upsert outcome.

    Unlike a full load, an upsert preserves document keys and fields added by other writers.
    """
    data = open_dataset(spark, data)
    store = data.copy_of_collection()
    outcomes_df = upsert_documents(
        store, export_records(data.table("export_lines")), LINE_KEY_COLUMNS
    )
    output_fields = {
        **SAMPLE_FIELDS,
        **LABEL_FIELD,
        "contract": ("contract", as_string),
    }
    documents_df = with_fields(store.documents(), output_fields).join(
        outcomes_df, "doc_id", "left"
    )
    return documents_df.fillna({"outcome": "kept"}).select(
        F.when(F.col("outcome") != "inserted", F.col("doc_id")).alias("old_doc_id"),
        "outcome",
        "customerid",
        "contract",
        finite_or_null(F.col("monthlycharges")).alias("monthlycharges"),
        "label",
        "cltv",
    )


def lake_retention_purge(
    spark: SparkSession, data: DatasetOrPath, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Purge customers who churned before `cutoff` and report the deletions per store.

    They are deleted from every layer, the update feed, the history, the export and the collection,
    including earlier versions of each.
    """
    lake = Lake.scratch(spark)
    load_all_stores(lake, open_dataset(spark, data))
    return retention.purge(lake, cutoff)


def document_label_repair(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Convert labels of the wrong JSON type to numbers and return every stored document."""
    store = open_dataset(spark, data).copy_of_collection()
    repair_labels(store)
    return with_fields(store.documents(), {**SAMPLE_FIELDS, **LABEL_FIELD}).drop(
        "doc_json"
    )


def export_change_feed(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return the inserts and deletes that sync the previous CSV export with the feature table."""
    data = open_dataset(spark, data)
    return diff_export(export_records(data.table("export_lines")), data.gold())


def customer_history(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's contract, monthly charge and label.

    The other tables hold only current state. Each validity period ends where the next begins, and
    the last is open-ended.
    """
    updates_df = open_dataset(spark, data).curated_updates()
    return history.write_history(Lake.scratch(spark), updates_df).read()


def gold_as_of(
    spark: SparkSession, data: DatasetOrPath, as_of: datetime = MID_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of the feature table.

    Updates received after `as_of` are excluded even if their event time is earlier, so past reports
    are reproducible.
    """
    data = open_dataset(spark, data)
    return history.get_features_as_of(data.gold(), data.curated_updates(), as_of)


def late_arrival_restatement(
    spark: SparkSession, data: DatasetOrPath, closing_days: int = 0
) -> DataFrame:
    """Compute the churn each monthly report missed because updates arrived after its close."""
    return history.compute_restatements(
        open_dataset(spark, data).curated_updates(), closing_days
    )


def contract_transitions(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Count transitions between contracts and how often they coincide with churn."""
    return history.count_contract_transitions(
        open_dataset(spark, data).curated_updates()
    )


def monthly_churn_flow(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Compute monthly changes in the active customer base.

    New, churned and reactivated customers reconcile each month's opening and closing counts.
    """
    data = open_dataset(spark, data)
    return monthly.compute_customer_flow(data.gold(), data.curated_updates())


def monthly_revenue_bridge(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Break down monthly revenue changes into new customers, reactivations, price changes and churn."""
    data = open_dataset(spark, data)
    return monthly.compute_revenue_bridge(data.gold(), data.curated_updates())


def cohort_retention(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Compute month-by-month retention for each monthly cohort of new customers."""
    data = open_dataset(spark, data)
    return monthly.compute_cohort_retention(data.gold(), data.curated_updates())


def price_change_churn(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Compute churn rates after a decrease, no change or an increase in the monthly charge."""
    data = open_dataset(spark, data)
    return monthly.compute_churn_after_price_change(data.gold(), data.curated_updates())
