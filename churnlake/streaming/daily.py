"""Streaming jobs that publish daily metrics.

Lateness is computed from each record's event and arrival times instead of a watermark, so the
metrics do not depend on micro-batch boundaries and the most recent days are never delayed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from churnlake.functions.numbers import total
from churnlake.functions.times import exceeds_duration, interval_to_seconds
from churnlake.operators.curation import rejection_reason, to_curated, to_gold
from churnlake.schemas import GOLD_SCHEMA, UPDATE_SCHEMA
from churnlake.sources.versions import VersionedFolder
from churnlake.streaming.arrivals import deduplicate_stream, deduplicate_updates
from churnlake.streaming.job import (
    StreamJob,
    build_append_writer,
    build_snapshot_writer,
)

ALLOWED_LAG = timedelta(days=7)


def _arrival_lag() -> Column:
    return F.col("received_at") - F.col("changed_at")


class DailyChurn(StreamJob):
    """Counts valid on-time updates and churn events by event date and contract."""

    _COUNTS = (
        "change_day date, contract string, update_count bigint, churned_updates bigint, "
        "churned_customers bigint"
    )
    _DELIVERY = ("update_id", "changed_at", "received_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = VersionedFolder(spark, self._output("counts"), self._COUNTS)

    def result(self) -> DataFrame:
        return self._counts.read()

    def set_aside(self) -> DataFrame:
        """Return valid updates excluded from the counts because they are late or lack a timestamp."""
        schema = StructType(
            [*GOLD_SCHEMA, *(UPDATE_SCHEMA[name] for name in self._DELIVERY)]
        )
        return self.spark.read.schema(schema).parquet(self._output("late"))

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = to_gold(to_curated(stream_df), keep=self._DELIVERY)
        is_on_time = exceeds_duration(_arrival_lag(), ALLOWED_LAG).eqNullSafe(False)
        on_time_df = valid_df.filter(is_on_time).withColumn(
            "change_day", F.col("changed_at").cast("date")
        )

        # Streaming does not support distinct counts, so churned customers are deduplicated
        # separately and unioned with the updates before aggregating.
        group_keys = ["change_day", "contract"]
        updates_df = deduplicate_updates(
            on_time_df.select(*group_keys, "update_id", "label")
        )
        churn_events_df = on_time_df.filter(F.col("label") == 1).select(
            *group_keys, "customerid"
        )
        churned_df = deduplicate_stream(churn_events_df, churn_events_df.columns)
        counts_df = (
            updates_df.unionByName(churned_df, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                F.count("update_id").alias("update_count"),
                total("label").alias("churned_updates"),
                F.count("customerid").alias("churned_customers"),
            )
        )
        return {
            "counts": build_snapshot_writer(counts_df, self._counts),
            "late": build_append_writer(
                deduplicate_updates(valid_df.filter(~is_on_time)), self._output("late")
            ),
        }


class QualityMonitor(StreamJob):
    """Counts replays, validation failures and late updates by arrival date."""

    _FIGURES = (
        "received_day date, row_count bigint, update_count bigint, rejected_id bigint, "
        "rejected_tenure bigint, undated bigint, late_updates bigint, max_lag_seconds bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._figures = VersionedFolder(spark, self._output("figures"), self._FIGURES)

    def result(self) -> DataFrame:
        return self._figures.read()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        received_day = F.col("received_at").cast("date").alias("received_day")
        quality_columns = [
            rejection_reason().alias("reason"),
            _arrival_lag().alias("lag"),
        ]
        updates_df = deduplicate_updates(
            stream_df.select(received_day, "update_id", *quality_columns)
        )
        # The union has one date-only row per input record, plus one detailed row per distinct update.
        is_update = F.col("update_id").isNotNull()
        is_missing_id = F.col("reason") == "null_customerid"
        metrics_df = (
            updates_df.unionByName(
                stream_df.select(received_day), allowMissingColumns=True
            )
            .groupBy("received_day")
            .agg(
                F.count_if(~is_update).alias("row_count"),
                F.count_if(is_update).alias("update_count"),
                F.count_if(is_missing_id).alias("rejected_id"),
                F.count_if(~is_missing_id).alias("rejected_tenure"),
                F.count_if(is_update & F.col("lag").isNull()).alias("undated"),
                F.count_if(exceeds_duration(F.col("lag"), ALLOWED_LAG)).alias(
                    "late_updates"
                ),
                interval_to_seconds(F.max("lag")).alias("max_lag_seconds"),
            )
        )
        return {"figures": build_snapshot_writer(metrics_df, self._figures)}
