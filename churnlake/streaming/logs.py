"""Append-only streaming jobs that write each incoming record exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from churnlake.errors import LakeError
from churnlake.models.logistic import LogisticModel
from churnlake.models.scoring import score
from churnlake.operators.curation import to_curated, to_gold, to_landing
from churnlake.plans.lake import Lake
from churnlake.quality.records import rejected_rows
from churnlake.schemas import (
    CONTRACT_PARTITION_COLUMNS,
    GOLD_SCHEMA,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
    text_schema,
)
from churnlake.sources.formats import avro
from churnlake.sources.partitions import decode_partition_values, encoded_schema
from churnlake.streaming.arrivals import deduplicate_updates
from churnlake.streaming.job import StreamJob, build_append_writer


class SourceIngest(StreamJob):
    """Appends incoming customer files to the landing table, tagging each row with its `source_file`.

    Replaces the workload and landing jobs; the curated job reads the landing table as usual.
    """

    def __init__(self, lake: Lake):
        self._table = lake.table("landing")
        # Store the checkpoint inside the layer so that a rebuild deletes it along with the table.
        super().__init__(lake.spark, f"{self._table.location}.stream")

    def result(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table.full_name)
        return self._table.read()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        landing_df = to_landing(stream_df)
        storage_format = avro(self.spark)
        self._table.declare(
            landing_df.schema, CONTRACT_PARTITION_COLUMNS, storage_format
        )
        # Readers of a file sink's output folder see only the files written by the stream.
        if self._table.scan().columns != landing_df.columns:
            raise LakeError(
                f"{self._table.full_name} holds a batch load that streaming would hide"
            )
        return {
            "landing": build_append_writer(
                landing_df,
                self._table.location,
                CONTRACT_PARTITION_COLUMNS,
                storage_format,
            )
        }


class FeatureLog(StreamJob):
    """Appends each valid update's features to a log and quarantines rejected updates."""

    _FEATURES = StructType(
        [UPDATE_SCHEMA["update_id"], UPDATE_SCHEMA["changed_at"], *GOLD_SCHEMA]
    )
    _REJECTS = StructType([*UPDATE_SCHEMA, *text_schema(["reason"])])

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(
            encoded_schema(self._FEATURES, CONTRACT_PARTITION_COLUMNS)
        )
        return decode_partition_values(reader.parquet(self._output("features")))

    def quarantine(self) -> DataFrame:
        """Return the rejected updates with their raw values and rejection reason."""
        return self.spark.read.schema(self._REJECTS).parquet(self._output("quarantine"))

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        features_df = to_gold(to_curated(stream_df), keep=UPDATE_ORDER).select(
            *self._FEATURES.names
        )
        return {
            "features": build_append_writer(
                deduplicate_updates(features_df),
                self._output("features"),
                CONTRACT_PARTITION_COLUMNS,
            ),
            "quarantine": build_append_writer(
                deduplicate_updates(rejected_rows(stream_df)),
                self._output("quarantine"),
            ),
        }


class ChurnScoring(StreamJob):
    """Scores each valid update with a saved model and appends its churn probability.

    The probability is null if the training data did not contain both classes.
    """

    _SCORES = "update_id bigint, customerid string, churn_probability double"

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self._model = LogisticModel.load(spark, model_folder)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCORES).parquet(self._output("scores"))

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        scores_df = score(to_curated(stream_df), self._model, keep=["update_id"]).drop(
            "label"
        )
        if not self._model.is_fitted:
            scores_df = scores_df.withColumn(
                "churn_probability", F.lit(None).cast("double")
            )
        return {
            "scores": build_append_writer(
                deduplicate_updates(scores_df), self._output("scores")
            )
        }
