"""Shared streaming infrastructure: checkpoints, state store config, triggers and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from churnlake.session import default_settings
from churnlake.sources.formats import PARQUET, StorageFormat
from churnlake.sources.partitions import encode_partition_values
from churnlake.sources.versions import VersionedFolder

# Replays and late updates can arrive at any time, so state is never evicted by a watermark. Because
# it grows with the data, it is stored on disk in RocksDB and each batch uploads only a changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that keep their outputs and checkpoints in one folder on shared storage.

    Rerunning with the same folder resumes from the checkpoints without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return one writer per output, keyed by checkpoint name."""

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Process available data and return the result, or run indefinitely if `interval` is set."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with ExitStack() as stack:
            active_queries = []
            # A query copies the session config when it starts.
            with default_settings(self.spark, _STATE_STORE_CONFIG):
                for name, writer in self._writers(stream_df).items():
                    checkpoint = f"{self.folder}/checkpoints/{name}"
                    active_queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
                    stack.callback(active_queries[-1].stop)
            # Poll the queries in turn so that a failure in any of them fails the job.
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        return self.result()

    def _output(self, name: str) -> str:
        return f"{self.folder}/{name}"


def build_append_writer(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    storage_format: StorageFormat = PARQUET,
) -> DataStreamWriter:
    """Build an append writer for Spark's file sink, whose metadata log ensures exactly-once output."""
    writer = encode_partition_values(df, partition_by).writeStream.format(
        storage_format.source
    )
    return writer.options(**storage_format.options, path=folder).partitionBy(
        *partition_by
    )


def build_snapshot_writer(
    aggregate_df: DataFrame, target: VersionedFolder
) -> DataStreamWriter:
    """Build an idempotent writer that overwrites `target` with a small aggregate after each batch."""
    writer = aggregate_df.writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _: target.replace(batch_df))
