"""Streaming file sources and deduplication helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from churnlake.schemas import SOURCE_HEADER, UPDATE_SCHEMA
from churnlake.sources.delimited import TextFiles, read_file_lines, split_lines
from churnlake.sources.formats import PIPE_DIALECT

# A backlog is processed in micro-batches of about this size, each committed separately.
BATCH_BYTES = 64 * 1024**3


def read_source_stream(
    spark: SparkSession, files: TextFiles, files_per_batch: int | None = None
) -> DataFrame:
    """Stream customer records recursively from a folder, with `source_file` as the first column."""
    lines_df = read_file_lines(_reader(spark, files_per_batch), files)
    return split_lines(lines_df, SOURCE_HEADER, PIPE_DIALECT, keep=["source_file"])


def read_update_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw, string-typed updates from Parquet files under a folder (recursively) or glob."""
    return _reader(spark, files_per_batch).schema(UPDATE_SCHEMA).parquet(path)


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate by `update_id`, regardless of how late a replay arrives."""
    return deduplicate_stream(updates_df, ["update_id"])


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row seen for each key. Only the keys are stored in state.

    Streaming `dropDuplicates` shuffles every row, so a heavily duplicated key would cause skew.
    Each task therefore deduplicates its Arrow batches before the shuffle.
    """

    def drop_local_duplicates(batches):
        for batch in batches:
            is_duplicate = (
                batch.select(keys).to_pandas(integer_object_nulls=True).duplicated()
            )
            yield batch.filter(~is_duplicate.to_numpy())

    return df.mapInArrow(drop_local_duplicates, df.schema).dropDuplicates(keys)


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", files_per_batch)
