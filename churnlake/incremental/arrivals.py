"""File-level checkpointing to distinguish new updates from those a job has already applied."""

import re
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-file watermark: rows received before `applied_before` have been applied; null means all rows
# have. A rewritten file gets a different version and is treated as new.
CHECKPOINT_SCHEMA = "path string, version string, applied_before timestamp_ntz"


@dataclass(frozen=True)
class UpdateBatch:
    """Pending updates and the checkpoint state after they are applied."""

    updates: DataFrame
    progress: DataFrame


def get_pending_updates(
    updates_df: DataFrame,
    checkpoint_df: DataFrame,
    received_before: datetime | None = None,
) -> UpdateBatch | None:
    """Return unapplied updates received before the cutoff, or None if no files are pending.

    Fully applied files are not opened. If `updates_df` is not a plain file scan, the checkpoint is
    ignored and all updates before the cutoff are returned, so applying them must be idempotent.
    """
    cutoff = _to_timestamp_ntz(received_before and received_before.isoformat())
    is_before_cutoff = cutoff.isNull() | _is_received_before(cutoff)
    files_df = _get_source_files(updates_df)
    if files_df is None:
        return UpdateBatch(updates_df.filter(is_before_cutoff), checkpoint_df)

    watermark = F.col("applied_before")
    is_known = F.col("is_known").isNotNull()
    file_status_df = files_df.join(
        checkpoint_df.withColumn("is_known", F.lit(True)), ["path", "version"], "left"
    )
    is_pending = ~is_known | (
        watermark.isNotNull() & (cutoff.isNull() | (watermark < cutoff))
    )
    # Collects only one path per pending file, which Spark has to list anyway.
    paths_by_watermark_df = (
        file_status_df.filter(is_pending)
        .groupBy(watermark.cast("string"))
        .agg(F.collect_list("path"))
    )
    predicates = [
        F.col("_metadata.file_path").isin(paths)
        & ~_is_received_before(_to_timestamp_ntz(applied_before))
        for applied_before, paths in paths_by_watermark_df.collect()
    ]
    if not predicates:
        return None
    new_watermark = (
        F.when(is_pending, cutoff).otherwise(watermark).alias("applied_before")
    )
    return UpdateBatch(
        updates_df.filter(reduce(or_, predicates) & is_before_cutoff),
        file_status_df.select("path", "version", new_watermark),
    )


def _to_timestamp_ntz(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _is_received_before(cutoff: Column) -> Column:
    return F.coalesce(F.col("received_at") < cutoff, F.lit(False))


def _get_source_files(df: DataFrame) -> DataFrame | None:
    """Return each input file's `path` and `version`, or None if `df` is not a plain file scan."""
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in df.inputFiles()
    ]
    if not paths or df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return None
    metadata = F.col("_metadata")
    version = F.concat_ws(
        "-", metadata.file_size, F.unix_micros(metadata.file_modification_time)
    )
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return files_df.select(metadata.file_path.alias("path"), version.alias("version"))
