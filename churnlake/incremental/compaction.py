"""Compaction of the small files that repeated loads leave in a table partitioned by contract."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.curation import per_contract
from churnlake.sources.catalog import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the data file count, size in bytes and row count of each partition."""
    df = table.scan()
    file_stats_df = df.groupBy(
        "contract", "_metadata.file_path", "_metadata.file_size"
    ).count()
    return file_stats_df.groupBy("contract").agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str | None, int]:
    """Rewrite each partition whose file count differs from its target.

    Each new file is written by a separate task, so large partitions are distributed across the
    cluster. The new files are committed together, only after their row count is validated.
    Returns the file count of every partition before compaction.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    # Collects only one row per partition, which the catalog has to hold anyway.
    partitions = get_partition_file_stats(table).collect()
    target_file_counts = {
        p.contract: math.ceil(p.bytes / target_bytes) for p in partitions
    }
    to_rewrite = [p for p in partitions if p.files != target_file_counts[p.contract]]
    if to_rewrite:
        file_counts = {p.contract: target_file_counts[p.contract] for p in to_rewrite}
        repartitioned_df = _repartition_by_file_count(
            table.scan(file_counts), file_counts
        )
        expected_rows = sum(p.rows for p in to_rewrite)
        table.swap_partitions(
            file_counts, repartitioned_df, expected_rows=expected_rows
        )
    return {p.contract: p.files for p in partitions}


def _repartition_by_file_count(
    df: DataFrame, file_counts: dict[str | None, int]
) -> DataFrame:
    """Distribute the rows of each listed table partition evenly, with one task per output file."""
    task_offsets, num_tasks = {}, 0
    for contract, file_count in file_counts.items():
        task_offsets[contract] = num_tasks
        num_tasks += file_count
    # Hashing the file path and row index spreads even identical rows and is stable across retries.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    task_id = per_contract(task_offsets) + F.pmod(
        position_hash, per_contract(file_counts)
    )
    assigned_df = df.withColumn("task", task_id.cast("int"))
    return assigned_df.repartitionById(num_tasks, "task").drop("task")
