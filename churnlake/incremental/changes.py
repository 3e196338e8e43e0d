"""Row-level diffs that bring consumers of a previous export up to date without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.schemas import GOLD_COLUMNS
from churnlake.sources.delimited import normalize_for_export


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with the net change in `copies` (negative for removals)."""
    removed_df = before_df.withColumn("copies", F.lit(-1))
    added_df = after_df.withColumn("copies", F.lit(1))
    net_changes_df = (
        removed_df.unionByName(added_df)
        .groupBy(*after_df.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return net_changes_df.filter(F.col("copies") != 0)


def diff_export(exported_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return the row-level diff from a previous export to a fresh export of `gold_df`."""
    return diff_rows(exported_df.select(*GOLD_COLUMNS), normalize_for_export(gold_df))
