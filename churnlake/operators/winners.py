"""Select the first, last or top N rows per key.

Each task keeps only its top rows per key before the shuffle, so a hot key costs no more than any
other. Selecting a single row is an aggregation and also works on streams.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.schemas import UPDATE_ORDER


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, in ascending order with nulls first."""
    return _select_row_per_key(F.max_by, df, keys, order_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, in ascending order with nulls first."""
    return _select_row_per_key(F.min_by, df, keys, order_by)


def latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each customer's latest update. Replays are identical, so need no deduplication."""
    return last_per_key(updates_df, ["customerid"], UPDATE_ORDER)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_no`."""

    def filter_top_n(
        candidates_df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates_df.withColumn("rank_no", rank).filter(
            F.col("rank_no") <= limit
        )

    # Up to this threshold, Spark already applies the limit in each task before the shuffle.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id_df = df.withColumn("_task", F.spark_partition_id())
        df = filter_top_n(with_partition_id_df, [*keys, "_task"]).drop("_task")
    return filter_top_n(df, keys)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("winner")
    )
    return selected_df.select(*keys, "winner.*").select(*df.columns)
