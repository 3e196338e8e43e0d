"""Single-pass approximate aggregations that use bounded-size sketches to avoid shuffling raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import finite_or_null
from churnlake.functions.times import month_start
from churnlake.operators.curation import feature
from churnlake.schemas import MEASURE_COLUMNS

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Partition sketches are first merged in groups of this size, so no single task merges them all.
_MERGE_FAN_IN = 256


def build_monthly_customer_sketches(updates: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all customer IDs and churned customer IDs by month received."""
    # Hash the IDs because HLL sketches ignore the empty string, which is a valid ID.
    id_hash = F.xxhash64("customerid")
    return updates.groupBy(month_start(F.col("received_at")).alias("month_start")).agg(
        F.hll_sketch_agg(id_hash, _HLL_BITS).alias("customers"),
        F.hll_sketch_agg(F.when(feature("label") == 1, id_hash), _HLL_BITS).alias(
            "churned"
        ),
    )


def store_customer_sketches(updates: DataFrame, path: str) -> DataFrame:
    """Append monthly sketches to `path` and return all stored sketches. Reruns do not double count."""
    sketches = build_monthly_customer_sketches(updates)
    sketches.write.parquet(path, mode="append")
    return updates.sparkSession.read.schema(sketches.schema).parquet(path)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, plus a grand total row with a null `month_start`."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("churned")).alias("churned_estimate"),
    ]
    monthly = sketches.groupBy("month_start").agg(*estimates)
    return monthly.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def estimate_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate tenure and charge percentiles by contract and label, ignoring non-finite values."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = [
        F.percentile_approx(
            finite_or_null(F.col(c).cast("double")), quantiles, _QUANTILE_ACCURACY
        ).alias(c)
        for c in MEASURE_COLUMNS
    ]
    return (
        gold.groupBy("contract", "label")
        .agg(*estimates)
        .unpivot(
            ["contract", "label"], list(MEASURE_COLUMNS), "column_name", "estimates"
        )
        .select(
            "contract",
            "label",
            "column_name",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percentile_no", "estimate"
            ),
        )
    )


def find_frequent_customers(updates: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Estimate counts for customer IDs that appear in at least `min_share` of rows with a non-null ID.

    The frequency error is at most `min_share / 6`, so there are no false negatives and no ID with
    a frequency below two thirds of `min_share` is returned.
    """
    max_error = min_share / 6
    # The sketch's error bound is 3.5 divided by its capacity.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    merge_group = (F.spark_partition_id() / _MERGE_FAN_IN).cast("int")
    partial_sketches = (
        updates.filter(F.col("customerid").isNotNull())
        .select("customerid", merge_group.alias("group"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(customerid, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant: without a key, an empty partition emits an empty sketch and the merge fails.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_sketch.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= (min_share - max_error) * F.col("rows"))
        .select(
            F.col("item").alias("customerid"), F.col("count").alias("estimated_rows")
        )
    )
