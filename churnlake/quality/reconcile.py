"""Row count reconciliation across the lake layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.curation import rejection_reason, to_landing
from churnlake.plans.lake import LAYER_TABLES, Lake


def reconcile_layer_counts(lake: Lake) -> DataFrame:
    """Return layer and rejected row counts per contract, and whether they reconcile."""
    layer_dfs = {
        layer: lake.table(layer).read().select("contract") for layer in LAYER_TABLES
    }
    layer_dfs["workload"] = to_landing(lake.table("workload").read()).select(
        "contract", rejection_reason().alias("reason")
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [df.withColumn("layer", F.lit(layer)) for layer, df in layer_dfs.items()],
    )
    layer = F.col("layer")
    is_missing_id = F.col("reason") == "null_customerid"
    counts_df = combined_df.groupBy("contract").agg(
        F.count_if(layer == "workload").alias("workload_rows"),
        F.count_if(layer == "landing").alias("landing_rows"),
        F.count_if(is_missing_id).alias("rejected_id"),
        F.count_if(~is_missing_id).alias("rejected_tenure"),
        F.count_if(layer == "curated").alias("curated_rows"),
        F.count_if(layer == "functional").alias("gold_rows"),
    )
    processed_count = (
        counts_df.curated_rows + counts_df.rejected_id + counts_df.rejected_tenure
    )
    return counts_df.withColumn(
        "balanced",
        (counts_df.workload_rows == counts_df.landing_rows)
        & (counts_df.landing_rows == processed_count)
        & (counts_df.curated_rows == counts_df.gold_rows),
    )
