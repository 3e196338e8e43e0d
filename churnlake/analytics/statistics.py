"""Feature correlation, association with churn, and data drift metrics."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.analytics.rates import count_by_attribute
from churnlake.functions.numbers import finite_or_null
from churnlake.functions.times import month_start
from churnlake.operators.counts import unpivot_attributes
from churnlake.operators.lookup import null_safe_join
from churnlake.schemas import ATTRIBUTE_COLUMNS, GOLD_COLUMNS
from churnlake.sources.scratch import materialize

NUMERIC_FEATURES = tuple(
    name for name in GOLD_COLUMNS if name not in ("customerid", "contract")
)
# Lower bound on a value's share, which keeps the PSI logarithm finite when the value is absent.
SHARE_FLOOR = 0.0001


def compute_feature_correlations(gold: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each numeric feature pair over rows where both are finite."""
    pairs = list(combinations(NUMERIC_FEATURES, 2))
    features = gold.select(
        *(finite_or_null(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES)
    )
    stack_args = [
        arg for i, pair in enumerate(pairs) for arg in (F.lit(i), *map(F.col, pair))
    ]
    # On a constant feature, `corr` fails in ANSI mode or returns a spurious value from rounding error.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    stddev_product = F.when(both_vary, F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), stddev_product)
    pair_stats = (
        features.select(
            F.stack(F.lit(len(pairs)), *stack_args).alias("pair_no", "a", "b")
        )
        .dropna()
        .groupBy("pair_no")
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
    )
    # Both sides have at most one row per pair. The left join preserves pairs with no valid rows.
    pair_names = gold.sparkSession.tvf.posexplode(F.lit([list(pair) for pair in pairs]))
    return (
        pair_names.toDF("pair_no", "names")
        .join(F.broadcast(pair_stats), "pair_no", "left")
        .select(
            F.col("names")[0].alias("feature_a"),
            F.col("names")[1].alias("feature_b"),
            F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
            "correlation",
        )
    )


def rank_attribute_associations(curated: DataFrame) -> DataFrame:
    """Rank attributes by their association with churn, measured by Cramer's V."""
    n = F.col("row_count")
    rate = F.col("overall_rate")
    # With a binary label, the two chi-square terms for each value simplify to this single term.
    term = F.try_divide((F.col("churned_rows") - n * rate) ** 2, n * rate * (1 - rate))
    chi_square = F.coalesce(F.when(F.count("*") > 1, F.sum(term)), F.lit(0.0))
    # An unpartitioned window is safe here: there is only one row per attribute.
    rank_window = Window.orderBy(F.round("cramers_v", 9).desc(), "attribute_name")
    return (
        count_by_attribute(curated)
        .groupBy("attribute_name")
        .agg(
            F.count("*").alias("value_count"),
            chi_square.alias("chi_square"),
            F.sqrt(chi_square / F.sum(n)).alias("cramers_v"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
    )


def compute_monthly_drift(baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of curated updates by month and attribute.

    A baseline value contributes the same PSI term to every month it is absent from. These terms
    are summed once per attribute, then replaced with the actual terms for values that are present.
    This avoids a cross join between months and baseline values.
    """
    keys = ["attribute_name", "attribute_value"]
    month = month_start(F.col("received_at")).alias("month_start")
    deduplicated = updates.select("update_id", month, *ATTRIBUTE_COLUMNS).distinct()
    update_counts = (
        unpivot_attributes(deduplicated, ["month_start"])
        .groupBy("month_start", *keys)
        .count()
    )
    baseline_counts = unpivot_attributes(baseline, []).groupBy(*keys).count()
    counts = materialize(
        update_counts.unionByName(baseline_counts, allowMissingColumns=True)
    )

    # Safe to broadcast: one row per month, plus the baseline row with a null `month_start`.
    totals = counts.groupBy("month_start").agg(
        (F.sum("count") / len(ATTRIBUTE_COLUMNS)).alias("size")
    )
    shares = null_safe_join(counts, F.broadcast(totals), ["month_start"], "inner")
    shares = shares.withColumn("share", F.col("count") / F.col("size"))
    baseline_shares = shares.filter(F.col("month_start").isNull()).select(
        *keys, F.col("share").alias("usual")
    )

    # Cast to decimal so that terms subtracted from the total cancel exactly.
    absent_term = _psi_term(F.lit(0.0), F.col("usual")).cast("decimal(26,22)")
    # Safe to broadcast: one row per attribute.
    absent_totals = baseline_shares.groupBy("attribute_name").agg(
        F.sum(absent_term).alias("all_absent")
    )
    return (
        null_safe_join(
            shares.filter(F.col("month_start").isNotNull()),
            baseline_shares,
            keys,
            "left",
        )
        .groupBy("month_start", "attribute_name")
        .agg(
            F.sum("count").alias("update_count"),
            F.sum(_psi_term(F.col("share"), F.col("usual"))).alias("present"),
            F.sum(absent_term).alias("taken_back"),
        )
        .join(F.broadcast(absent_totals), "attribute_name", "left")
        .withColumn("absent", F.zeroifnull(F.col("all_absent") - F.col("taken_back")))
        .select(
            "month_start",
            "attribute_name",
            "update_count",
            (F.col("present") + F.col("absent").cast("double")).alias("psi"),
        )
    )


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        F.greatest(share, F.lit(SHARE_FLOOR)) for share in (actual, expected)
    )
    return (actual - expected) * F.log(actual / expected)
