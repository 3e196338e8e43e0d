"""Churn rates, overall and by segment."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import finite_or_null, is_finite, total
from churnlake.functions.text import to_indicator
from churnlake.operators.counts import (
    unpivot_attributes,
    churn_counts,
    churn_rate,
    sum_churn_counts,
)
from churnlake.operators.curation import feature
from churnlake.operators.ordered import OrderedGroups
from churnlake.schemas import ADD_ON_COLUMNS, CHARGE_COLUMNS
from churnlake.sources.scratch import materialize

# Maps each service to the (column, value) pair that indicates a subscription.
SERVICES = {
    **{
        name: (name, "Yes")
        for name in ("phoneservice", "multiplelines", *ADD_ON_COLUMNS)
    },
    "dsl": ("internetservice", "DSL"),
    "fiber": ("internetservice", "Fiber optic"),
}
_MAX_TENURE_YEAR = 6


def compute_summary_counts(gold: DataFrame) -> DataFrame:
    """Return a one-row summary of total and churned rows, distinct customers and churn rate."""
    return (
        gold.groupBy("customerid")
        .agg(*churn_counts())
        .agg(
            *sum_churn_counts(),
            F.count("*").alias("distinct_customers"),
            F.count_if(F.col("churned_rows") > 0).alias("churned_customers"),
        )
        .select(
            F.col("row_count").alias("total_rows"),
            "churned_rows",
            churn_rate(),
            "distinct_customers",
            "churned_customers",
        )
    )


def aggregate_churn_by_contract(gold: DataFrame) -> DataFrame:
    """Aggregate churn and retained/lost monthly revenue by contract, ignoring non-finite charges."""
    charge = finite_or_null(F.col("monthlycharges"))
    label = F.col("label")
    return gold.groupBy("contract").agg(
        *churn_counts(),
        F.avg(label).alias("churn_rate"),
        F.avg("tenure").alias("avg_tenure"),
        F.avg(charge).alias("avg_monthlycharges"),
        total(F.when(label == 0, charge)).alias("kept_revenue"),
        total(F.when(label == 1, charge)).alias("lost_revenue"),
    )


def build_segment_cube(curated: DataFrame) -> DataFrame:
    """Build a churn cube over contract, internet service and tenure year.

    `total_mask` is the grouping ID, which distinguishes subtotals from actual nulls. Bit values
    4, 2 and 1 are set when the respective dimension is rolled up.
    """
    dimensions = ["contract", "internetservice", "tenure_year"]
    tenure_year = F.least(F.floor(F.col("tenure") / 12), F.lit(_MAX_TENURE_YEAR)).cast(
        "int"
    )
    labeled = curated.withColumns(
        {"tenure_year": tenure_year, "label": feature("label")}
    )
    # Pre-aggregate at the finest grain because the cube expands each input row into eight.
    segment_counts = labeled.groupBy(*dimensions).agg(*churn_counts())
    return (
        segment_counts.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("total_mask"), *sum_churn_counts())
        .select("total_mask", *dimensions, "row_count", "churned_rows", churn_rate())
    )


def count_by_attribute(curated: DataFrame) -> DataFrame:
    """Count total and churned rows per attribute value, adding the global churn rate as `overall_rate`."""
    counts = materialize(
        unpivot_attributes(curated.withColumn("label", feature("label")), ["label"])
        .groupBy("attribute_name", "attribute_value")
        .agg(*churn_counts())
    )
    # Each row is counted once per attribute, so the summed counts still give the overall rate.
    overall_rate = counts.agg(*sum_churn_counts()).select(churn_rate())
    return counts.withColumn("overall_rate", overall_rate.scalar())


def compute_attribute_lift(curated: DataFrame) -> DataFrame:
    """Compute the churn rate and lift (ratio to the overall rate) for each attribute value."""
    return (
        count_by_attribute(curated)
        .select("*", churn_rate())
        .withColumn("lift", F.try_divide("churn_rate", "overall_rate"))
        .drop("overall_rate")
    )


def aggregate_churn_by_charge_decile(gold: DataFrame) -> DataFrame:
    """Aggregate churn by exact decile of monthly and total charges. Ties share a decile."""
    charge_counts = (
        gold.unpivot("label", list(CHARGE_COLUMNS), "column_name", "charge")
        .filter(is_finite(F.col("charge")))
        .groupBy("column_name", "charge")
        .agg(*churn_counts())
    )
    ordered = OrderedGroups.of(charge_counts, ["column_name"], ["charge"])
    ranked = ordered.with_total_before("cheaper", F.col("row_count")).rows
    # Safe to broadcast: one row per charge column.
    column_totals = ordered.rows.groupBy("column_name").agg(
        F.sum("row_count").alias("size")
    )
    return (
        ranked.join(F.broadcast(column_totals), "column_name")
        .groupBy(
            "column_name", F.expr("int(1 + 10 * cheaper div size)").alias("decile")
        )
        .agg(
            F.min("charge").alias("min_charge"),
            F.max("charge").alias("max_charge"),
            *sum_churn_counts(),
        )
        .select("*", churn_rate())
    )


def find_frequent_service_bundles(
    curated: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Return churn metrics for each service itemset with support of at least `min_support`.

    Each row's services are encoded as a 10-bit mask, so one aggregation yields at most 1,024 rows.
    Exact itemset counts are then computed by enumerating the subsets of each mask.
    """
    services = sorted(SERVICES)
    bits = [
        to_indicator(F.col(SERVICES[s][0]), SERVICES[s][1]) * 2**bit
        for bit, s in enumerate(services)
    ]
    encoded = curated.select(sum(bits).alias("held"), feature("label"))
    mask_counts = encoded.groupBy("held").agg(*churn_counts())
    subset = F.col("subset")
    bundles = (
        mask_counts.withColumn("subset", F.explode(F.sequence(F.lit(0), "held")))
        .filter((subset > 0) & (subset.bitwiseAND(F.col("held")) == subset))
        .groupBy(subset)
        .agg(*sum_churn_counts())
        .withColumn("everyone", mask_counts.agg(F.struct(*sum_churn_counts())).scalar())
    )
    # Compare integers so floating-point error cannot exclude a bundle exactly at the threshold.
    threshold = Fraction(min_support).limit_denominator(10**6)
    total_rows = F.col("everyone.row_count")
    bundle_items = [
        F.when(F.bit_get(subset, F.lit(bit)) == 1, s) for bit, s in enumerate(services)
    ]
    is_frequent = (
        F.col("row_count") * threshold.denominator >= total_rows * threshold.numerator
    )
    return bundles.filter(is_frequent).select(
        F.concat_ws("+", *bundle_items).alias("bundle"),
        F.bit_count(subset).alias("bundle_size"),
        "row_count",
        "churned_rows",
        (F.col("row_count") / total_rows).alias("support"),
        churn_rate(),
    )
