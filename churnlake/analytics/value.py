"""Customer retention and lifetime value metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.numbers import finite_or_null, is_finite
from churnlake.operators.counts import churn_counts
from churnlake.operators.curation import to_gold
from churnlake.operators.lookup import LookupTable, null_safe_join
from churnlake.operators.winners import last_per_key, top_per_key
from churnlake.schemas import ADD_ON_COLUMNS
from churnlake.sources.scratch import materialize

_SERVICE_COLUMNS = ("phoneservice", "multiplelines", "internetservice", *ADD_ON_COLUMNS)
# Splits the 32-bit tenure range into 65,536 bands of 65,536 months each.
_BAND_BITS = 16


def get_top_churned_customers(gold: DataFrame, per_contract: int = 100) -> DataFrame:
    """Return the top churned customers by total charges, deduplicated within each contract."""
    churned = gold.filter(
        (F.col("label") == 1) & is_finite(F.col("totalcharges"))
    ).select("contract", "customerid", "totalcharges", "tenure")
    deduplicated = last_per_key(
        churned, ["contract", "customerid"], ["totalcharges", "tenure"]
    )
    order_by = [F.desc("totalcharges"), F.asc("customerid")]
    return top_per_key(deduplicated, ["contract"], order_by, per_contract).select(
        "contract", "rank_no", "customerid", "totalcharges", "tenure"
    )


def compute_survival_by_contract(gold: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per contract, treating active customers as censored.

    Tenure can have very high cardinality in dirty data. To cap window partitions at 65,536 rows,
    each window covers either the months within one band or the bands within one contract.
    """
    keys = ["contract", "band"]
    band_window = Window.partitionBy(*keys)
    contract_window = Window.partitionBy("contract")
    earlier_bands = contract_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_bands = earlier_bands.orderBy(F.desc("band"))
    tenure_counts = gold.groupBy("contract", "tenure").agg(*churn_counts())
    banded_counts = materialize(
        tenure_counts.withColumn("band", F.shiftright("tenure", _BAND_BITS))
    )

    later_row_count = F.zeroifnull(F.sum(F.sum("row_count")).over(later_bands))
    band_offsets = banded_counts.groupBy(*keys).agg(later_row_count.alias("rows_later"))
    at_risk = F.sum("row_count").over(band_window.orderBy(F.desc("tenure"))) + F.col(
        "rows_later"
    )
    risk_table = null_safe_join(banded_counts, band_offsets, keys, "inner").withColumn(
        "at_risk", at_risk
    )

    survival = F.product(1 - F.col("churned_rows") / F.col("at_risk"))
    start_survival = F.coalesce(F.product(survival).over(earlier_bands), F.lit(1.0))
    start_survival_by_band = risk_table.groupBy(*keys).agg(
        start_survival.alias("opening")
    )
    return null_safe_join(risk_table, start_survival_by_band, keys, "inner").select(
        "contract",
        "tenure",
        "at_risk",
        "churned_rows",
        (F.col("row_count") - F.col("churned_rows")).alias("censored_rows"),
        (F.col("opening") * survival.over(band_window.orderBy("tenure"))).alias(
            "retention"
        ),
    )


def compute_lifetime_values(gold: DataFrame, horizon_months: int = 60) -> DataFrame:
    """Compute each row's undiscounted lifetime value from its contract's churn per customer-month."""
    months_observed = F.sum(F.col("tenure").cast("bigint") + 1)
    churn_rates = gold.groupBy("contract").agg(
        (F.sum("label") / months_observed).alias("monthly_churn")
    )
    expected_bills = F.aggregate(
        F.array_repeat(1 - F.col("monthly_churn"), horizon_months),
        F.lit(0.0),
        lambda acc, retention_rate: retention_rate * (1 + acc),
    )
    contract_lookup = LookupTable(
        materialize(churn_rates.withColumn("bills", expected_bills)), ["contract"]
    )
    expected_revenue = finite_or_null(F.col("monthlycharges")) * F.col("bills")
    return contract_lookup.join(gold, "left").select(
        "customerid",
        "contract",
        "label",
        "monthlycharges",
        "monthly_churn",
        F.when(F.col("label") == 1, 0.0).otherwise(expected_revenue).alias("cltv"),
    )


def with_peer_charges(curated: DataFrame) -> DataFrame:
    """Return feature rows with the mean monthly charge of rows with the same contract and services."""
    features = to_gold(curated, keep=_SERVICE_COLUMNS)
    keys = ["contract", *_SERVICE_COLUMNS]
    charge = finite_or_null(F.col("monthlycharges"))
    peer_stats = features.groupBy(*keys).agg(
        F.count("*").alias("peer_rows"), F.avg(charge).alias("peer_monthlycharges")
    )
    return (
        LookupTable(materialize(peer_stats), keys)
        .join(features, "left")
        .withColumn("charge_ratio", F.try_divide(charge, "peer_monthlycharges"))
        .drop(*_SERVICE_COLUMNS)
    )
