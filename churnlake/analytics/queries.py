"""Entry points for running churn reports against a lake or a data directory."""

from pyspark.sql import DataFrame, SparkSession

from churnlake.analytics import rates, sketches, statistics, value
from churnlake.sources.dataset import DatasetOrPath, open_dataset
from churnlake.sources.scratch import create_scratch_folder


def gold_kpis(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return total and churned customer counts and the overall churn rate.

    Includes both row counts and distinct ID counts, since a customer can have multiple rows.
    """
    return rates.compute_summary_counts(open_dataset(spark, data).gold())


def churn_by_contract(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return churn metrics and lost monthly revenue by contract."""
    return rates.aggregate_churn_by_contract(open_dataset(spark, data).gold())


def churn_segment_cube(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return churn metrics by contract, internet service and tenure year, with all subtotals.

    Dashboards can drill down through the cube without rescanning customer-level data.
    """
    return rates.build_segment_cube(open_dataset(spark, data).curated())


def churn_by_attribute(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return the churn rate and lift for each attribute value.

    A lift above 1 means that customers with that value churn at a higher rate than average.
    """
    return rates.compute_attribute_lift(open_dataset(spark, data).curated())


def churn_by_charge_decile(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return churn metrics by decile of monthly and total charges."""
    return rates.aggregate_churn_by_charge_decile(open_dataset(spark, data).gold())


def frequent_service_bundles(
    spark: SparkSession, data: DatasetOrPath, min_support: float = 0.02
) -> DataFrame:
    """Return frequent service combinations and their churn metrics."""
    return rates.find_frequent_service_bundles(
        open_dataset(spark, data).curated(), min_support
    )


def top_churned_by_value(
    spark: SparkSession, data: DatasetOrPath, per_contract: int = 100
) -> DataFrame:
    """Return the highest-value churned customers per contract, for win-back campaigns."""
    return value.get_top_churned_customers(
        open_dataset(spark, data).gold(), per_contract
    )


def retention_curve(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Estimate the fraction of customers retained beyond each month of tenure, by contract.

    Unlike a raw churn rate, the curve accounts for censoring: new customers may still churn later.
    """
    return value.compute_survival_by_contract(open_dataset(spark, data).gold())


def customer_lifetime_value(
    spark: SparkSession, data: DatasetOrPath, horizon_months: int = 60
) -> DataFrame:
    """Return the expected revenue from each customer.

    The estimate covers the next `horizon_months` and is 0 for churned customers.
    """
    return value.compute_lifetime_values(
        open_dataset(spark, data).gold(), horizon_months
    )


def gold_peer_enrichment(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Enrich feature rows with charge metrics for peers with the same contract and services.

    A `charge_ratio` well above 1 identifies a customer who pays more than their peers.
    """
    return value.with_peer_charges(open_dataset(spark, data).curated())


def gold_feature_correlation(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return pairwise correlations among the numeric features and the label.

    Collinear features share their weight in a model, which matters when interpreting its odds
    ratios.
    """
    return statistics.compute_feature_correlations(open_dataset(spark, data).gold())


def churn_driver_ranking(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Rank attributes by the strength of their association with churn."""
    return statistics.rank_attribute_associations(open_dataset(spark, data).curated())


def attribute_drift(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Measure per-attribute drift between each month's updates and the curated table.

    As a rule of thumb, investigate when `psi` exceeds 0.1 and retrain when it exceeds 0.25.
    """
    data = open_dataset(spark, data)
    return statistics.compute_monthly_drift(data.curated(), data.curated_updates())


def approx_distinct_customers(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Estimate distinct updated customers per month and overall from persisted sketches.

    Unlike exact distinct counts, the monthly sketches can be merged later without rescanning the
    updates.
    """
    updates = open_dataset(spark, data).curated_updates()
    stored_sketches = sketches.store_customer_sketches(
        updates, create_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_distinct_customers(stored_sketches)


def approx_charge_quantiles(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return approximate percentiles of tenure and charges by contract and label."""
    return sketches.estimate_quantiles(open_dataset(spark, data).gold())


def approx_frequent_customers(
    spark: SparkSession, data: DatasetOrPath, min_share: float = 0.003
) -> DataFrame:
    """Find heavy-hitter customer IDs in the update feed, such as resellers and placeholders."""
    return sketches.find_frequent_customers(
        open_dataset(spark, data).updates(), min_share
    )
