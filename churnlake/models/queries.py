"""Entry points for training and applying the models on a lake or a data folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.incremental.queries import MID_YEAR
from churnlake.models.attributes import fit_attribute_model, reason_codes
from churnlake.models.evaluation import (
    compute_calibration,
    compute_campaign_gains,
    cross_validate,
)
from churnlake.models.forecast import backtest
from churnlake.models.hazard import estimate_hazard_ratios
from churnlake.models.logistic import fit_logistic
from churnlake.models.scoring import compute_expected_losses, score, write_scores
from churnlake.models.segments import with_segments
from churnlake.operators.curation import to_curated
from churnlake.plans.lake import Lake
from churnlake.schemas import MEASURE_COLUMNS
from churnlake.sources.dataset import DatasetOrPath, Dataset, open_dataset
from churnlake.sources.line_archive import LINE_KEY_COLUMNS, source_records
from churnlake.sources.scratch import create_scratch_folder


def churn_logistic_fit(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Fit the logistic churn model, save it for scoring and return its odds ratios."""
    model = fit_logistic(open_dataset(spark, data).gold())
    model.save(spark, create_scratch_folder(spark, "model"))
    return model.odds_ratios(spark)


def churn_hazard_fit(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Fit the Cox proportional hazards model and return its hazard ratios.

    Unlike the logistic model, this treats customers who have not churned yet as right-censored.
    """
    return estimate_hazard_ratios(open_dataset(spark, data).gold())


def churn_cross_validation(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Cross-validate the logistic model for each L2 penalty."""
    return cross_validate(open_dataset(spark, data).gold())


def churn_gains_table(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Build the gains table for a retention campaign targeting newly delivered customers.

    Use it to choose a threshold based on the trade-off between customers contacted and churners
    reached.
    """
    data = open_dataset(spark, data)
    model = fit_logistic(data.gold())
    return compute_campaign_gains(score(_read_delivered_customers(data), model)).filter(
        F.lit(model.is_fitted)
    )


def churn_calibration(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Compare predicted and observed churn for newly delivered customers, by probability bin."""
    data = open_dataset(spark, data)
    return compute_calibration(
        score(_read_delivered_customers(data), fit_logistic(data.gold()))
    )


def revenue_at_risk(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Return the expected churners and monthly revenue at risk per contract type."""
    gold_df = open_dataset(spark, data).gold()
    return compute_expected_losses(gold_df, fit_logistic(gold_df))


def churn_risk_scores(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Train on the feature table, then write and return scores for newly delivered customers."""
    data = open_dataset(spark, data)
    lake = Lake.scratch(spark)
    fit_logistic(data.gold()).save(spark, lake.folder("model"))
    return write_scores(
        lake,
        _read_delivered_customers(data),
        lake.folder("model"),
        keep=LINE_KEY_COLUMNS,
    ).read()


def churn_attribute_model(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Train on full curated records, then write and return scores for newly delivered customers."""
    data = open_dataset(spark, data)
    lake = Lake.scratch(spark)
    fit_attribute_model(data.curated()).save(spark, lake.folder("model"))
    return write_scores(
        lake,
        _read_delivered_customers(data),
        lake.folder("model"),
        keep=LINE_KEY_COLUMNS,
    ).read()


def churn_reason_codes(
    spark: SparkSession, data: DatasetOrPath, min_probability: float = 0.5
) -> DataFrame:
    """Return the top three attributes driving churn risk for each active high-risk customer."""
    curated_df = open_dataset(spark, data).curated()
    return reason_codes(curated_df, fit_attribute_model(curated_df), min_probability)


def churn_forecast_backtest(
    spark: SparkSession,
    data: DatasetOrPath,
    as_of: datetime = MID_YEAR,
    horizon_days: int = 90,
) -> DataFrame:
    """Backtest a point-in-time churn forecast against the churn observed within the horizon."""
    data = open_dataset(spark, data)
    return backtest(
        data.gold(), data.curated_updates(), as_of, timedelta(days=horizon_days)
    )


def customer_segments(spark: SparkSession, data: DatasetOrPath) -> DataFrame:
    """Assign each customer to one of four segments by tenure and spending.

    Segment 1 has the lowest mean tenure. The segments can be used to target offers.
    """
    return with_segments(
        open_dataset(spark, data).gold().select("customerid", *MEASURE_COLUMNS, "label")
    )


def _read_delivered_customers(data: Dataset) -> DataFrame:
    return to_curated(source_records(data.table("source_lines")))
