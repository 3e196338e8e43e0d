"""Scoring customers with a fitted model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import finite_or_null, total
from churnlake.models.logistic import LogisticModel
from churnlake.operators.curation import BINARY_FLAGS, feature
from churnlake.plans.lake import Lake
from churnlake.sources.catalog import Table


def score(
    curated_df: DataFrame, model: LogisticModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each record's `keep` columns, customer ID, label and predicted `churn_probability`."""
    features_df = model.prepared(curated_df).withColumns(
        {name: feature(name) for name in BINARY_FLAGS}
    )
    return features_df.select(
        *keep, "customerid", "label", model.probability().alias("churn_probability")
    )


def write_scores(
    lake: Lake, curated_df: DataFrame, model_folder: str, keep: Sequence[str] = ()
) -> Table:
    """Score the records with a saved model and overwrite the functional layer's score table."""
    scored_df = score(curated_df, LogisticModel.load(lake.spark, model_folder), keep)
    table = lake.table("functional", "churn_scores")
    table.replace(scored_df)
    return table


def compute_expected_losses(gold_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Aggregate active rows and their finite charges per contract, weighted by churn risk."""
    churn_probability = F.col("chance")
    charge = finite_or_null(F.col("monthlycharges"))
    return (
        gold_df.filter(F.col("label") == 0)
        .withColumn("chance", model.probability())
        .groupBy("contract")
        .agg(
            F.count("*").alias("active_rows"),
            F.sum(churn_probability).alias("expected_churners"),
            total(charge).alias("monthly_revenue"),
            total(churn_probability * charge).alias("revenue_at_risk"),
        )
    )
