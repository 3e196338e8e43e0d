"""Churn aggregates shared by most reports, and an unpivot to aggregate many columns in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import total
from churnlake.schemas import ATTRIBUTE_COLUMNS


def churn_counts() -> list[Column]:
    """Return the `row_count` and `churned_rows` aggregates for rows with a `label` column."""
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.col("label") == 1).alias("churned_rows"),
    ]


def sum_churn_counts() -> list[Column]:
    """Return expressions that roll up pre-aggregated `row_count` and `churned_rows`."""
    return [total(name).alias(name) for name in ("row_count", "churned_rows")]


def churn_rate() -> Column:
    """Return `churned_rows` divided by `row_count`, or null if `row_count` is 0."""
    return F.try_divide("churned_rows", "row_count").alias("churn_rate")


def unpivot_attributes(curated_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the attribute columns into rows of `attribute_name` and string `attribute_value`."""
    cast_df = curated_df.withColumn(
        "seniorcitizen", F.col("seniorcitizen").cast("string")
    )
    return cast_df.unpivot(
        list(id_columns), list(ATTRIBUTE_COLUMNS), "attribute_name", "attribute_value"
    )
