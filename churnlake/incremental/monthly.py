"""Month-over-month customer, revenue and retention reports.

Each report takes `gold_df` as the initial customer snapshot and `updates_df` as the curated update
feed, which may contain replays. A customer's month-end state comes from the latest timestamped
update up to that point. A customer with several rows in the initial snapshot is churned if any row
is, and is assigned the highest charge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnlake.functions.numbers import finite_or_null, total
from churnlake.functions.times import month_start
from churnlake.operators.curation import feature
from churnlake.operators.winners import last_per_key
from churnlake.schemas import UPDATE_ORDER

# Relative changes in the monthly charge above this threshold are classified as large.
LARGE_CHANGE_THRESHOLD = 0.1


def compute_customer_flow(gold_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count new, churned and reactivated customers per month, with opening and closing active counts."""
    prev_label = F.col("previous.label")
    label = F.col("label")
    flows_df = (
        _get_month_end_states(gold_df, updates_df, ["label"])
        .groupBy("month_start")
        .agg(
            F.count_if(prev_label.isNull() & (label == 0)).alias("joined"),
            F.count_if(prev_label.isNull() & (label == 1)).alias("joined_churned"),
            F.count_if((prev_label == 0) & (label == 1)).alias("lost"),
            F.count_if((prev_label == 1) & (label == 0)).alias("won_back"),
        )
    )
    return _with_balance(
        flows_df, "active", flows_df.joined + flows_df.won_back - flows_df.lost
    )


def compute_revenue_bridge(gold_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Break down each month's change in recurring revenue from active customers.

    Non-finite charges are treated as 0.
    """
    prev_label = F.col("previous.label")
    label = F.col("label")
    revenue = F.zeroifnull(F.when(label == 0, F.col("monthlycharges")))
    delta = revenue - F.zeroifnull(
        F.when(prev_label == 0, F.col("previous.monthlycharges"))
    )
    is_retained = (prev_label == 0) & (label == 0)
    flows_df = (
        _get_month_end_states(gold_df, updates_df, ["label", "monthlycharges"])
        .groupBy("month_start")
        .agg(
            total(F.when(prev_label.isNull(), delta)).alias("joined"),
            total(F.when(prev_label == 1, delta)).alias("won_back"),
            total(F.when(is_retained & (delta > 0), delta)).alias("raised"),
            total(F.when(is_retained & (delta < 0), -delta)).alias("lowered"),
            total(F.when((prev_label == 0) & (label == 1), -delta)).alias("lost"),
        )
    )
    net_change = (
        flows_df.joined
        + flows_df.won_back
        + flows_df.raised
        - flows_df.lowered
        - flows_df.lost
    )
    return _with_balance(flows_df, "revenue", net_change)


def compute_cohort_retention(gold_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute month-end retention for cohorts of customers grouped by the month first seen."""
    # Customers in the initial snapshot have a null first month and belong to no cohort.
    new_customers_df = (
        _get_month_end_states(gold_df, updates_df, ["label"])
        .withColumn(
            "cohort_month", F.first("month_start").over(_customer_month_window())
        )
        .filter(F.col("cohort_month").isNotNull())
    )
    deltas_df = new_customers_df.groupBy("cohort_month", "month_start").agg(
        F.count_if(F.col("previous").isNull()).alias("joined"),
        F.sum(F.coalesce("previous.label", F.lit(1)) - F.col("label")).alias("net"),
    )
    # There is one delta per (cohort, month). Each applies from its own month through the last month.
    last_month = F.max("month_start").over(Window.orderBy(F.desc("month_start")))
    age_bounds = (
        F.months_between(m, "cohort_month").cast("int")
        for m in ("month_start", "last_month")
    )
    return (
        deltas_df.withColumn("last_month", last_month)
        .withColumn("months_since", F.explode(F.sequence(*age_bounds)))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.sum("joined").alias("cohort_size"), F.sum("net").alias("active_customers")
        )
        .withColumn("active_share", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_churn_after_price_change(
    gold_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Compute churn in each active customer's next month with an update, by price change category."""
    prev_charge = F.col("previous.monthlycharges")
    charge = F.col("monthlycharges")
    change_category = (
        F.when(charge < prev_charge * (1 - LARGE_CHANGE_THRESHOLD), "large_cut")
        .when(charge < prev_charge, "small_cut")
        .when(charge > prev_charge * (1 + LARGE_CHANGE_THRESHOLD), "large_rise")
        .when(charge > prev_charge, "small_rise")
        .otherwise("unchanged")
    )
    return (
        _get_month_end_states(gold_df, updates_df, ["label", "monthlycharges"])
        .withColumn("next_label", F.lead("label").over(_customer_month_window()))
        .filter(
            (F.col("previous.label") == 0)
            & (F.col("label") == 0)
            & (prev_charge > 0)
            & (charge > 0)
        )
        .groupBy(change_category.alias("price_change"))
        .agg(
            F.count("*").alias("change_count"),
            F.count("next_label").alias("followed_up"),
            F.count_if(F.col("next_label") == 1).alias("churned_next"),
            F.avg("next_label").alias("churn_rate"),
        )
    )


def _get_month_end_states(
    gold_df: DataFrame, updates_df: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    """Return each customer's month-end `state_cols` and `previous` values for months with updates.

    Rows from the initial snapshot have a null `month_start`.
    """
    finite_charge = {"monthlycharges": finite_or_null(F.col("monthlycharges"))}
    by_customer = gold_df.withColumns(finite_charge).groupBy("customerid")
    initial_df = by_customer.agg(*(F.max(name).alias(name) for name in state_cols))
    timestamped_df = updates_df.withColumns(finite_charge).filter(
        F.col("changed_at").isNotNull()
    )
    month = month_start(F.col("changed_at")).alias("month_start")
    month_end_df = last_per_key(
        timestamped_df.select(
            "customerid", month, *UPDATE_ORDER, *map(feature, state_cols)
        ),
        ["customerid", "month_start"],
        UPDATE_ORDER,
    )
    return (
        month_end_df.drop(*UPDATE_ORDER)
        .unionByName(initial_df, allowMissingColumns=True)
        .withColumn(
            "previous", F.lag(F.struct(*state_cols)).over(_customer_month_window())
        )
    )


def _customer_month_window() -> WindowSpec:
    """Return a per-customer window ordered by month. Even hot keys have at most one row per month."""
    return Window.partitionBy("customerid").orderBy("month_start")


def _with_balance(flows_df: DataFrame, metric: str, net_change: Column) -> DataFrame:
    """Add `opening_<metric>` and `closing_<metric>` running balances to the monthly flows."""
    # The initial snapshot's null month sorts first and provides the opening balance.
    closing_balance = F.sum(net_change).over(Window.orderBy("month_start"))
    return flows_df.select(
        "month_start",
        (closing_balance - net_change).alias(f"opening_{metric}"),
        *flows_df.columns[1:],
        closing_balance.alias(f"closing_{metric}"),
    ).filter(F.col("month_start").isNotNull())
