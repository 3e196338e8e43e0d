"""Customer history rebuilt from the update feed, since table overwrites discard past state.

Every function takes `updates_df` as curated rows of the feed, which may include replayed updates.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.times import timestamp_ntz_literal, month_start
from churnlake.operators.curation import feature, to_gold
from churnlake.operators.lookup import LookupTable
from churnlake.operators.ordered import OrderedGroups
from churnlake.operators.winners import last_per_key, latest_updates
from churnlake.plans.lake import Lake
from churnlake.schemas import UPDATE_ORDER
from churnlake.sources.catalog import Table
from churnlake.sources.scratch import materialize

TRACKED_COLUMNS = ("contract", "monthlycharges", "label")


def build_validity_periods(updates_df: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 periods of each customer's contract, monthly charge and label."""
    timestamped_df = updates_df.filter(F.col("changed_at").isNotNull()).select(
        "customerid",
        *UPDATE_ORDER,
        F.struct(*map(feature, TRACKED_COLUMNS)).alias("tracked"),
    )
    deduplicated_df = last_per_key(
        timestamped_df, ["customerid", "changed_at"], ["update_id"]
    )
    is_period_end = ~F.col("tracked").eqNullSafe(F.col("next.tracked"))
    timeline = (
        OrderedGroups.of(
            deduplicated_df.drop("update_id"), ["customerid"], ["changed_at"]
        )
        .with_next("next", ["changed_at", "tracked"])
        .with_total_before("ended_periods", is_period_end.cast("bigint"))
    )
    version_no = (F.col("ended_periods") + 1).alias("version_no")
    tracked_fields = [f"tracked.{name}" for name in TRACKED_COLUMNS]
    return timeline.rows.groupBy("customerid", version_no, *tracked_fields).agg(
        F.min("changed_at").alias("valid_from"),
        F.max(F.when(is_period_end, F.col("next.changed_at"))).alias("valid_to"),
        F.count("*").alias("update_count"),
    )


def write_history(lake: Lake, updates_df: DataFrame) -> Table:
    """Overwrite the curated layer's table of validity periods."""
    periods_df = build_validity_periods(updates_df)
    table = lake.table("curated", "customer_history")
    table.replace(periods_df)
    return table


def filter_updates_as_of(updates_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return updates whose arrival time and event time (if set) are both before `as_of`."""
    cutoff = timestamp_ntz_literal(as_of)
    changed_at = F.col("changed_at")
    return updates_df.filter(
        (F.col("received_at") < cutoff) & (changed_at.isNull() | (changed_at < cutoff))
    )


def get_features_as_of(
    gold_df: DataFrame, updates_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return point-in-time features as known just before `as_of`, with their source `update_id`."""
    known_df = filter_updates_as_of(updates_df, as_of)
    latest_df = materialize(
        latest_updates(to_gold(known_df, keep=UPDATE_ORDER)).drop("changed_at")
    )
    unchanged_df = LookupTable(latest_df.select("customerid"), ["customerid"]).join(
        gold_df, "left_anti"
    )
    return unchanged_df.unionByName(latest_df, allowMissingColumns=True)


def compute_restatements(updates_df: DataFrame, closing_days: int = 0) -> DataFrame:
    """Compare each month's churned customer count at close with its final count.

    A month closes `closing_days` after its last day. `days_to_complete` is the number of days it
    would have had to stay open to count every churned customer.
    """
    churn_events_df = updates_df.filter(
        (feature("label") == 1) & F.col("changed_at").isNotNull()
    )
    month = month_start(F.col("changed_at")).alias("month_start")
    customers_df = churn_events_df.groupBy(month, "customerid").agg(
        F.min("received_at").alias("known_at")
    )
    days_late = F.datediff(F.col("known_at").cast("date"), F.last_day("month_start"))
    return customers_df.groupBy("month_start").agg(
        F.count_if(days_late <= closing_days).alias("churned_at_close"),
        F.count("*").alias("churned_in_the_end"),
        F.avg((days_late > closing_days).cast("int")).alias("missed_share"),
        F.greatest(F.max(days_late), F.lit(0)).alias("days_to_complete"),
    )


def count_contract_transitions(updates_df: DataFrame) -> DataFrame:
    """Count contract transitions between each customer's consecutive updates."""
    deduplicated_df = updates_df.select(
        "customerid", *UPDATE_ORDER, "contract", feature("label")
    ).distinct()
    ordered_groups = OrderedGroups.of(deduplicated_df, ["customerid"], UPDATE_ORDER)
    transitions_df = ordered_groups.with_next(
        "next", ["contract", "label"]
    ).rows.filter(F.col("next").isNotNull())
    transition_counts_df = transitions_df.groupBy(
        F.col("contract").alias("from_contract"),
        F.col("next.contract").alias("to_contract"),
    ).agg(
        F.count("*").alias("step_count"),
        F.count_distinct("customerid").alias("customer_count"),
        F.count_if(F.col("next.label") > F.col("label")).alias("churn_steps"),
    )
    from_contract_total = F.sum("step_count").over(Window.partitionBy("from_contract"))
    return transition_counts_df.withColumn(
        "step_share", F.col("step_count") / from_contract_total
    )
