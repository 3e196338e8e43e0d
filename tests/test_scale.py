"""Tests for physical plans and for large-scale and skew-handling code paths, forced on small data."""

import random
import re
from contextlib import ExitStack

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlake.analytics import queries as analytics
from churnlake.cli.reports import QUERIES
from churnlake.operators import lookup
from churnlake.operators.ordered import OrderedGroups
from churnlake.operators.winners import top_per_key
from churnlake.session import TABLE_WRITE_SETTINGS, default_settings
from churnlake.sources.dataset import DataFolder
from churnlake.sources.small_tables import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    session_settings,
)
from tests.test_queries_match_sql import STATEMENTS

LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    with session_settings(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about two thirds of the keys are "hot" and some are null."""
    rng = random.Random(11)
    keys = rng.choices(
        ["hot", None, *map(str, range(50))], [120, 10] + [1] * 50, k=6000
    )
    rows = [(key, index, rng.randrange(9)) for index, key in enumerate(keys)]
    return create_local_dataframe(spark, rows, "key string, place int, amount int")


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), (None, 2), ("7", 3), ("x", 4)], "key string, n int"
    )
    joined_df = lookup.LookupTable(lookup_df, ["key"]).join(skewed, how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_rows_equal(
        joined_df, lookup.null_safe_join(skewed, lookup_df, ["key"], how).collect()
    )


def test_salted_lookup_distributes_hot_key_across_partitions(as_if_large, skewed):
    counts_df = skewed.groupBy("key").count()
    assert (
        get_max_partition_fraction(
            lookup.LookupTable(counts_df, ["key"]).join(skewed.repartition(32))
        )
        < 0.3
    )


def test_ordered_groups_match_standard_windows_and_distribute_hot_key(
    as_if_large, skewed
):
    actual_df = (
        OrderedGroups.of(skewed, ["key"], ["place"])
        .with_next("next", ["place"])
        .with_total_before("before", F.col("amount"))
        .rows
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.select(
        "*",
        F.lead(F.struct("place")).over(window),
        F.sum("amount").over(window) - F.col("amount"),
    )
    assert_rows_equal(actual_df, expected_df.collect())
    assert get_max_partition_fraction(actual_df) < 0.25


def test_top_per_key_with_per_task_limit_matches_row_number(as_if_large, skewed):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("place")))
    expected_df = skewed.withColumn("rank_no", rank).filter("rank_no <= 20")
    assert_rows_equal(
        top_per_key(skewed, ["key"], [F.desc("place")], 20), expected_df.collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "attribute_drift",
        "churn_by_charge_decile",
        "contract_transitions",
        "curated_upsert",
        "customer_history",
        "customer_id_variants",
        "customer_lifetime_value",
        "document_upsert",
        "gold_as_of",
        "gold_incremental_refresh",
        "gold_peer_enrichment",
        "landing_load",
        "source_line_quarantine",
        "source_records_by_header",
        "stream_churn_alerts",
        "top_churned_by_value",
    ],
)
def test_large_scale_code_paths_match_reference_sql(spark, as_if_large, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, STATEMENTS[name])


def test_write_settings_persist_until_last_overlapping_write_ends(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as later_write:
        with default_settings(spark, TABLE_WRITE_SETTINGS):
            later_write.enter_context(default_settings(spark, TABLE_WRITE_SETTINGS))
        assert spark.conf.get(key) == TABLE_WRITE_SETTINGS[key]
    assert spark.conf.get(key, None) is None
    with session_settings(spark, {key: "3"}), default_settings(
        spark, TABLE_WRITE_SETTINGS
    ):
        assert spark.conf.get(key) == "3"


def test_layer_transformations_avoid_shuffles_and_python_udfs(spark, odd_dir):
    plan = get_executed_plan(DataFolder(spark, odd_dir).gold())
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "PushedFilters: [IsNotNull(customerid)" in plan


def test_report_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_executed_plan(analytics.gold_kpis(spark, odd_dir))
    assert "ReadSchema: struct<customerid:string,tenure:string,churn:string>" in plan
