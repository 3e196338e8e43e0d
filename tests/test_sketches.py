"""Tests that sketch estimates stay within their error bounds of the exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.analytics import queries, sketches
from churnlake.sources.dataset import DataFolder
from churnlake.sql import unpivot_columns
from tests.support import collect_sorted_rows, session_settings, run_sql_to_pandas


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_pdf = run_sql_to_pandas(
        data_dir,
        """SELECT date_trunc('month', received_at)::DATE AS month, count(DISTINCT customerid),
            count(DISTINCT customerid) FILTER (label = 1)
        FROM valid_updates GROUP BY ROLLUP (month)""",
    )
    estimates = queries.approx_distinct_customers(spark, data_dir).collect()
    assert {month: counts for month, *counts in estimates} == {
        month: pytest.approx(counts, rel=0.05, abs=2)
        for month, *counts in exact_pdf.values.tolist()
    }


def test_storing_sketches_twice_does_not_change_estimates(spark, odd_dir, tmp_path):
    updates_df = DataFolder(spark, odd_dir).curated_updates()

    def store_and_estimate():
        sketches_df = sketches.store_customer_sketches(updates_df, str(tmp_path))
        return collect_sorted_rows(sketches.estimate_distinct_customers(sketches_df))

    assert store_and_estimate() == store_and_estimate()


def test_quantile_estimates_are_within_rank_error_bounds(spark, data_dir):
    measures_sql = unpivot_columns(
        "valid_customers", sketches.MEASURE_COLUMNS, "DOUBLE"
    )
    exact_pdf = run_sql_to_pandas(
        data_dir,
        f"SELECT (contract, label, column_name), list(value) FROM ({measures_sql}) "
        "WHERE isfinite(value) GROUP BY ALL",
    )
    estimates = queries.approx_charge_quantiles(spark, data_dir).collect()
    estimates_by_key = {row[:4]: row.estimate for row in estimates}
    assert len(estimates_by_key) == len(exact_pdf) * len(sketches.PERCENTILES)
    for group, values in exact_pdf.values:
        for percentile in sketches.PERCENTILES:
            estimate = estimates_by_key[(*group, percentile)]
            size = len(values)
            assert estimate in values
            assert (
                np.less(values, estimate).sum() <= (percentile / 100 + 0.002) * size + 1
            )
            assert (
                np.less_equal(values, estimate).sum()
                >= (percentile / 100 - 0.002) * size - 1
            )


def assert_frequent_ids_are_bounded(updates_df):
    exact_counts = dict(updates_df.groupBy("customerid").count().dropna().collect())
    total = sum(exact_counts.values())
    estimates = dict(sketches.find_frequent_customers(updates_df).collect())
    assert {
        key for key, count in exact_counts.items() if count >= 0.003 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.002 * total and abs(
            estimate - exact_counts[key]
        ) <= np.ceil(0.001 * total)


def test_finds_all_frequent_customers(spark, data_dir):
    assert_frequent_ids_are_bounded(DataFolder(spark, data_dir).updates())


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 2)
    # Each ID in the first third of the rows is exactly at the frequency threshold.
    customer_id_col = F.expr("string(if(id < 100800, id div 900, id))").alias(
        "customerid"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequent_ids_are_bounded(
            spark.range(0, 300_000, 1, 5).select(customer_id_col)
        )
