"""Tests for the churn forecast backtest."""

from datetime import datetime, timedelta

import pytest

from churnlake.incremental.history import filter_updates_as_of
from churnlake.incremental.sql import GOLD_AS_OF
from churnlake.models.forecast import backtest
from churnlake.models.queries import churn_forecast_backtest
from churnlake.sources.dataset import DataFolder
from tests.support import assert_rows_equal, run_sql_to_pandas

OUTCOMES_SQL = f"""
    SELECT customerid, (customerid IN (
        SELECT customerid FROM valid_updates
        WHERE label = 1 AND changed_at >= '2025-07-01' AND changed_at < '2025-09-29'))::INTEGER
    FROM ({GOLD_AS_OF}) GROUP BY customerid HAVING max(label) = 0
"""


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_each_active_customer_has_a_forecast_and_an_outcome(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = churn_forecast_backtest(spark, data_dir)
    expected = run_sql_to_pandas(data_dir, OUTCOMES_SQL).itertuples(index=False)
    assert_rows_equal(result.drop("leave_probability"), expected)
    result_pdf = result.toPandas()
    assert result_pdf.leave_probability.between(0, 1).all()
    if folder == "sample_dir":
        assert result_pdf.leave_probability.sum() == pytest.approx(
            result_pdf.left_in_horizon.sum(), rel=0.3
        )


def test_backtest_does_not_leak_future_updates(spark, odd_dir):
    data = DataFolder(spark, odd_dir)
    as_of = datetime(2025, 7, 1)
    with_future_df, without_future_df = (
        backtest(data.gold(), updates, as_of, timedelta(days=90)).drop(
            "left_in_horizon"
        )
        for updates in (
            data.curated_updates(),
            filter_updates_as_of(data.curated_updates(), as_of),
        )
    )
    assert_rows_equal(with_future_df, without_future_df.collect())
