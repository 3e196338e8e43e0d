"""Tests for reports on small, hand-computed cases. The misspelled values are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from churnlake.analytics import rates, statistics, value
from churnlake.incremental import history, monthly
from churnlake.operators.curation import to_curated
from churnlake.quality import records
from churnlake.quality.repairs import to_repaired
from churnlake.quality.source_files import summarise_file_faults
from churnlake.sources.line_archive import read_lines
from tests.support import (
    assert_rows_equal,
    make_customer,
    make_gold_df,
    make_raw_df,
    source_file,
    update,
    make_updates_df,
)

JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)


def curated(spark, *customers):
    return to_curated(make_raw_df(spark, customers))


def test_constant_feature_has_null_correlation_across_partitions(spark):
    columns = dict.fromkeys(statistics.NUMERIC_FEATURES, F.lit(1))
    df = spark.range(0, 49 * 3, 1, 3).withColumns({**columns, "tenure": F.col("id")})
    correlations = statistics.compute_feature_correlations(df).select(
        "pair_count", "correlation"
    )
    assert_rows_equal(correlations, [(49 * 3, None)] * 28)


def test_duplicate_versions_differ_by_null_position_but_not_numeric_format(spark):
    df = curated(
        spark,
        make_customer("moved", partner="Yes", dependents=None),
        make_customer("moved", partner=None, dependents="Yes"),
        make_customer("same", tenure="12", monthlycharges="0", totalcharges="NaN"),
        make_customer("same", tenure="12.0", monthlycharges="-0.0", totalcharges="nan"),
    )
    report = records.find_duplicate_customers(df)
    assert_rows_equal(report, [("moved", 2, 2, 1, False), ("same", 2, 1, 1, False)])


def test_id_variants_are_grouped_by_normalised_id(spark):
    existing_df = curated(spark, make_customer("1-AB"), make_customer("2-CD"))
    incoming_df = curated(
        spark,
        make_customer(" 1\N{EN DASH}ab"),
        make_customer("1-AB"),
        make_customer("2-CD"),
    )
    assert_rows_equal(
        records.find_id_variants(existing_df, incoming_df),
        [("1-ab", "1-AB", 1, 1, 2), ("1-ab", " 1\N{EN DASH}ab", 0, 1, 2)],
    )


def test_only_unambiguous_formatting_errors_are_repaired(spark):
    repairable = {
        "churn": " YES",
        "contract": "one year ",
        "tenure": "１２",
        "monthlycharges": "29,85",
    }
    ambiguous = {
        "churn": "maybe",
        "contract": "Trial",
        "monthlycharges": "1,234",
        "totalcharges": "$",
    }
    rows = [
        make_customer("A", totalcharges="$1,234.50", **repairable),
        make_customer("B", **ambiguous),
    ]
    assert_rows_equal(
        to_repaired(make_raw_df(spark, rows)).select(*repairable, "totalcharges"),
        [("Yes", "One year", 12, 29.85, 1234.5), ("maybe", "Trial", 10, None, None)],
    )


def test_file_with_shifted_fields_is_flagged(spark, tmp_path):
    source_file(
        tmp_path / "good.data", [make_customer("A")] * 19 + [make_customer(None)]
    )
    files = source_file(
        tmp_path / "shifted.data",
        [make_customer("B")[:7] + make_customer("B")[8:]] * 20,
    )
    faults = summarise_file_faults(read_lines(spark, files)).drop("file_id")
    assert_rows_equal(
        faults, [(20, 1, 0, 0.05, 1.0, False), (20, 0, 20, 1.0, 0.05, True)]
    )


def test_longer_closing_period_captures_late_churn_events(spark):
    arrival_times = {"A": "2025-01-31 23:59:59", "B": "2025-02-01", "C": "2025-02-09"}
    churn_events = [
        update(update_id, customer_id, "2025-01-20", received_at, churn="Yes")
        for update_id, (customer_id, received_at) in enumerate(arrival_times.items())
    ]
    updates = to_curated(make_updates_df(spark, churn_events))
    assert_rows_equal(
        history.compute_restatements(updates), [(JANUARY, 1, 3, 2 / 3, 9)]
    )
    assert_rows_equal(
        history.compute_restatements(updates, closing_days=9), [(JANUARY, 3, 3, 0.0, 9)]
    )


def test_survival_curve_accounts_for_censored_customers(spark):
    observations = [(1, 1), (1, 0), (2, 0), (3, 1)]
    df = make_gold_df(
        spark, [{"tenure": tenure, "label": label} for tenure, label in observations]
    )
    assert_rows_equal(
        value.compute_survival_by_contract(df).drop("contract"),
        [(1, 4, 1, 1, 0.75), (2, 2, 0, 1, 0.75), (3, 1, 1, 0, 0.0)],
    )


def test_survival_curve_accumulates_across_tenure_buckets(spark):
    observations = [
        (0, 1),
        (65_535, 0),
        (65_536, 1),
        (65_537, 1),
        (10**6, 1),
        (2**31 - 1, 1),
    ]
    rows = [
        {"tenure": t, "label": churned, "contract": c}
        for t, churned in observations
        for c in ("x", None)
    ]
    curve = list(
        zip(observations, range(6, 0, -1), [5 / 6, 5 / 6, 5 / 8, 5 / 12, 5 / 24, 0.0])
    )
    assert_rows_equal(
        value.compute_survival_by_contract(make_gold_df(spark, rows)),
        [
            (c, t, n, churned, 1 - churned, survival)
            for (t, churned), n, survival in curve
            for c in ("x", None)
        ],
    )


def test_bundle_at_minimum_support_is_included(spark):
    df = curated(
        spark, *[make_customer("A", techsupport="Yes")] * 7, *[make_customer("B")] * 93
    )
    assert_rows_equal(
        rates.find_frequent_service_bundles(df, 0.07),
        [("techsupport", 1, 7, 0, 0.07, 0.0)],
    )


def test_monthly_reports_track_new_churned_and_reactivated_customers(spark):
    gold_df = make_gold_df(
        spark, [{"customerid": "old"}, {"customerid": "gone", "label": 1}]
    )
    updates = to_curated(
        make_updates_df(
            spark,
            [
                update(1, "old", "2025-01-05", "2025-04-01", monthlycharges="30"),
                update(2, "new", "2025-01-09", "2025-04-01", monthlycharges="50"),
                update(3, "old", "2025-03-01", "2025-04-01", churn="Yes"),
                update(4, "gone", "2025-03-02", "2025-04-01", monthlycharges="15"),
                update(5, "new", "2025-03-03", "2025-04-01", monthlycharges="48"),
            ],
        )
    )
    assert_rows_equal(
        monthly.compute_revenue_bridge(gold_df, updates),
        [
            (JANUARY, 20.0, 50.0, 0.0, 10.0, 0.0, 0.0, 80.0),
            (MARCH, 80.0, 0.0, 15.0, 0.0, 2.0, 30.0, 63.0),
        ],
    )
    assert_rows_equal(
        monthly.compute_cohort_retention(gold_df, updates),
        [(JANUARY, n, 1, 1, 1.0) for n in range(3)],
    )
    assert_rows_equal(
        monthly.compute_churn_after_price_change(gold_df, updates),
        [("large_rise", 1, 1, 1, 1.0), ("small_cut", 1, 0, 0, None)],
    )
