"""Tests that compare the models with brute-force NumPy references on data curated by DuckDB."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlake.errors import LakeError
from churnlake.models import evaluation, hazard, queries
from churnlake.models.attributes import fit_attribute_model, reason_codes
from churnlake.models.inputs import get_term_names
from churnlake.models.logistic import GOLD_FEATURES, LogisticModel, fit_logistic
from churnlake.models.scoring import score
from churnlake.models.segments import with_segments
from churnlake.models.training import TrainingSet
from churnlake.operators.curation import to_curated
from churnlake.schemas import ATTRIBUTE_COLUMNS, MEASURE_COLUMNS
from churnlake.sources.dataset import DataFolder
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.streaming.queries import stream_churn_scoring
from tests.support import (
    make_customer,
    make_gold_df,
    make_raw_df,
    collect_sorted_rows,
    run_sql_to_pandas,
)

TERMS = get_term_names(GOLD_FEATURES)
TRAINING_SQL = "SELECT * FROM valid_customers"
VALID_SOURCE_SQL = "SELECT * FROM typed_source WHERE passes ORDER BY file_id, line_no"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def gold(data_dir):
    return run_sql_to_pandas(data_dir, TRAINING_SQL)


def standardise_features(pdf, train_pdf, terms=TERMS):
    def encode_features(frame):
        flags = {
            "one_year": frame.contract == "One year",
            "two_year": frame.contract == "Two year",
        }
        return (
            frame.assign(**flags)[terms]
            .astype(float)
            .replace([np.inf, -np.inf], np.nan)
        )

    means = encode_features(train_pdf).mean()
    stddevs = encode_features(train_pdf).fillna(means).std()
    return ((encode_features(pdf) - means) / stddevs).fillna(0).to_numpy()


def reference_weights(train_pdf, penalty=0.01):
    """Fit logistic regression by gradient descent and return the weights, intercept last."""
    x = np.column_stack(
        [standardise_features(train_pdf, train_pdf), np.ones(len(train_pdf))]
    )
    labels = train_pdf["label"].to_numpy()
    weights = np.zeros(x.shape[1])
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-x @ weights)) - labels
        weights -= 2 * (errors @ x / len(x) + penalty * np.append(weights[:-1], 0))
    return weights


def reference_probabilities(pdf, train_pdf, penalty=0.01):
    *weights, intercept = reference_weights(train_pdf, penalty)
    return 1 / (1 + np.exp(-standardise_features(pdf, train_pdf) @ weights - intercept))


def reference_auc(labels, probabilities):
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    return (
        1
        + np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
    ) / 2


def test_odds_ratios_match_reference_model(spark, data_dir, gold):
    expected = dict(zip([*TERMS, "intercept"], np.exp(reference_weights(gold))))
    assert dict(queries.churn_logistic_fit(spark, data_dir).collect()) == pytest.approx(
        expected
    )


def test_constant_and_all_missing_features_get_zero_weight(spark):
    common = {"monthlycharges": 0.1, "totalcharges": math.nan, "seniorcitizen": None}
    rows = [{**common, "tenure": n, "label": int(n < 30)} for n in range(99)]
    ratios = dict(fit_logistic(make_gold_df(spark, rows)).odds_ratios(spark).collect())
    assert {term for term, ratio in ratios.items() if ratio != 1} == {
        "tenure",
        "intercept",
    }


def test_single_class_model_is_not_fitted_but_still_scores(spark):
    df = make_gold_df(spark, [{"tenure": 1}, {"tenure": 2}])
    model = fit_logistic(df)
    assert model.odds_ratios(spark).isEmpty()
    assert df.select(model.probability()).first()[0] == pytest.approx(0.25)
    assert set(dict(hazard.estimate_hazard_ratios(df).collect()).values()) == {1.0}


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.churn_logistic_fit, 0),
        (queries.churn_hazard_fit, 7),
        (queries.churn_cross_validation, 15),
        (queries.churn_gains_table, 0),
        (queries.churn_attribute_model, 0),
        (queries.churn_reason_codes, 0),
        (queries.customer_segments, 0),
        (stream_churn_scoring, 0),
    ],
)
def test_models_handle_empty_tables(spark, empty_dir, query, row_count):
    assert len(query(spark, empty_dir).collect()) == row_count


@pytest.mark.parametrize("months", [hazard.RANGE_MONTHS, 10])
def test_hazard_fit_converges_to_optimum(spark, data_dir, gold, monkeypatch, months):
    monkeypatch.setattr(hazard, "RANGE_MONTHS", months)
    ratios = dict(queries.churn_hazard_fit(spark, data_dir).collect())
    x = standardise_features(gold, gold, list(ratios))
    weights = np.log(list(ratios.values()))
    tenures = gold.tenure.to_numpy()
    risks = np.exp(x @ weights)
    gradient = 0.01 * weights
    for event_idx in np.flatnonzero(gold["label"]):
        at_risk = risks * (tenures >= tenures[event_idx])
        gradient += (at_risk @ x / at_risk.sum() - x[event_idx]) / len(x)
    assert np.abs(gradient).max() < 1e-8


def test_partial_likelihood_scans_rows_once_with_many_distinct_tenures(spark):
    feature_columns = {
        feature.column: F.col("id") % (2 + n)
        for n, feature in enumerate(hazard.HAZARD_INPUTS)
    }
    outcomes = {
        "tenure": F.col("id") * 9,
        "label": F.col("id") % 2,
        "contract": F.lit("One year"),
    }
    gold_df = spark.range(20_000).withColumns(feature_columns | outcomes)
    rows_scanned = spark.sparkContext.accumulator(0)
    with TrainingSet.of(
        gold_df, hazard.HAZARD_INPUTS, ["label", "tenure"]
    ) as training_set:
        original_by_batch = training_set.by_batch
        training_set.by_batch = lambda summarise, schema: original_by_batch(
            lambda *batch: rows_scanned.add(batch[1].shape[1]) or summarise(*batch),
            schema,
        )
        loss, _, _ = hazard._partial_likelihood(
            training_set, np.zeros(training_set.width)
        )
    assert rows_scanned.value == 20_000
    assert loss == pytest.approx(np.log(np.arange(1, 20_000, 2)).sum())


def test_auc_is_exact_for_close_and_extreme_scores(spark):
    scores = [0.0, 1e-9, 2e-9, 2e-9, 25.0, 30.0, -1e300]
    labels = [0, 1, 0, 1, 0, 1, 1]
    scored_df = create_local_dataframe(
        spark, list(zip(scores, labels)), "log_odds double, label int"
    )
    assert evaluation.compute_classification_metrics(
        scored_df, []
    ).first().auc == pytest.approx(5.5 / 12, abs=1e-12)


def test_rare_category_affects_scores_and_reason_codes(spark, tmp_path):
    payment_methods = {"Mailed check": (9_900, 10), "Pigeon": (50, 90), None: (50, 0)}
    records = [
        make_customer(
            f"{method}{n}",
            paymentmethod=method,
            churn="Yes" if n * 2 % 100 < churn_percent else "No",
        )
        for method, (count, churn_percent) in payment_methods.items()
        for n in range(count)
    ]
    curated_df = to_curated(make_raw_df(spark, records))
    fit_attribute_model(curated_df).save(spark, str(tmp_path))
    model = LogisticModel.load(spark, str(tmp_path))

    scoring_df = make_raw_df(
        spark,
        [
            make_customer("A", paymentmethod=method)
            for method in [*payment_methods, "Unseen"]
        ],
    )
    scores = score(to_curated(scoring_df), model, keep=["paymentmethod"])
    probabilities = dict(scores.select("paymentmethod", "churn_probability").collect())
    assert probabilities["Pigeon"] > 0.5 > probabilities["Unseen"] > probabilities[None]
    reasons = collect_sorted_rows(
        reason_codes(curated_df, model), "attribute_name", "attribute_value"
    )
    assert reasons == [("paymentmethod", "Pigeon")] * 5


def test_scores_gains_and_calibration_match_reference_model(spark, data_dir, gold):
    source_pdf = run_sql_to_pandas(data_dir, VALID_SOURCE_SQL)
    probabilities = reference_probabilities(source_pdf, gold)
    labels = source_pdf["label"].to_numpy()

    scores = (
        queries.churn_risk_scores(spark, data_dir)
        .orderBy("file_id", "line_no")
        .toPandas()
    )
    assert scores.customerid.tolist() == source_pdf.customerid.tolist()
    assert scores.churn_probability.to_numpy() == pytest.approx(probabilities, abs=1e-7)

    gains = queries.churn_gains_table(spark, data_dir).collect()
    assert sorted(row.threshold_percent for row in gains) == list(range(5, 100, 5))
    for threshold_percent, *metrics in gains:
        flagged = labels[probabilities >= threshold_percent / 100]
        precision = flagged.mean() if len(flagged) else None
        lift = precision and precision / labels.mean()
        expected = [
            len(flagged),
            flagged.sum(),
            precision,
            flagged.sum() / labels.sum(),
            lift,
        ]
        assert metrics == pytest.approx(expected)

    bands = queries.churn_calibration(spark, data_dir).collect()
    assert sum(band.row_count for band in bands) == len(source_pdf)
    for band_no, *metrics in bands:
        p, y = (
            values[np.floor(probabilities * 10) + 1 == band_no]
            for values in (probabilities, labels)
        )
        z_score = (y - p).sum() / np.sqrt(p @ (1 - p))
        assert metrics == pytest.approx(
            [len(y), y.sum(), p.mean(), y.mean(), z_score], abs=1e-5
        )


def test_revenue_at_risk_weights_active_customers_by_churn_probability(
    spark, data_dir, gold
):
    charge = gold.monthlycharges.replace([np.inf, -np.inf], np.nan)
    active_pdf = gold.assign(chance=reference_probabilities(gold, gold), charge=charge)[
        gold["label"] == 0
    ]
    expected = {
        contract
        or None: pytest.approx(
            [
                len(group),
                group.chance.sum(),
                group.charge.sum(),
                (group.chance * group.charge).sum(),
            ]
        )
        for contract, group in active_pdf.groupby(active_pdf.contract.fillna(""))
    }
    actual = queries.revenue_at_risk(spark, data_dir).collect()
    assert {contract: metrics for contract, *metrics in actual} == expected


def test_streaming_scores_match_reference_model(spark, data_dir, gold):
    updates = run_sql_to_pandas(
        data_dir, "SELECT * FROM valid_updates ORDER BY update_id"
    )
    scores = stream_churn_scoring(spark, data_dir).orderBy("update_id").toPandas()
    assert scores.update_id.tolist() == updates.update_id.tolist()
    expected = reference_probabilities(updates, gold)
    assert scores.churn_probability.to_numpy() == pytest.approx(expected, abs=1e-7)


def test_cross_validation_refits_each_fold_and_evaluates_held_out_rows(spark, odd_dir):
    gold_pdf = run_sql_to_pandas(odd_dir, TRAINING_SQL)
    gold_df = DataFolder(spark, odd_dir).gold()
    fold_by_customer = dict(
        gold_df.select(
            "customerid", evaluation.assign_fold(gold_df.customerid, 5)
        ).collect()
    )
    folds = gold_pdf.customerid.map(fold_by_customer)

    report = queries.churn_cross_validation(spark, odd_dir).toPandas()
    assert len(report) == 15
    for row in report.itertuples():
        test_pdf = gold_pdf[folds == row.fold_no]
        train_pdf = gold_pdf[folds != row.fold_no]
        probabilities = reference_probabilities(test_pdf, train_pdf, row.penalty)
        losses = -np.log(
            np.where(test_pdf["label"] == 1, probabilities, 1 - probabilities)
        )
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert row.auc == pytest.approx(
            reference_auc(test_pdf["label"], probabilities), abs=1e-9
        )
        assert row.log_loss == pytest.approx(losses.mean())
    best_penalty = report.groupby("penalty").log_loss.mean().idxmin()
    assert report.chosen.tolist() == (report.penalty == best_penalty).tolist()


def test_attribute_model_outperforms_feature_model_on_unseen_customers(
    spark, sample_dir
):
    gold_pdf = run_sql_to_pandas(sample_dir, TRAINING_SQL)
    source_pdf = run_sql_to_pandas(sample_dir, VALID_SOURCE_SQL)
    scores = queries.churn_attribute_model(spark, sample_dir).toPandas()
    baseline_auc = reference_auc(
        source_pdf["label"], reference_probabilities(source_pdf, gold_pdf)
    )
    assert len(scores) == len(source_pdf)
    assert reference_auc(scores["label"], scores.churn_probability) > baseline_auc


def test_attribute_model_round_trips_and_scores_edge_case_records(
    spark, odd_dir, tmp_path
):
    with pytest.raises(LakeError, match="no model"):
        LogisticModel.load(spark, str(tmp_path))
    fit_logistic(make_gold_df(spark, [])).save(spark, str(tmp_path))
    model = fit_attribute_model(DataFolder(spark, odd_dir).curated())
    model.save(spark, str(tmp_path))
    assert LogisticModel.load(spark, str(tmp_path)) == model

    records = [
        make_customer("unseen", **dict.fromkeys(ATTRIBUTE_COLUMNS, "never seen")),
        make_customer(
            "nulls",
            **dict.fromkeys([*ATTRIBUTE_COLUMNS, "monthlycharges", "totalcharges"]),
        ),
        make_customer("extreme", monthlycharges="1.7e308", totalcharges="-1.7e308"),
        make_customer("not finite", monthlycharges="NaN", totalcharges="Infinity"),
    ]
    scores = score(to_curated(make_raw_df(spark, records)), model).collect()
    assert [0 <= row.churn_probability <= 1 for row in scores] == [True] * len(records)


def test_reason_codes_identify_simulated_churn_drivers(spark):
    rng = np.random.default_rng(2)
    records = []
    for i in range(3000):
        fiber, electronic_check, paperless = rng.random(3) < 0.5
        churned = rng.random() < 1 / (
            1 + math.exp(4 - 3 * fiber - 2 * electronic_check - paperless)
        )
        attributes = {
            "internetservice": "Fiber optic" if fiber else "DSL",
            "paymentmethod": "Electronic check" if electronic_check else "Mailed check",
            "paperlessbilling": "Yes" if paperless else "No",
        }
        records.append(
            make_customer(str(i), churn="Yes" if churned else "No", **attributes)
        )
    model = fit_attribute_model(to_curated(make_raw_df(spark, records)))

    churn_drivers = {
        "internetservice": "Fiber optic",
        "paymentmethod": "Electronic check",
        "paperlessbilling": "Yes",
    }
    scoring_records = [
        make_customer(customer_id, **churn_drivers)
        for customer_id in ("risky", "risky", "gone")
    ]
    scoring_records += [
        make_customer("risky"),
        make_customer("safe"),
        make_customer("gone", churn="Yes"),
    ]
    reasons = reason_codes(to_curated(make_raw_df(spark, scoring_records)), model)
    assert collect_sorted_rows(
        reasons, "customerid", "reason_no", "attribute_name", "attribute_value"
    ) == [
        ("risky", reason_no, *driver)
        for reason_no, driver in enumerate(churn_drivers.items(), start=1)
    ]


def test_segments_converge_with_lower_inertia_than_tenure_quartiles(
    spark, data_dir, gold
):
    pdf = queries.customer_segments(spark, data_dir).toPandas()
    has_finite_charges = np.isfinite(pdf.monthlycharges) & np.isfinite(pdf.totalcharges)
    assert len(pdf) == len(gold) and pdf.segment_no.notna().equals(has_finite_charges)

    measures = pdf.loc[has_finite_charges, list(MEASURE_COLUMNS)]
    segments = pdf.segment_no[has_finite_charges]
    points = (measures - measures.mean()) / measures.std()
    centroids = points.groupby(segments).mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.tenure.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments).mean() >= 0.99

    def compute_inertia(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(segments) <= compute_inertia(
        pd.qcut(measures.tenure, 4, labels=False)
    )


@pytest.mark.parametrize(
    "tenures", [[5] * 9, [1, 1, 1, 7], [3] * 50 + [2, 4, 9], [0, 1, 2] + [10**6] * 20]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, tenures):
    segments = with_segments(
        make_gold_df(spark, [{"tenure": tenure} for tenure in tenures])
    )
    expected = {
        (tenure, segment_no)
        for segment_no, tenure in enumerate(sorted(set(tenures)), start=1)
    }
    assert set(collect_sorted_rows(segments, "tenure", "segment_no")) == expected
