"""Tests that streaming jobs produce the same output regardless of batching or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from churnlake.models.logistic import fit_logistic
from churnlake.sources.dataset import DataFolder
from churnlake.sources.versions import ClusteredFolder, VersionedFolder
from churnlake.streaming import sql
from churnlake.streaming.arrivals import (
    read_source_stream,
    read_update_stream,
    deduplicate_updates,
)
from churnlake.streaming.customers import ChurnAlerts, ContractKpis, DocumentSync
from churnlake.streaming.daily import DailyChurn, QualityMonitor
from churnlake.streaming.logs import ChurnScoring, FeatureLog, SourceIngest
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    make_customer,
    make_gold_df,
    collect_sorted_rows,
    session_settings,
    source_file,
    run_sql_to_pandas,
    stop,
    update,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(job_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after writing the last batch."""
    for commits_dir in Path(job_dir.removeprefix("file:")).glob(
        "checkpoints/*/commits"
    ):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, tmp_path, job_class, *job_args):
    """Process shuffled edge-case updates in two runs separated by a simulated crash; return the job."""
    updates = odd_data.tables()["customer_updates"]
    random.Random(4).shuffle(updates)
    input_dir = tmp_path / "arrivals"
    job_dir = str(tmp_path / "job")
    for run_parts in ([0, 1], [2]):
        for part in run_parts:
            odd_data.write_parquet_file(
                input_dir / f"{part}.parquet", "customer_updates", updates[part::3]
            )
        delete_last_commit(job_dir)
        job = job_class(spark, job_dir, *job_args)
        job.run(read_update_stream(spark, str(input_dir), files_per_batch=1))
    return job


def get_update_ids(data_dir, condition):
    ids_pdf = run_sql_to_pandas(
        data_dir, f"SELECT DISTINCT update_id FROM typed_updates WHERE {condition}"
    )
    return [(update_id,) for update_id in sorted(ids_pdf.update_id)]


@pytest.mark.parametrize(
    ("job_class", "statement"),
    [
        pytest.param(DocumentSync, sql.STREAM_DOCUMENT_UPSERT, id="documents"),
        pytest.param(ContractKpis, sql.STREAM_CONTRACT_KPIS, id="kpis"),
        pytest.param(QualityMonitor, sql.STREAM_QUALITY_MONITOR, id="quality"),
    ],
)
def test_restarted_job_matches_reference_sql(
    spark, tmp_path, odd_dir, job_class, statement
):
    assert_matches_sql(
        run_with_restart(spark, tmp_path, job_class).result(), odd_dir, statement
    )


def test_kpis_are_correct_after_ledger_compaction(
    spark, tmp_path, odd_dir, monkeypatch
):
    monkeypatch.setattr("churnlake.sources.versions.FOLD_AT", 2)
    job = run_with_restart(spark, tmp_path, ContractKpis)
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_CONTRACT_KPIS)


def test_kpis_count_batch_once_after_failed_ledger_write(spark, tmp_path, monkeypatch):
    def process_update(update_id, **overrides):
        updates = [update(update_id, "A", None, "2025-01-01", **overrides)]
        odd_data.write_parquet_file(
            tmp_path / "in" / f"{update_id}.parquet", "customer_updates", updates
        )
        stream_df = read_update_stream(spark, str(tmp_path / "in"))
        return collect_sorted_rows(
            ContractKpis(spark, str(tmp_path / "job")).run(stream_df)
        )

    process_update(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ClusteredFolder, "append", stop)
        process_update(2, contract="One year")
    assert process_update(3, contract="Two year", churn="Yes") == [
        ("Two year", 1, 1, 1.0)
    ]


def test_single_customer_lookup_avoids_full_scan(spark, tmp_path):
    folder = ClusteredFolder(spark, str(tmp_path), "customerid string", "customerid")
    customers_df = spark.range(400_000).selectExpr("string(id) AS customerid")
    folder.replace(customers_df)
    candidates_df = folder.read_near(customers_df.where("customerid = '7'"))
    assert ("7",) in candidates_df.collect()
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_feature_log_quarantines_each_invalid_update_once(spark, tmp_path, odd_dir):
    job = run_with_restart(spark, tmp_path, FeatureLog)
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_GOLD_APPEND)
    assert collect_sorted_rows(job.quarantine(), "update_id") == get_update_ids(
        odd_dir, "NOT passes"
    )


def test_daily_churn_quarantines_each_late_update_once(spark, tmp_path, odd_dir):
    job = run_with_restart(spark, tmp_path, DailyChurn)
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_DAILY_CHURN)
    late_condition = (
        "passes AND (received_at <= changed_at + INTERVAL 7 DAY) IS NOT TRUE"
    )
    assert collect_sorted_rows(job.set_aside(), "update_id") == get_update_ids(
        odd_dir, late_condition
    )


def test_alerts_are_emitted_once_for_first_churn_report(spark, tmp_path, odd_dir):
    job = run_with_restart(
        spark, tmp_path, ChurnAlerts, DataFolder(spark, odd_dir).curated
    )
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_CHURN_ALERTS)


def test_unfitted_model_emits_one_null_score_per_valid_update(spark, tmp_path, odd_dir):
    fit_logistic(make_gold_df(spark, [{}])).save(spark, str(tmp_path / "model"))
    scores_df = run_with_restart(
        spark, tmp_path, ChurnScoring, str(tmp_path / "model")
    ).result()
    assert collect_sorted_rows(scores_df, "update_id") == get_update_ids(
        odd_dir, "passes"
    )
    assert set(collect_sorted_rows(scores_df, "churn_probability")) == {(None,)}


def test_each_source_file_is_ingested_once(spark, lake, tmp_path):
    for name, contract in (("first", "One year"), ("second", "012"), ("third", None)):
        records = [make_customer("A", contract=contract)] * 2
        files = source_file(tmp_path / "arrivals" / f"{name}.data", records)
        job = SourceIngest(lake)
        delete_last_commit(job.folder)
        spark.sql(f"DROP TABLE IF EXISTS {lake.table('landing').full_name}")
        landing_df = job.run(read_source_stream(spark, files))
    assert (
        collect_sorted_rows(landing_df, "contract")
        == [(None,)] * 2 + [("012",)] * 2 + [("One year",)] * 2
    )


def test_replayed_updates_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = [update(1, "A", None, "2025-01-01")] * 5000
    odd_data.write_parquet_file(
        tmp_path / "arrivals" / "flood.parquet", "customer_updates", duplicates
    )
    deduplicated_df = deduplicate_updates(
        read_update_stream(spark, str(tmp_path / "arrivals"))
    )
    writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )


def test_sink_failure_stops_all_streaming_queries(
    spark, tmp_path, odd_dir, monkeypatch
):
    monkeypatch.setattr(VersionedFolder, "replace", stop)
    stream_df = read_update_stream(
        spark, DataFolder(spark, odd_dir).path("customer_updates")
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        DailyChurn(spark, str(tmp_path)).run(stream_df, interval="1 second")
    assert spark.streams.active == []
