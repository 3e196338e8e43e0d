"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

from churnlake.cli import main
from churnlake.cli.reports import QUERIES
from churnlake.plans.exports import extract_stored_features
from churnlake.plans.lake import LAYER_TABLES
from churnlake.sources.document_store import JsonFolderStore
from churnlake.streaming.customers import ChurnAlerts
from tests import odd_data
from tests.support import (
    TEST_SPARK_CONFIG,
    make_customer,
    get_data_file_mtimes,
    collect_sorted_rows,
    source_file,
    stop,
    update,
)

REPO_ROOT = Path(__file__).parents[1]
RECORDS = [
    make_customer("A", churn="Yes", tenure="1", contract="One year "),
    make_customer("B", contract="One year"),
    make_customer("C", contract=None),
    make_customer("D", contract="3/6: 50%", tenure="-1"),
]
UPDATES = [update(1, "B", "2025-03-01", "2025-03-02", contract="Two year", churn="Yes")]


@pytest.fixture
def source(tmp_path):
    return source_file(tmp_path / "source" / "customers.data", RECORDS).path


@pytest.fixture
def updates(tmp_path):
    odd_data.write_parquet_file(
        tmp_path / "updates" / "march.parquet", "customer_updates", UPDATES
    )
    return tmp_path / "updates"


@pytest.fixture
def at(lake, tmp_path):
    """Return the CLI options that select the test's lake."""
    return ["--env", lake.env, "--user", "tester", "--base-path", tmp_path / "base"]


@pytest.fixture
def run(spark):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status

    return run_command


def test_jobs_run_individually(spark, lake, run, at, source, tmp_path, capsys):
    feature_table = f"{lake.env}_functional.master_churn"
    export_dir = tmp_path / "export"
    store_args = ["--store-option", f"path={tmp_path / 'collection'}"]
    run("workload", *at, "--source", source)
    for job in (
        "landing",
        "conform",
        "quarantine",
        "curated",
        "functional",
        "repair",
        "reconcile",
    ):
        run(job, *at)
    run("preview", *at, "--columns", "customerid", "label")
    run("export-csv", "--table", feature_table, "--output", export_dir)
    run("load-documents", "--export", export_dir, "--infer-schema", *store_args)
    inferred_df = extract_stored_features(
        JsonFolderStore(spark, str(tmp_path / "collection")).documents()
    )
    expected_types = ",".join(
        ["string", *["integer"] * 5, "decimal", "decimal", "integer", "string"]
    )
    assert collect_sorted_rows(inferred_df, "customerid", "tenure", "field_types")[
        0
    ] == ("A", 1.0, expected_types)
    run("export-documents", "--table", feature_table, *store_args)
    run("upsert-documents", "--export", export_dir, *store_args)
    run("repair-labels", *store_args)
    run(
        "export-source",
        "--table",
        f"{lake.env}_landing.customers",
        "--output",
        tmp_path / "again",
    )
    run("workload", *at, "--source", tmp_path / "again")

    assert sorted(map(tuple, lake.table("workload").read().collect())) == RECORDS
    assert collect_sorted_rows(
        lake.table("curated", "customers_quarantine").read(), "customerid"
    ) == [("D",)]
    assert len(get_data_file_mtimes(str(export_dir))) == 1
    assert JsonFolderStore(spark, str(tmp_path / "collection")).count() == 3
    capsys.readouterr()
    run("check-documents", "--export", export_dir, *store_args)
    stdout = "".join(capsys.readouterr().out.split())
    assert "counts_match|true" in stdout and "churned_documents|1" in stdout

    run("curated", *at, "--no-validate", "--source-layer", "workload")
    assert lake.table("curated").read().count() == len(RECORDS)
    run("reconcile", *at, status=1)


def test_maintenance_model_and_report_commands(
    spark, lake, run, at, source, updates, tmp_path
):
    run("run", *at, "--source", source, "--until", "curated")
    run("run", *at, "--source", source, "--resume")
    run("train", *at)
    run("score", *at, "--source", source)
    assert lake.table("functional", "churn_scores").read().count() == 3

    for output in ("alerts", "scores", "documents"):
        run("stream-updates", output, *at, "--updates", updates)
        assert get_data_file_mtimes(f"{lake.folder('streams')}/{output}/{output}")
    run("stream-source", *at, "--source", source, status=1)

    run("history", *at, "--updates", updates)
    assert lake.table("curated", "customer_history").read().count() == 1
    run("upsert-curated", *at, "--updates", updates)
    run(
        "refresh-features", *at, "--updates", updates, "--received-before", "2025-04-01"
    )
    run("compact", *at, "--layer", "curated")
    run("report", "gold_kpis", *at, "--output", tmp_path / "kpis")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "kpis"))) == [
        (3, 2, 2 / 3, 3, 2)
    ]
    schema_path = REPO_ROOT / "churnlake" / "sources" / "customer_record.avsc"
    run("report", "schema_violation_report", *at, "--schemas", schema_path)
    run("report", "source_header_check", *at, "--source", source)
    run("report", "store_export_diff", *at)
    run("report", "gold_as_of", *at, "--updates", updates, "--set", "moment=2025-02-01")
    run("report", "gold_as_of", *at, status=1)


def test_streamed_lake_supports_upsert_and_lists_superseded_dirs(
    lake, run, at, source, updates, capsys
):
    run("stream-source", *at, "--source", source)
    run("curated", *at)
    run("upsert-curated", *at, "--updates", updates)
    odd_data.write_parquet_file(updates / "replay.parquet", "customer_updates", UPDATES)
    run("stream-updates", "quality", *at, "--updates", updates, "--files-per-batch", 1)

    capsys.readouterr()
    run("superseded", *at)
    superseded_dirs = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert [directory.parent.name for directory in superseded_dirs] == [
        "figures",
        "customers",
    ]
    assert superseded_dirs[1].name == "contract=One year"
    curated_rows = collect_sorted_rows(
        lake.table("curated").read(), "customerid", "contract"
    )
    assert sorted(curated_rows) == [("A", "One year "), ("B", "Two year"), ("C", None)]


def test_already_upserted_churn_still_triggers_alert(
    spark, lake, run, at, source, updates
):
    run("run", *at, "--source", source, "--until", "curated")
    run("upsert-curated", *at, "--updates", updates)
    alerts = ChurnAlerts(spark, f"{lake.folder('streams')}/alerts", stop)
    for _ in range(2):
        run("stream-updates", "alerts", *at, "--updates", updates)
        assert collect_sorted_rows(alerts.result(), "customerid", "update_id") == [
            ("B", 1)
        ]


def test_publish_reregisters_complete_lake_without_rewriting_data(
    spark, lake, run, at, source, tmp_path
):
    run("run", *at, "--source", source, "--until", "curated")
    run("publish", *at, status=1)
    run("functional", *at)
    for layer in LAYER_TABLES:
        lake.database(layer).unregister()
    assert spark.catalog.listDatabases(f"{lake.env}*") == []

    mtimes_before = get_data_file_mtimes(str(tmp_path / "base"))
    for _ in range(2):
        run("publish", *at)
        assert spark.sql(f"FROM {lake.env}_functional.master_churn").count() == 3
    assert get_data_file_mtimes(str(tmp_path / "base")) == mtimes_before


def test_landing_accepts_custom_table_list(lake, run, at, source, updates):
    run("workload", *at, "--source", source)
    run("link-updates", *at, "--updates", updates, "--layer", "workload")
    run("landing", *at, "--tables", "churnlake.plans.layers:LANDING_WITH_UPDATES")
    assert collect_sorted_rows(lake.table("landing", "updates").read()) == UPDATES


def test_curated_accepts_custom_table_list(lake, run, at, source, updates):
    run("run", *at, "--source", source, "--until", "landing")
    run("link-updates", *at, "--updates", updates)
    run("curated", *at, "--tables", "churnlake.plans.layers:WITH_UPDATES")
    assert collect_sorted_rows(
        lake.table("curated", "updates").read(), "update_id", "tenure"
    ) == [(1, 10)]


def test_query_cleans_up_scratch_databases(spark, run, odd_dir):
    run("query", "partition_repair", "--data-dir", odd_dir)
    assert spark.catalog.listDatabases("scratch*") == []


def test_query_accepts_parameters(spark, run, odd_dir, tmp_path):
    query_args = ["query", "top_churned_by_value", "--data-dir", odd_dir]
    run(
        *query_args,
        "--set",
        "per_contract=2",
        "--output",
        tmp_path / "top",
        "--format",
        "csv",
    )
    assert set(
        collect_sorted_rows(
            spark.read.csv(str(tmp_path / "top"), header=True), "rank_no"
        )
    ) == {
        ("1",),
        ("2",),
    }
    run(*query_args, "--set", "unknown=2", status=1)
    run(*query_args, "--output", tmp_path / "top", status=1)


@pytest.mark.parametrize("job", ["landing", "curated", "functional", "train"])
def test_job_exits_nonzero_when_input_is_missing(run, at, job):
    run(job, *at, status=1)


@pytest.fixture
def submit(tmp_path):
    """Run commands in a subprocess, from a directory where Spark tasks cannot import the library."""

    def submit_command(*args):
        command = [sys.executable, REPO_ROOT / "run_job.py", *args]
        command += [f"--conf={key}={value}" for key, value in TEST_SPARK_CONFIG.items()]
        result = subprocess.run(
            command, cwd=tmp_path, capture_output=True, text=True, timeout=300
        )
        assert result.returncode == 0, result.stderr[-3000:]
        return result.stdout

    return submit_command


def test_separate_processes_share_data_through_storage(
    lake, run, submit, at, source, updates
):
    run("run", *at, "--source", source, "--until", "functional")
    submit("refresh-features", *at, "--updates", updates)
    assert sorted(
        collect_sorted_rows(
            lake.table("functional").read(), "customerid", "contract", "label"
        )
    ) == [
        ("A", "One year ", 1),
        ("B", "Two year", 1),
        ("C", None, 0),
    ]
    assert "intercept" in submit("train", *at)


def test_hive_metastore_persists_tables_across_processes(
    lake, submit, at, source, tmp_path
):
    submit("workload", *at, "--source", source, "--hive")
    submit(
        "export-csv",
        "--table",
        f"{lake.env}_workload.customers",
        "--output",
        "out",
        "--hive",
    )
    (export_file,) = get_data_file_mtimes(str(tmp_path / "out"))
    assert len(export_file.read_text().splitlines()) == 1 + len(RECORDS)


def test_every_query_is_documented():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
    assert all(query.__doc__ for query in QUERIES.values())
