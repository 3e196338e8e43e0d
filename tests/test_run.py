"""Tests for end-to-end pipeline runs, including failure and resumption."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from churnlake.errors import LakeError
from churnlake.operators.curation import to_curated
from churnlake.plans import layers
from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.plans.run import STAGES, LakeRun
from churnlake.sources.delimited import TextFiles
from tests.support import (
    make_customer,
    get_data_file_mtimes,
    inject_task_failure,
    collect_sorted_rows,
    source_file,
)

RECORDS = [
    make_customer("A", churn="Yes"),
    make_customer("B", contract=None),
    make_customer(None, churn="Yes"),
]
EXPECTED_STAGE_COUNTS = sorted(
    [(stage, 3, 2) for stage in STAGES[:2]] + [(stage, 2, 1) for stage in STAGES[2:]]
)


@pytest.fixture
def source(tmp_path):
    return source_file(tmp_path / "source" / "customers.data", RECORDS)


def test_resume_after_curated_layer_failure(lake, source):
    failing_customers = replace(
        layers.CUSTOMERS, quality=lambda df, _: inject_task_failure(to_curated(df))
    )
    with pytest.raises(Exception, match="stopped for the test"):
        LakeRun(lake, source, customers=failing_customers).start()
    with pytest.raises(LakeError, match="has not finished"):
        layers.load_functional(lake)
    mtimes_before = [get_data_file_mtimes(lake.folder(layer)) for layer in STAGES[:2]]

    resumed_run = LakeRun(lake, source)
    resumed_run.resume()
    assert collect_sorted_rows(resumed_run.counts()) == EXPECTED_STAGE_COUNTS
    assert [
        get_data_file_mtimes(lake.folder(layer)) for layer in STAGES[:2]
    ] == mtimes_before


def test_resume_recovers_from_catalog_loss_between_stages(lake, source):
    for stage in STAGES:
        for layer in LAYER_TABLES:
            lake.spark.sql(f"DROP TABLE IF EXISTS {lake.table(layer).full_name}")
        LakeRun(lake, source).resume(until=stage)
    assert collect_sorted_rows(LakeRun(lake, source).counts()) == EXPECTED_STAGE_COUNTS


def test_resume_uses_latest_run_even_if_it_failed_immediately(lake, source, tmp_path):
    LakeRun(lake, source).start(until="workload")
    latest_run = LakeRun(lake, TextFiles(str(tmp_path / "delayed")))
    with pytest.raises(AnalysisException):
        latest_run.start()
    source_file(tmp_path / "delayed" / "customers.data", [make_customer("new")])
    latest_run.resume(until="workload")
    assert collect_sorted_rows(lake.table("workload").read(), "customerid") == [
        ("new",)
    ]


def test_resume_rejects_different_source_files(lake, source):
    LakeRun(lake, source).start(until="workload")
    with pytest.raises(LakeError, match="the run to resume loaded"):
        LakeRun(lake, TextFiles("elsewhere")).resume()


def test_rerun_is_idempotent_and_does_not_modify_other_environments(
    lake, source, tmp_path
):
    other_lake = Lake(lake.spark, f"{lake.env}_b", "tester", str(tmp_path / "base"))
    LakeRun(other_lake, source).start(until="landing")
    other_mtimes = get_data_file_mtimes(str(tmp_path / "base"))

    LakeRun(lake, source).start()
    rerun = LakeRun(
        Lake(lake.spark, lake.env.upper(), "tester", str(tmp_path / "base")), source
    )
    rerun.start()
    assert collect_sorted_rows(rerun.counts()) == EXPECTED_STAGE_COUNTS
    assert other_mtimes.items() <= get_data_file_mtimes(str(tmp_path / "base")).items()
