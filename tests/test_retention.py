"""Tests for purging customer data from every store in the lake."""

import itertools
import shutil
import threading
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from churnlake.errors import LakeError
from churnlake.incremental import queries, retention, sql
from churnlake.operators import lookup
from churnlake.plans.run import LakeRun
from churnlake.session import run_writes_concurrently
from churnlake.sources.catalog import Table
from churnlake.sources.storage import OwnedFolder
from tests.support import (
    assert_matches_sql,
    make_customer,
    get_data_file_mtimes,
    collect_sorted_rows,
    source_file,
    stop,
    update,
    make_updates_df,
)

CUTOFF = datetime(2025, 7, 1)
UPDATES = [
    update(1, "GONE-4711", "2025-03-01", "2025-03-02", churn="Yes"),
    update(2, "back", "2025-03-01", "2025-03-02", churn="Yes"),
    update(3, "back", "2025-04-01", "2025-04-02"),
    update(4, "recent", "2025-07-01", "2025-07-02", churn="Yes"),
]


def find_files_containing(folder: Path, text: str) -> list[Path]:
    def read_content(path: Path) -> bytes:
        is_parquet = path.suffix == ".parquet"
        return (
            str(pq.read_table(path).to_pylist()).encode()
            if is_parquet
            else path.read_bytes()
        )

    return [
        path
        for path in get_data_file_mtimes(str(folder))
        if text.encode() in read_content(path)
    ]


def test_interrupted_purge_completes_on_rerun(spark, lake, tmp_path, monkeypatch):
    records = [
        make_customer("GONE-4711"),
        make_customer("GONE-4711", tenure="x"),
        make_customer("back"),
    ]
    LakeRun(lake, source_file(tmp_path / "source" / "customers.data", records)).start()
    lake.table("landing", "updates").replace(make_updates_df(spark, UPDATES))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(retention, "write_export_unchanged", stop)
        retention.purge(lake, CUTOFF)

    # Simulate a new process: it did not create the folders, so it reports them without deleting them.
    monkeypatch.setattr(OwnedFolder, "_made", set())
    with pytest.raises(LakeError, match="earlier runs") as exc_info:
        retention.purge(lake, CUTOFF)
    assert find_files_containing(tmp_path / "base", "GONE-4711")
    for folder in str(exc_info.value).splitlines()[1:]:
        shutil.rmtree(folder.removeprefix("file:"))

    retained_counts = dict.fromkeys(
        ["csv", "curated", "documents", "functional", "landing", "workload"], 1
    )
    expected = sorted(
        (store, count, count, 0)
        for store, count in {**retained_counts, "updates": 3}.items()
    )
    assert collect_sorted_rows(retention.purge(lake, CUTOFF)) == expected
    assert find_files_containing(tmp_path / "base", "GONE-4711") == []


def require_concurrent_calls(func):
    """Wrap `func` so that its first two calls fail unless they run concurrently."""
    call_counter = itertools.count()
    barrier = threading.Barrier(2, timeout=60)

    def wrapper(*args, **kwargs):
        if next(call_counter) < barrier.parties:
            barrier.wait()
        return func(*args, **kwargs)

    return wrapper


def test_large_purge_writes_concurrently_and_detects_hot_keys_once(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "hot_keys", Mock(wraps=lookup.hot_keys))
    monkeypatch.setattr(Table, "replace", require_concurrent_calls(Table.replace))
    monkeypatch.setattr(Table, "rewrite", require_concurrent_calls(Table.rewrite))

    report = queries.lake_retention_purge(spark, odd_dir)
    assert_matches_sql(report, odd_dir, sql.LAKE_RETENTION_PURGE)
    # One call for the upsert into the curated table, and one shared by all purged stores.
    assert lookup.hot_keys.call_count == 2


def test_in_flight_writes_finish_before_failure_is_raised(spark):
    started = threading.Event()
    finished = threading.Event()

    def slow_write() -> None:
        started.set()
        spark.range(10).count()
        finished.set()

    with pytest.raises(InterruptedError):
        run_writes_concurrently(spark, [lambda: stop(started.wait(60)), slow_write])
    assert finished.is_set()
