"""Tests for upserts, incremental refreshes and compaction of stored tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnlake.incremental import compaction, merge, queries, sql
from churnlake.operators.curation import to_curated
from churnlake.plans.layers import (
    ensure_functional_table,
    write_curated,
    write_functional,
)
from churnlake.schemas import LAYER_COLUMNS, UPDATE_SCHEMA
from churnlake.sources.catalog import Table
from churnlake.sources.dataset import DataFolder
from tests import odd_data
from tests.odd_data import EDGE_CASE_CONTRACTS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_customer,
    get_data_file_mtimes,
    make_gold_df,
    measure_write_stage_memory,
    make_raw_df,
    collect_sorted_rows,
    run_sql_to_pandas,
    stop,
    update,
    make_updates_df,
)

INITIAL_ROWS = [("A", "Month-to-month"), ("B", "One year"), ("C", None)]
CONTRACT_UPDATE = update(1, "A", "2025-03-01", "2025-03-02", contract="Two year")
UPDATED_ROWS = [("A", "Two year"), *INITIAL_ROWS[1:]]


@pytest.fixture
def features(lake):
    rows = [
        {"customerid": customer_id, "contract": contract}
        for customer_id, contract in INITIAL_ROWS
    ]
    return write_functional(lake, make_gold_df(lake.spark, rows))


def contracts(table):
    return sorted(collect_sorted_rows(table.read(), "customerid", "contract"))


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, lake, odd_dir):
    data = DataFolder(spark, odd_dir)
    table = write_curated(lake, data.curated())
    updates = data.updates()
    is_recent = F.month("received_at") > 6
    for batch in (updates.where(is_recent), updates.where(~is_recent)):
        merge.upsert_curated(table, batch)
    folders = table.partition_folders()
    merge.upsert_curated(table, updates)

    assert table.partition_folders() == folders
    stored_df = table.read().select(*LAYER_COLUMNS, "update_id", "changed_at")
    assert_matches_sql(stored_df, odd_dir, sql.CURATED_UPSERT)


@pytest.mark.parametrize(
    ("step", "left"), [("_publish", INITIAL_ROWS), ("_register", UPDATED_ROWS)]
)
def test_interrupted_upsert_leaves_table_consistent(
    spark, lake, monkeypatch, step, left
):
    raw_df = make_raw_df(
        spark,
        [
            make_customer(customer_id, contract=contract)
            for customer_id, contract in INITIAL_ROWS
        ],
    )
    table = write_curated(lake, to_curated(raw_df))
    updates = make_updates_df(spark, [CONTRACT_UPDATE])
    table.add_columns(updates.select("update_id", "changed_at").schema)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, step, stop)
        merge.upsert_curated(table, updates)
    assert contracts(table) == left
    merge.upsert_curated(table, updates)
    assert contracts(table) == UPDATED_ROWS


def test_swap_preserves_special_character_partitions_after_catalog_loss(spark, lake):
    partition_values = [
        *EDGE_CASE_CONTRACTS,
        "Año 😀",
        "a\nb",
        "x*?[y]{z}",
        "_a",
        "..",
        "a+b%41",
        "NULL",
        "\\n'`",
    ]
    df = make_gold_df(
        spark, [{"contract": contract or None} for contract in partition_values]
    )
    table = write_functional(lake, df)
    table.swap_partitions(["Two year"], make_gold_df(spark, [{"contract": "Two year"}]))
    spark.sql(f"DROP TABLE {table.full_name}")
    assert_rows_equal(
        table.read(),
        df.union(make_gold_df(spark, [{"contract": "Two year"}])).collect(),
    )


def test_refresh_rewrites_only_changed_partitions(spark, features):
    before = features.partition_folders()
    mtimes = get_data_file_mtimes(features.location)
    noop_update = update(2, "B", "2025-03-01", "2025-03-02", contract="One year")
    merge.refresh_gold(features, make_updates_df(spark, [CONTRACT_UPDATE, noop_update]))

    after = features.partition_folders()
    assert contracts(features) == UPDATED_ROWS
    assert after.keys() == {"One year", "Two year", None}
    assert (after["One year"], after[None]) == (before["One year"], before[None])
    assert get_data_file_mtimes(features.location) == mtimes
    assert features.superseded_folders() == [before["Month-to-month"]]


def test_refresh_applies_late_arrivals_and_ignores_stale_updates(spark, features):
    stale = update(2, "A", "2025-02-01", "2025-08-01", contract="One year")
    same_timestamp = update(3, "C", None, "2025-03-02", contract="One year")
    backdated = update(4, "B", "2025-01-01", "2025-01-02", contract="Two year")
    merge.refresh_gold(
        features, make_updates_df(spark, [CONTRACT_UPDATE, stale]), datetime(2025, 7, 1)
    )
    merge.refresh_gold(
        features, make_updates_df(spark, [stale, same_timestamp, backdated])
    )
    assert contracts(features) == [
        ("A", "Two year"),
        ("B", "Two year"),
        ("C", "One year"),
    ]


def test_refresh_checkpoints_by_file_instead_of_timestamp(
    spark, features, tmp_path, monkeypatch
):
    inbox = tmp_path / "in box"

    def refresh(name, updates, cutoff=None):
        odd_data.write_parquet_file(
            inbox / f"{name}.parquet", "customer_updates", updates
        )
        merge.refresh_gold(
            features, spark.read.schema(UPDATE_SCHEMA).parquet(str(inbox)), cutoff
        )
        return dict(contracts(features))

    def get_ledger_mtimes():
        return get_data_file_mtimes(f"{features.location}.ledgers")

    monkeypatch.setattr(merge, "FOLD_AT", 3)
    future_invalid = update(2, "B", None, "2052-01-01", tenure="-1")
    deferred = update(3, "C", None, "2025-09-01", contract="held back")
    assert refresh(
        "[1]", [CONTRACT_UPDATE, future_invalid, deferred], datetime(2025, 7, 1)
    ) == dict(UPDATED_ROWS)
    assert refresh("2", [])["C"] == "held back"

    # Processed files are not read again, so corrupting one must not affect the refresh.
    processed_file = inbox / "[1].parquet"
    file_stat = processed_file.stat()
    processed_file.write_bytes(b"?" * file_stat.st_size)
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert (
        refresh("3", [update(4, "B", None, "2020-01-01", contract="late")])["B"]
        == "late"
    )
    assert (
        refresh("3", [update(5, "B", None, "2020-01-01", contract="resent")])["B"]
        == "resent"
    )

    before = get_ledger_mtimes()
    stale = update(6, "A", "2025-02-01", "2025-12-01", contract="One year")
    assert refresh("4", [stale]) == {"A": "Two year", "B": "resent", "C": "held back"}
    assert get_ledger_mtimes() == before
    assert (
        sum(
            ".ledgers" in folder
            for folder in merge.list_superseded_checkpoints(features)
        )
        == 2
    )


def test_reload_resets_refresh_checkpoint(spark, lake, features):
    merge.refresh_gold(features, make_updates_df(spark, [CONTRACT_UPDATE]))
    reloaded = [
        {"customerid": "A"},
        {"customerid": "B", "contract": "One year", "tenure": 11},
    ]
    write_functional(lake, make_gold_df(spark, reloaded))
    merge.refresh_gold(features, make_updates_df(spark, [CONTRACT_UPDATE]))
    assert contracts(features) == UPDATED_ROWS
    assert ("B", 11) in collect_sorted_rows(features.read(), "customerid", "tenure")


@pytest.fixture
def scattered(lake):
    """Return a table with two multi-file partitions (large and small) and a single-file partition."""
    table = ensure_functional_table(lake)
    large_partition_rows = [{"customerid": f"{i**5:x}"} for i in range(4000)]
    for _ in range(2):
        table.append(
            make_gold_df(lake.spark, [*large_partition_rows, {"contract": None}])
        )
    table.append(make_gold_df(lake.spark, [{"contract": "One year"}]))
    return table


def test_compaction_sizes_files_per_partition_and_preserves_rows(scattered):
    rows = scattered.read().collect()
    folders = scattered.partition_folders()
    sizes = dict(
        compaction.get_partition_file_stats(scattered)
        .select("contract", "bytes")
        .collect()
    )
    compaction.compact(scattered, target_bytes=sizes["Month-to-month"] // 3 + 1)

    file_counts = dict(
        compaction.get_partition_file_stats(scattered)
        .select("contract", "files")
        .collect()
    )
    assert file_counts == {"Month-to-month": 3, None: 1, "One year": 1}
    assert scattered.partition_folders()["One year"] == folders["One year"]
    assert_rows_equal(scattered.read(), rows)


def test_compaction_writes_without_buffering_rows(spark, scattered):
    assert measure_write_stage_memory(spark, lambda: compaction.compact(scattered)) == [
        0
    ]


@pytest.mark.parametrize("write", [Table.append, Table.overwrite_partitions])
def test_write_to_few_partitions_does_not_buffer_rows(spark, lake, scattered, write):
    df = scattered.read()
    table = lake.table("functional", "copy")
    table.declare(df.schema, ["contract"])
    assert measure_write_stage_memory(spark, lambda: write(table, df)) == [0]
    assert_rows_equal(table.read(), df.collect())


def test_task_can_write_more_partitions_than_open_file_limit(spark, lake):
    df = make_gold_df(spark, [{"contract": f"Plan {i % 20}"} for i in range(60)])
    table = ensure_functional_table(lake)
    table.append(df.coalesce(1))
    assert_rows_equal(table.read(), df.collect())


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(scattered, monkeypatch):
    rows = scattered.read().collect()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Table, "_publish", stop)
        compaction.compact(scattered)
    assert_rows_equal(scattered.read(), rows)
    compaction.compact(scattered)
    assert_rows_equal(scattered.read(), rows)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_compaction_report_accounts_for_every_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql_to_pandas(
        data_dir,
        "SELECT contract, count(*), sum(label), sum(tenure), 1 FROM valid_customers GROUP BY 1",
    )
    report = queries.gold_compaction(spark, data_dir).drop("files_before")
    assert_rows_equal(report, expected.itertuples(index=False))
