"""Incremental upserts into the curated and feature tables.

A customer's latest valid update replaces all of that customer's rows. Only affected partitions are
rewritten, and they are swapped in atomically, so a customer who changes contract is never
duplicated or missing, and an interrupted merge is safe to retry.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.incremental.arrivals import CHECKPOINT_SCHEMA, get_pending_updates
from churnlake.incremental.changes import diff_rows
from churnlake.operators.curation import (
    has_contract,
    select_columns_or_null,
    to_curated,
    to_gold,
)
from churnlake.operators.lookup import LookupTable
from churnlake.operators.winners import latest_updates
from churnlake.schemas import UPDATE_ORDER
from churnlake.sources.catalog import Table
from churnlake.sources.scratch import materialize
from churnlake.sources.storage import Location
from churnlake.sources.versions import FOLD_AT

log = logging.getLogger(__name__)

_VERSION = ("customerid", *UPDATE_ORDER)
# Feature table metadata keys, each holding a list of folders: checkpoints of the progress through
# each update file, and ledgers of the update that produced each refreshed customer's row.
_FILES = "refresh.files"
_LEDGERS = "refresh.ledgers"


def upsert_curated(table: Table, updates: DataFrame) -> None:
    """Upsert raw, string-typed updates into the curated table.

    Adds `update_id` and `changed_at` to the table so that a stale update in a later batch cannot
    overwrite a newer one.
    """
    valid_df = to_curated(updates)
    table.add_columns(valid_df.select("update_id", "changed_at").schema)
    target_df = table.read()
    applied_df = target_df.filter(F.col("update_id").isNotNull())
    latest_df = latest_updates(select_columns_or_null(valid_df, target_df.columns))
    upserts_df = materialize(_filter_newer_updates(latest_df, applied_df))
    _upsert_customers(table, upserts_df, may_equal_stored=False)


def refresh_gold(
    table: Table, updates: DataFrame, received_before: datetime | None = None
) -> None:
    """Apply unprocessed raw, string-typed updates to the feature table.

    Progress is checkpointed by file rather than by timestamp, so no update is skipped because of
    its event time or delivery order.
    """
    checkpoints = _get_tracked_folders(table, _FILES)
    ledgers = _get_tracked_folders(table, _LEDGERS)
    checkpoint_df = table.spark.read.schema(CHECKPOINT_SCHEMA).parquet(*checkpoints)
    pending = get_pending_updates(updates, checkpoint_df, received_before)
    if pending is None:
        log.info("nothing has arrived for %s", table.full_name)
        return

    latest_df = latest_updates(to_gold(to_curated(pending.updates), keep=UPDATE_ORDER))
    applied_df = table.spark.read.schema(latest_df.select(*_VERSION).schema).parquet(
        *ledgers
    )
    upserts_df = materialize(_filter_newer_updates(latest_df, applied_df))
    notes = {_FILES: json.dumps([_write_sidecar(table, pending.progress, "files")])}
    if upserts_df.isEmpty():
        table.set_notes({**table.notes(), **notes})
        return

    ledger_df = upserts_df.select(*_VERSION)
    if len(ledgers) + 1 >= FOLD_AT:
        ledger_df = latest_updates(applied_df.unionByName(ledger_df))
        ledgers = []
    notes[_LEDGERS] = json.dumps(
        [*ledgers, _write_sidecar(table, ledger_df, "ledgers")]
    )
    _upsert_customers(table, upserts_df, may_equal_stored=True, notes=notes)


def list_superseded_checkpoints(table: Table) -> list[str]:
    """List unreferenced checkpoint and ledger folders for a retention job to delete."""
    roots = [_get_sidecar_location(table, kind) for kind in ("files", "ledgers")]
    folders = {(root / name).path for root in roots for name in root.names()}
    return sorted(
        folders
        - {*_get_tracked_folders(table, _FILES), *_get_tracked_folders(table, _LEDGERS)}
    )


def _get_sidecar_location(table: Table, kind: str) -> Location:
    return Location(table.spark, f"{table.location}.{kind}")


def _write_sidecar(table: Table, rows: DataFrame, kind: str) -> str:
    folder = (_get_sidecar_location(table, kind) / uuid.uuid4().hex).path
    rows.write.parquet(folder)
    return folder


def _get_tracked_folders(table: Table, metadata_key: str) -> Sequence[str]:
    return json.loads(table.notes().get(metadata_key, "[]"))


def _filter_newer_updates(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep updates that are newer than every update already applied to the same customer.

    Expects one row per customer in `latest_df` and only a few per customer in `applied_df`.
    """
    versions_df = applied_df.select(
        F.col("customerid").alias("known_id"), _position().alias("known")
    )
    is_stale = (F.col("customerid") == F.col("known_id")) & (
        _position() <= F.col("known")
    )
    return latest_df.join(versions_df, is_stale, "left_anti")


def _position() -> Column:
    return F.struct(*UPDATE_ORDER)


def _upsert_customers(
    table: Table,
    upserts_df: DataFrame,
    may_equal_stored: bool,
    notes: Mapping[str, str] | None = None,
) -> None:
    """Upsert rows by `customerid`, replacing all existing rows of each matched customer.

    Rewrites the partitions that gain or lose rows, unless the old and new rows are identical.
    """
    target_df = table.read()
    upserts_df = upserts_df.select(*target_df.columns)
    upsert_keys = LookupTable(
        upserts_df.select("customerid"), ["customerid"], skewed=target_df
    )
    matched_df = upsert_keys.join(target_df, "left_semi")
    changes_df = (
        diff_rows(matched_df, upserts_df)
        if may_equal_stored
        else matched_df.unionByName(upserts_df)
    )
    # Safe to collect: one value per partition, which the catalog has to hold anyway.
    affected_partitions = [
        row.contract for row in changes_df.select("contract").distinct().collect()
    ]
    if not affected_partitions:
        table.set_notes(notes or table.notes())
        return
    unchanged_df = upsert_keys.join(table.scan(affected_partitions), "left_anti")
    merged_df = unchanged_df.unionByName(
        upserts_df.filter(has_contract(affected_partitions))
    )
    table.swap_partitions(affected_partitions, merged_df, notes)
