"""Data retention: purge customers who churned before a cutoff from every store in the lake.

Each store is rewritten without the expired customers, and its superseded folders must be deleted
too. The library deletes only folders created by the current process. If others remain, the purge
fails and lists them; remove them and rerun the purge to complete it.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnlake.errors import LakeError, validate_row_count
from churnlake.functions.times import timestamp_ntz_literal
from churnlake.incremental.merge import list_superseded_checkpoints
from churnlake.operators.curation import feature, to_curated
from churnlake.operators.documents import ID_FIELD, with_fields
from churnlake.operators.lookup import LookupTable
from churnlake.operators.winners import latest_updates
from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.schemas import GOLD_COLUMNS, UPDATE_ORDER, text_schema
from churnlake.session import run_writes_concurrently
from churnlake.sources.catalog import Table
from churnlake.sources.delimited import read_export_text, write_export_unchanged
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.sources.storage import Location, OwnedFolder
from churnlake.sources.versions import VersionedFolder, list_superseded_versions

log = logging.getLogger(__name__)

_REPORT = (
    "store_name string, rows_before bigint, rows_after bigint, customers_erased bigint"
)
# Short store names, keyed by (layer, table). Other stores use their table's full name.
_STORE_NAMES = {
    **{(layer, name): layer for layer, name in LAYER_TABLES.items()},
    ("landing", "updates"): "updates",
    ("curated", "customer_history"): "history",
}


def find_expired_customers(updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return IDs of customers whose latest valid string-typed update shows churn before `cutoff`."""
    states_df = to_curated(updates).select(
        "customerid", *UPDATE_ORDER, feature("label")
    )
    has_expired = (F.col("label") == 1) & (
        F.col("changed_at") < timestamp_ntz_literal(cutoff)
    )
    return latest_updates(states_df).filter(has_expired).select("customerid")


def purge(lake: Lake, cutoff: datetime) -> DataFrame:
    """Purge expired customers found in the landing table `updates` and return a per-store report.

    Covers every table with a `customerid` column, the CSV export and the document collection. The
    IDs are persisted until the purge completes, since a retry could no longer find them in `updates`.
    """
    pending_location = Location(lake.spark, lake.folder("purge")) / "pending"
    pending_ids = VersionedFolder(
        lake.spark, pending_location.path, "customerid string"
    )
    newly_expired_df = find_expired_customers(
        lake.table("landing", "updates").read(), cutoff
    )
    pending_ids.replace(pending_ids.read().union(newly_expired_df).distinct())

    stores = _get_stores(lake)
    ids_df = _read_customer_ids(stores)
    expired_df = pending_ids.read().withColumn("has_expired", F.lit(True))
    expired = LookupTable(expired_df, ["customerid"], skewed=ids_df)
    counts_before = _count_records_by_store(stores, ids_df, expired)

    def purge_store(name: str) -> None:
        log.info("erasing %d customers from %s", counts_before[name].customers, name)
        stores[name].rewrite(expired.join(stores[name].read(), "left_anti"))

    affected = [
        name
        for name in stores
        if counts_before[name].customers or stores[name].is_unfinished()
    ]
    run_writes_concurrently(
        lake.spark, [partial(purge_store, name) for name in affected]
    )
    counts_after = _count_records_by_store(stores, _read_customer_ids(stores), expired)
    for name in stores:
        validate_row_count(
            f"expired customers in {name}", 0, counts_after[name].expired_rows
        )
        validate_row_count(
            name,
            counts_before[name].rows - counts_before[name].expired_rows,
            counts_after[name].rows,
        )

    pending_ids.replace(pending_ids.read().limit(0))
    superseded_folders = [
        folder for store in stores.values() for folder in store.superseded()
    ]
    _remove_folders(
        lake, [*superseded_folders, *list_superseded_versions(pending_location)]
    )
    report = [
        (name, before.rows, counts_after[name].rows, before.customers)
        for name, before in counts_before.items()
    ]
    return create_local_dataframe(lake.spark, report, _REPORT)


class _Store(ABC):
    @abstractmethod
    def read(self) -> DataFrame:
        """Return all records, including a `customerid` column."""

    @abstractmethod
    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the store with the given subset of its records."""

    @abstractmethod
    def superseded(self) -> list[str]:
        """List the folders that contain earlier versions of the store."""

    def is_unfinished(self) -> bool:
        return False


class _TableStore(_Store):
    def __init__(self, table: Table):
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read()

    def rewrite(self, df: DataFrame) -> None:
        self._table.rewrite(df)

    def superseded(self) -> list[str]:
        return [
            *self._table.superseded_folders(),
            *list_superseded_checkpoints(self._table),
        ]


class _CollectionStore(_Store):
    def __init__(self, lake: Lake):
        self._lake = lake

    def read(self) -> DataFrame:
        return with_fields(self._lake.collection().documents_with_lines(), ID_FIELD)

    def rewrite(self, df: DataFrame) -> None:
        self._lake.collection().keep_only(df)

    def superseded(self) -> list[str]:
        return list_superseded_versions(
            Location(self._lake.spark, self._lake.folder("documents"))
        )


class _ExportStore(_Store):
    """CSV export store. Reads use a staged copy of the retained rows during the in-place overwrite."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._copy_at = Location(lake.spark, lake.folder("purge")) / "export"
        self._copy = VersionedFolder(
            lake.spark, self._copy_at.path, text_schema(GOLD_COLUMNS)
        )

    def is_unfinished(self) -> bool:
        return not self._copy.read().isEmpty()

    def read(self) -> DataFrame:
        if self.is_unfinished():
            return self._copy.read()
        return read_export_text(self._lake.spark, self._lake.export_files())

    def rewrite(self, df: DataFrame) -> None:
        self._copy.replace(df)
        write_export_unchanged(self._copy.read(), self._lake.export_files().path)
        self._copy.replace(self._copy.read().limit(0))

    def superseded(self) -> list[str]:
        return list_superseded_versions(self._copy_at)


def _get_stores(lake: Lake) -> dict[str, _Store]:
    stores: dict[str, _Store] = {
        _STORE_NAMES.get((layer, table.name), table.full_name): _TableStore(table)
        for layer in LAYER_TABLES
        for table in lake.database(layer).tables()
        if "customerid" in map(str.lower, table.read().columns)
    }
    export = _ExportStore(lake)
    if (
        Location(lake.spark, lake.export_files().path).exists()
        or export.is_unfinished()
    ):
        stores["csv"] = export
    return {**stores, "documents": _CollectionStore(lake)}


def _read_customer_ids(stores: dict[str, _Store]) -> DataFrame:
    """Return the store `name` and `customerid` of every record across all stores."""
    id_dfs = [
        stores[name].read().select(F.lit(name).alias("name"), "customerid")
        for name in stores
    ]
    return reduce(DataFrame.union, id_dfs)


def _count_records_by_store(
    names: Iterable[str], ids_df: DataFrame, expired: LookupTable
) -> dict[str, Row]:
    """Count total `rows`, `expired_rows` and distinct expired `customers` per store."""
    counts_df = (
        expired.join(ids_df, "left")
        .groupBy("name")
        .agg(
            F.count("*").alias("rows"),
            F.count("has_expired").alias("expired_rows"),
            F.count_distinct(F.when(F.col("has_expired"), F.col("customerid"))).alias(
                "customers"
            ),
        )
    )
    zero_counts = dict.fromkeys(names, Row(rows=0, expired_rows=0, customers=0))
    return zero_counts | {row.name: row for row in counts_df.collect()}


def _remove_folders(lake: Lake, folders: list[str]) -> None:
    owned_by_path = {
        folder: OwnedFolder.at(Location(lake.spark, folder)) for folder in folders
    }
    for folder in filter(None, owned_by_path.values()):
        folder.remove()
    if unowned_folders := [
        folder for folder in folders if owned_by_path[folder] is None
    ]:
        listing = "\n".join(unowned_folders)
        raise LakeError(
            f"remove these unused folders of earlier runs, then purge again:\n{listing}"
        )
