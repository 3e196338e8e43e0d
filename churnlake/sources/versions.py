"""Versioned folders that support atomic commits without a catalog.

Each write goes to a new numbered subfolder and is committed once its marker file exists, so an
interrupted write always leaves the previous snapshot readable.
"""

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.operators.winners import last_per_key
from churnlake.session import get_shuffle_partitions
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.sources.storage import Location, OwnedFolder

_MARKER = "_COMMITTED"
_FULL, _CHANGES = "full", "changes"
_VERSION_NAME = re.compile(rf"\d+-\w+-({_FULL}|{_CHANGES})")
# Number of active versions that triggers compaction into a single full version.
FOLD_AT = 16
_CLUSTERS = 4096


class VersionedFolder:
    """A single-writer dataset made up of the latest full version and later incremental versions."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, folder)
        self._written: dict[str, OwnedFolder] = {}

    def is_written(self) -> bool:
        return bool(_list_active_versions(self._root))

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        version_dfs = [
            self._load((self._root / name).path)
            for name in _list_active_versions(self._root)
        ]
        return (
            self._combine(version_dfs)
            if version_dfs
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the dataset with `rows`, which may be derived from the current snapshot."""
        previous_versions = _list_active_versions(self._root)
        current_version = self._commit(rows, _FULL)
        # Retain the previous snapshot for in-flight readers.
        for name in self._written.keys() - {current_version, *previous_versions}:
            self._written.pop(name).remove()

    def append(self, rows: DataFrame) -> None:
        """Write only `rows` as an incremental version, compacting at `FOLD_AT` active versions."""
        self._commit(rows, _CHANGES)
        if len(_list_active_versions(self._root)) >= FOLD_AT:
            self.replace(self._folded())

    def _load(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder, mode="append")

    def _combine(self, version_dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, version_dfs)

    def _folded(self) -> DataFrame:
        return self.read()

    def _commit(self, rows: DataFrame, kind: str) -> str:
        version = 1 + max(
            (int(name.split("-")[0]) for name in _list_versions(self._root)), default=0
        )
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}-{kind}"
        folder = self._written[name] = OwnedFolder.make(self._root, name)
        self._save(rows, folder.path)
        (folder / _MARKER).create()
        return name


class UpsertFolder(VersionedFolder):
    """A versioned folder with one row per non-null key, where appended rows are upserted by key."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, folder, schema)
        self.key = key

    def _combine(self, version_dfs: list[DataFrame]) -> DataFrame:
        base_df, *incremental_dfs = version_dfs
        if not incremental_dfs:
            return base_df
        changes_df = super()._combine(
            [
                df.withColumn("_version", F.lit(version))
                for version, df in enumerate(incremental_dfs)
            ]
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        if len(incremental_dfs) > 1:
            changes_df = last_per_key(changes_df, [self.key], ["_version"])
        return unchanged_df.unionByName(changes_df.drop("_version"))


class ClusteredFolder(VersionedFolder):
    """A versioned folder clustered by key hash, so that point lookups scan few Parquet pages."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        super().__init__(spark, folder, f"{schema}, cluster int")
        self.key = key

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the clusters containing the given keys, using Parquet statistics for data skipping.

        Returns all rows if the keys span at least a quarter of the clusters.
        """
        cluster_ids = [
            row[0] for row in keys_df.select(self._cluster()).distinct().collect()
        ]
        df = self.read()
        if len(cluster_ids) < _CLUSTERS / 4:
            df = df.filter(F.col("cluster").isin(cluster_ids))
        return df.drop("cluster")

    def _cluster(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(_CLUSTERS))

    def _save(self, rows: DataFrame, folder: str) -> None:
        num_partitions = get_shuffle_partitions(self.spark)
        partition_id = F.floor(F.col("cluster") / _CLUSTERS * num_partitions).cast(
            "int"
        )
        clustered_df = rows.withColumn("cluster", self._cluster()).repartitionById(
            num_partitions, partition_id
        )
        super()._save(clustered_df.sortWithinPartitions("cluster"), folder)


def list_superseded_versions(root: Location) -> list[str]:
    """List paths of versions older than the current snapshot, for a retention job to delete."""
    oldest_active_version = min(_list_active_versions(root), default="")
    return [
        (root / name).path
        for name in _list_versions(root)
        if name < oldest_active_version
    ]


def _list_versions(root: Location) -> list[str]:
    return [name for name in root.names() if _VERSION_NAME.fullmatch(name)]


def _list_active_versions(root: Location) -> list[str]:
    """List committed versions starting from the latest full version, oldest first."""
    active_versions = []
    for name in reversed(_list_versions(root)):
        if (root / name / _MARKER).exists():
            active_versions.append(name)
            if name.endswith(_FULL):
                break
    return active_versions[::-1]
