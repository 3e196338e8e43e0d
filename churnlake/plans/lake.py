"""Database, table and directory locations for a lake environment."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import SparkSession

from churnlake.sources.catalog import Database, Table
from churnlake.sources.delimited import TextFiles
from churnlake.sources.document_store import JsonFolderStore
from churnlake.sources.formats import LINE_FEED
from churnlake.sources.scratch import create_scratch_folder
from churnlake.sources.storage import Location

# Maps each layer, in load order, to the name of its main table.
LAYER_TABLES = {
    "workload": "customers",
    "landing": "customers",
    "curated": "customers",
    "functional": "master_churn",
}
# Distinguishes this process's scratch lakes from those of other processes sharing the catalog.
_SCRATCH_PREFIX = f"scratch_{secrets.token_hex(8)}"


class Lake:
    """An environment with one `{env}_{layer}` database per layer in `{base_path}/{user}/datalake`.

    The environment name is case-insensitive.
    """

    def __init__(self, spark: SparkSession, env: str, user: str, base_path: str):
        if not re.fullmatch(r"\w+", env, re.ASCII):
            raise ValueError(
                f"an environment name has only letters, digits and '_': {env!r}"
            )
        self.spark = spark
        self.env = env.lower()
        self._root = (Location(spark, base_path) / user / "datalake").qualified()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty, isolated lake on shared storage for the application's lifetime."""
        env = f"{_SCRATCH_PREFIX}_{secrets.token_hex(6)}"
        return cls(spark, env, "scratch", create_scratch_folder(spark, "lake"))

    def folder(self, name: str) -> str:
        """Return the path of a directory in this environment."""
        return f"{self._root}/{self.env}_{name}"

    def database(self, layer: str) -> Database:
        return Database(self.spark, f"{self.env}_{layer}", self.folder(layer))

    def table(self, layer: str, name: str | None = None) -> Table:
        """Return the named table in a layer, defaulting to the layer's main table."""
        return self.database(layer).table(name or LAYER_TABLES[layer])

    def register(self) -> list[Table]:
        """Register all fully written tables in the session catalog for SQL access; return them."""
        return [
            table for layer in LAYER_TABLES for table in self.database(layer).tables()
        ]

    def export_files(self) -> TextFiles:
        """Return the CSV export location used by a full pipeline run."""
        return TextFiles(self.folder("export"), LINE_FEED)

    def collection(self) -> JsonFolderStore:
        """Return the default document collection."""
        return JsonFolderStore(self.spark, self.folder("documents"))


def drop_scratch_lakes(spark: SparkSession) -> None:
    """Drop the scratch lakes created by this process to keep a persistent catalog clean."""
    for database in spark.catalog.listDatabases(f"{_SCRATCH_PREFIX}_*"):
        Database(spark, database.name, database.locationUri).drop()
