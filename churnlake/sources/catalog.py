"""Databases and external tables in the Spark catalog.

Each table's definition is also saved in its database's folder. A session whose catalog lacks the
table, or has a stale definition, registers it from there. Jobs in separate sessions can
therefore use each other's tables whether or not they share a metastore.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlake.errors import LakeError, validate_row_count
from churnlake.session import TABLE_WRITE_SETTINGS, default_settings
from churnlake.sources import partitions
from churnlake.sources.formats import PARQUET, StorageFormat
from churnlake.sources.partitions import (
    NULL_PARTITION,
    partition_folders,
    parse_partition_value,
)
from churnlake.sources.scratch import create_scratch_folder
from churnlake.sources.storage import Location, OwnedFolder, JsonStateStore

log = logging.getLogger(__name__)

# Table property that records which definition version the catalog entry was created from.
_DEFINITION_PROPERTY = "churnlake.definition"


@dataclass(frozen=True)
class TableLoad:
    """The rows, partition columns and storage format of a full table load."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    storage: StorageFormat = PARQUET

    def write(self, folder: Location) -> None:
        encoded_df = partitions.encode_partition_values(self.rows, self.partition_by)
        writer = encoded_df.write.format(self.storage.source).partitionBy(
            *self.partition_by
        )
        with default_settings(encoded_df.sparkSession, TABLE_WRITE_SETTINGS):
            writer.save(folder.path, mode="append", **self.storage.options)


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored in folders under its location."""

    spark: SparkSession
    name: str
    location: str

    @property
    def definitions(self) -> Location:
        return Location(self.spark, self.location) / "_definitions"

    def create(self) -> None:
        """Create the database if it does not exist.

        Raise `LakeError` if it exists at a different location, as it then belongs to another lake.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} "
            f"LOCATION {_quote_literal(self.location)}"
        )
        catalog_uri = self.spark.catalog.getDatabase(self.name).locationUri
        actual, expected = (
            Location(self.spark, path).qualified()
            for path in (catalog_uri, self.location)
        )
        if unquote(actual).lower() != unquote(expected).lower():
            raise LakeError(
                f"database {self.name} lies at {catalog_uri}, not at {self.location}"
            )

    def drop(self) -> None:
        """Drop the database and all its tables, even if an earlier session created it."""
        if self.spark.catalog.databaseExists(self.name) or self.definitions.exists():
            self.create()
            self.spark.sql(f"DROP DATABASE {_quote_identifier(self.name)} CASCADE")

    def unregister(self) -> None:
        """Remove the database and its tables from the catalog without deleting their files."""
        self.create()
        for table in map(self.table, self.definitions.names()):
            self.spark.sql(f"DROP TABLE IF EXISTS {table.full_name}")
        # Dropping a database deletes its folder, so point it at an empty one first.
        name = _quote_identifier(self.name)
        empty_folder = create_scratch_folder(self.spark, "unregistered")
        try:
            self.spark.sql(
                f"ALTER DATABASE {name} SET LOCATION {_quote_literal(empty_folder)}"
            )
        except AnalysisException:
            log.warning(
                "the catalog cannot move %s, which stays in it without tables",
                self.name,
            )
        else:
            self.spark.sql(f"DROP DATABASE {name}")

    def recreate(self) -> None:
        self.drop()
        self.create()

    def rebuild(self, loads: Mapping[str, TableLoad]) -> list[Table]:
        """Drop and recreate the database with only the given tables.

        They are staged in sibling folders first, so a failed load leaves the database unchanged.
        """
        tables = list(map(self.table, loads))
        parent = Location(self.spark, self.location).parent
        with ExitStack() as on_failure:
            staging_folders = []
            for load in loads.values():
                staging_folders.append(
                    OwnedFolder.make(parent, f"{self.name}.draft-{uuid.uuid4().hex}")
                )
                on_failure.callback(staging_folders[-1].remove)
                load.write(staging_folders[-1])
            self.recreate()
            on_failure.pop_all()
        for table, staging_folder, load in zip(tables, staging_folders, loads.values()):
            staging_folder.move_to(Location(self.spark, table.location))
            table.adopt(table.location, load)
        return tables

    def table(self, name: str) -> Table:
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(f"not a table name: {name!r}")
        return Table(self, name.lower())

    def tables(self) -> list[Table]:
        """Return the fully loaded tables that have a saved definition, registering them if needed."""
        return [
            table
            for table in map(self.table, self.definitions.names())
            if table.exists()
        ]


@dataclass(frozen=True)
class _TableDefinition:
    """The metadata needed to register a table.

    `adopted` lists partition folders outside the table's location. `loaded_at` is the path of the
    last full load, and `loaded_partitions` is the number of partition folders that load wrote.
    """

    location: str
    columns: str
    partition_by: Sequence[str]
    source: str
    options: Mapping[str, str]
    adopted: Sequence[str] = ()
    notes: Mapping[str, str] = field(default_factory=dict)
    loaded_at: str | None = None
    loaded_partitions: int = 0
    stamp: str = ""

    @classmethod
    def of(
        cls,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
        storage: StorageFormat,
    ) -> _TableDefinition:
        columns_ddl = _format_columns_ddl(
            partitions.encoded_schema(schema, partition_by)
        )
        return cls(location, columns_ddl, partition_by, storage.source, storage.options)


class Table:
    """An external table: dropping or renaming it in the catalog never touches its files."""

    def __init__(self, database: Database, name: str):
        self.spark = database.spark
        self.name = name
        self.full_name = f"{_quote_identifier(database.name)}.{_quote_identifier(name)}"
        self.location = f"{database.location}/{name}"
        self._database = database
        self._saved = JsonStateStore(database.definitions / name)
        self._generations = Location(self.spark, f"{self.location}.generations")

    def exists(self) -> bool:
        """Return whether a fully loaded table exists, and if so sync its catalog entry."""
        saved = self._saved.load()
        if saved is None:
            return self.spark.catalog.tableExists(self.full_name)
        if saved and saved["stamp"] != self._registered_stamp():
            self._register(_TableDefinition(**saved))
        return bool(saved)

    def scan(self, partition_values: Collection[str | None] | None = None) -> DataFrame:
        """Read the table with its file `_metadata`, pruned to `partition_values` if given."""
        stored_df = self._stored()
        if partition_values is not None:
            (partition_key,) = self._definition().partition_by
            stored_df = stored_df.filter(
                partitions.in_partitions(partition_key, partition_values)
            )
        return partitions.decode_partition_values(stored_df)

    def read(self) -> DataFrame:
        """Read the table so that filters on a partition column can prune ordinary partitions."""
        stored_df = self._stored()
        internal_column_count = sum(map(partitions.is_bookkeeping, stored_df.columns))
        if internal_column_count > 1 or (
            internal_column_count == 1 and self._has_digest_folder()
        ):
            return partitions.decode_partition_values_for_pruning(stored_df)
        return partitions.drop_internal_columns(stored_df)

    def read_as_loaded(self) -> DataFrame:
        """Read the rows written by the last full load, ignoring later partition swaps."""
        definition = self._definition()
        folder = Location(self.spark, definition.loaded_at or self.location)
        if folder.count("*=*") < definition.loaded_partitions:
            raise LakeError(
                f"folders of the last load of {self.full_name} have been removed"
            )
        return partitions.decode_partition_values(self._files(folder, definition))

    def verify(self) -> None:
        """Raise an error unless the table is fully loaded, readable and has all its folders."""
        self.read().take(1)
        definition = self._definition()
        for folder in (definition.location, *definition.adopted):
            if not Location(self.spark, folder).exists():
                raise LakeError(f"table {self.full_name} has lost its folder {folder}")

    def declare(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        storage: StorageFormat = PARQUET,
    ) -> None:
        """Create the table from a schema if it does not exist. No data is read or written."""
        if not self.exists():
            folder = Location(self.spark, self.location)
            if not folder.exists():
                OwnedFolder.make(folder.parent, self.name)
            self._publish(
                _TableDefinition.of(self.location, schema, partition_by, storage)
            )

    def link(self, path: str, schema: StructType) -> None:
        """Point the table at Parquet data in an external location."""
        self._publish(
            _TableDefinition.of(
                Location(self.spark, path).qualified(), schema, (), PARQUET
            )
        )

    def repair(self) -> None:
        """Register the partition folders that are missing from the catalog."""
        self._stored()
        self.spark.catalog.recoverPartitions(self.full_name)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        storage: StorageFormat = PARQUET,
    ) -> None:
        """Replace the entire table, including all existing partitions.

        The rows are written to a new folder before the table is switched over to it, so an
        interrupted load leaves the previous version readable.
        """
        self._database.create()
        load = TableLoad(rows, partition_by, storage)
        folder = self._new_folder()
        log.info("replacing %s at %s", self.full_name, folder.path)
        load.write(folder)
        self.adopt(folder.path, load)

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the entire table, keeping its partitioning and storage format."""
        definition = self._definition()
        if not definition.location.startswith(self.location):
            raise LakeError(
                f"{self.full_name} only stands for the files in {definition.location}"
            )
        self.replace(
            rows,
            definition.partition_by,
            StorageFormat(definition.source, definition.options),
        )

    def adopt(self, folder: str, load: TableLoad) -> None:
        """Point the table at a full load that has already been written to `folder`."""
        self._publish(
            _TableDefinition.of(
                folder, load.rows.schema, load.partition_by, load.storage
            ),
            loaded_at=folder,
            loaded_partitions=Location(self.spark, folder).count("*=*"),
        )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `rows`, leaving the others untouched."""
        with default_settings(self.spark, TABLE_WRITE_SETTINGS):
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name} WITH ('partitionOverwriteMode' = 'dynamic') "
                "SELECT * FROM {rows}",
                rows=self._storable(rows),
            )

    def append(self, rows: DataFrame) -> None:
        with default_settings(self.spark, TABLE_WRITE_SETTINGS):
            self._storable(rows).write.insertInto(self.full_name)

    def add_columns(self, schema: StructType) -> None:
        """Add any missing columns to the table; they read as null from existing files."""
        current_schema = self._stored().schema
        missing_fields = [
            column for column in schema if column.name not in current_schema.names
        ]
        if missing_fields:
            self._publish(
                self._definition(),
                columns=_format_columns_ddl(
                    StructType([*current_schema, *missing_fields])
                ),
            )

    def notes(self) -> Mapping[str, str]:
        """Return the metadata that jobs have recorded about the table's current data."""
        return (self._saved.load() or {}).get("notes", {})

    def set_notes(self, notes: Mapping[str, str]) -> None:
        if notes != self.notes():
            self._publish(self._definition(), notes=notes)

    def partition_folders(self) -> dict[str | None, str]:
        """Map each encoded partition value to its folder. Assumes a single partition column."""
        definition = self._definition()
        table_folders = partition_folders(Location(self.spark, definition.location))
        return {
            parse_partition_value(folder): folder
            for folder in (*table_folders, *definition.adopted)
        }

    def swap_partitions(
        self,
        partition_values: Collection[str | None],
        rows: DataFrame,
        notes: Mapping[str, str] | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Atomically replace the partitions in `partition_values` with `rows`.

        The rows are written to a new folder, and a single definition update points the table at it
        and at the retained partition folders. No existing file is modified, so an interrupted job
        leaves either the old version or the new one. A replaced partition with no new rows is
        dropped, and `notes`, if given, are committed together with the rows.
        """
        definition = self._definition()
        folders = self.partition_folders()
        replaced_values = set(map(partitions.folder_value, partition_values))
        retained_folders = [
            folders[value] for value in folders if value not in replaced_values
        ]
        folder = self._new_folder()
        log.info(
            "rewriting %d partitions of %s at %s",
            len(partition_values),
            self.full_name,
            folder.path,
        )
        rows = rows.select(*self.scan().columns)
        TableLoad(
            rows,
            definition.partition_by,
            StorageFormat(definition.source, definition.options),
        ).write(folder)
        if expected_rows is not None:
            validate_row_count(
                folder.path, expected_rows, self._files(folder, definition).count()
            )
        if self._definition() != definition:
            raise LakeError(f"another job has changed {self.full_name} meanwhile")
        self._publish(
            definition,
            location=folder.path,
            adopted=retained_folders,
            notes=notes or definition.notes,
        )

    def superseded_folders(self) -> list[str]:
        """List the folders left unreferenced by loads and swaps, for a retention job to remove."""
        roots = [Location(self.spark, self.location)]
        roots += [self._generations / name for name in self._generations.names()]
        definition = self._definition()
        if not definition.partition_by:
            return sorted(
                {root.path for root in roots if root.exists()} - {definition.location}
            )
        all_folders = {folder for root in roots for folder in partition_folders(root)}
        return sorted(all_folders - set(self.partition_folders().values()))

    def _stored(self) -> DataFrame:
        if not self.exists():
            raise LakeError(
                f"table {self.full_name} is missing or its load has not finished"
            )
        return self.spark.table(self.full_name)

    def _storable(self, rows: DataFrame) -> DataFrame:
        columns = self._stored().columns
        partition_keys = (self._saved.load() or {}).get("partition_by", ())
        return partitions.encode_partition_values(rows, partition_keys).select(*columns)

    def _files(self, folder: Location, definition: _TableDefinition) -> DataFrame:
        reader = self.spark.read.format(definition.source).schema(definition.columns)
        return reader.load(folder.path, **definition.options)

    def _has_digest_folder(self) -> bool:
        definition = self._definition()
        marker = f"={partitions.DIGEST_PREFIX}"
        digest_folder_count = Location(self.spark, definition.location).count(
            f"*{marker}*"
        )
        return digest_folder_count > 0 or any(
            marker in folder for folder in definition.adopted
        )

    def _new_folder(self) -> OwnedFolder:
        """Create an output folder: the table's location on first use, otherwise a new generation."""
        base_location = Location(self.spark, self.location)
        if base_location.exists() or self._generations.exists():
            return OwnedFolder.make(self._generations, uuid.uuid4().hex)
        return OwnedFolder.make(base_location.parent, self.name)

    def _definition(self) -> _TableDefinition:
        saved = self._saved.load()
        if not saved:
            raise LakeError(
                f"table {self.full_name} has not been loaded by this library"
            )
        return _TableDefinition(**saved)

    def _publish(self, definition: _TableDefinition, **changes: object) -> None:
        definition = dataclasses.replace(definition, **changes, stamp=uuid.uuid4().hex)
        self._saved.save(asdict(definition))
        self._register(definition)

    def _registered_stamp(self) -> str | None:
        if not self.spark.catalog.tableExists(self.full_name):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name}").collect()
        ).get(_DEFINITION_PROPERTY)

    def _register(self, definition: _TableDefinition) -> None:
        """Register the table under a staging name first, so readers never see a partial entry."""
        staging_table = f"{_quote_identifier(self._database.name)}.{_quote_identifier(self.name + '__draft')}"
        partition_keys = ", ".join(map(_quote_identifier, definition.partition_by))
        self._database.create()
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({definition.columns}) USING {_quote_identifier(definition.source)} "
            f"OPTIONS ({_format_assignments(definition.options)}) "
            f"LOCATION {_quote_literal((self._database.definitions / self.name).path)} "
            f"TBLPROPERTIES ({_format_assignments({_DEFINITION_PROPERTY: definition.stamp})}) "
            + (f"PARTITIONED BY ({partition_keys})" if partition_keys else "")
        )
        # Creating the table directly on a streaming sink's folder would lose its declared columns.
        self.spark.sql(
            f"ALTER TABLE {staging_table} SET LOCATION {_quote_literal(definition.location)}"
        )
        if definition.adopted:
            partition_specs = (
                f"PARTITION ({partition_keys} = {_quote_literal(parse_partition_value(folder) or NULL_PARTITION)}) "
                f"LOCATION {_quote_literal(folder)}"
                for folder in definition.adopted
            )
            self.spark.sql(
                f"ALTER TABLE {staging_table} ADD {' '.join(partition_specs)}"
            )
        if partition_keys:
            self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.full_name}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping `{` so Spark does not substitute `${name}`."""
    return "'" + "".join("\\" + char if char in "\\'{" else char for char in text) + "'"


def _format_columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )


def _format_assignments(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in values.items()
    )
