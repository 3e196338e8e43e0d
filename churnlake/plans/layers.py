"""Load jobs for the four lake layers.

`load_<layer>` runs the full job, reading from the upstream layer. `write_<layer>` runs only the
write step, for DataFrames from other sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from churnlake.errors import LakeError
from churnlake.operators.curation import (
    conform,
    has_contract,
    lowercase_columns,
    select_columns_or_null,
    to_curated,
    to_gold,
)
from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.schemas import CONTRACT_PARTITION_COLUMNS, GOLD_SCHEMA
from churnlake.sources.catalog import TableLoad, Table
from churnlake.sources.delimited import TextFiles, read_source
from churnlake.sources.formats import PIPE_TEXT, avro
from churnlake.sources.record_schema import read_record_schema
from churnlake.sources.storage import Location

PREVIEW_ROWS = 5
PREVIEW_COLUMNS = ("customerid", "gender", "churn")


@dataclass(frozen=True)
class CuratedTableConfig:
    """Configuration for a curated table. `quality` takes the source rows and a validation flag."""

    name: str
    partition_by: Sequence[str]
    quality: Callable[[DataFrame, bool], DataFrame]


CUSTOMERS = CuratedTableConfig("customers", CONTRACT_PARTITION_COLUMNS, to_curated)
UPDATES = CuratedTableConfig("updates", (), to_curated)
CURATED_TABLES = (CUSTOMERS,)
WITH_UPDATES = (CUSTOMERS, UPDATES)
# Maps each landing table to its partition columns.
LANDING_TABLES = {"customers": CONTRACT_PARTITION_COLUMNS}
LANDING_WITH_UPDATES = {**LANDING_TABLES, "updates": ()}


def load_workload(lake: Lake, source: TextFiles) -> Table:
    """Rebuild the workload layer from the customer files, preserving all values as raw strings."""
    source_path = Location(lake.spark, source.path).qualified() + "/"
    if source_path.startswith(lake.folder("workload") + "/"):
        raise LakeError(
            "the source lies inside the workload layer, which is about to be dropped"
        )
    table_load = TableLoad(read_source(lake.spark, source), storage=PIPE_TEXT)
    (table,) = lake.database("workload").rebuild({LAYER_TABLES["workload"]: table_load})
    preview(table.read(), PREVIEW_COLUMNS).show()
    return table


def load_landing(
    lake: Lake,
    source_layer: str = "workload",
    tables: Mapping[str, Sequence[str]] = LANDING_TABLES,
) -> list[Table]:
    """Rebuild the landing layer as Avro, with lowercase column names and unchanged values.

    `tables` maps each table to its partition columns. Names are matched case-insensitively.
    """
    table_loads = {
        name: TableLoad(
            lowercase_columns(_read_source_table(lake, source_layer, name, "landing")),
            [column.lower() for column in partition_by],
            avro(lake.spark),
        )
        for name, partition_by in tables.items()
    }
    loaded_tables = lake.database("landing").rebuild(table_loads)
    for table in loaded_tables:
        preview(table.read()).show()
    return loaded_tables


def write_conformed(lake: Lake, df: DataFrame, schema_path: str | None = None) -> Table:
    """Conform raw rows to an Avro schema file and write them to a separate landing table."""
    conformed_df = conform(df, read_record_schema(lake.spark, schema_path))
    table = lake.table("landing", "customers_conformed")
    table.replace(conformed_df, CONTRACT_PARTITION_COLUMNS, avro(lake.spark))
    return table


def load_curated(
    lake: Lake,
    source_layer: str = "landing",
    validate: bool = True,
    tables: Sequence[CuratedTableConfig] = CURATED_TABLES,
) -> list[Table]:
    """Overwrite each configured table with cleaned rows from the source table of the same name."""
    loaded_tables = []
    for config in tables:
        curated_df = config.quality(
            _read_source_table(lake, source_layer, config.name, "curated"), validate
        )
        table = write_curated(lake, curated_df, config)
        preview(table.read()).show()
        loaded_tables.append(table)
    return loaded_tables


def write_curated(
    lake: Lake, df: DataFrame, config: CuratedTableConfig = CUSTOMERS
) -> Table:
    """Overwrite one curated table, leaving the layer's other tables unchanged."""
    table = lake.table("curated", config.name)
    table.replace(df, config.partition_by)
    return table


def load_functional(
    lake: Lake, source_layer: str = "curated", contracts: Sequence[str] | None = None
) -> Table:
    """Load the feature table from the curated customers, optionally filtered by contract."""
    curated_df = _read_source_table(lake, source_layer, "customers", "functional")
    return write_functional(lake, to_gold(curated_df), contracts)


def write_functional(
    lake: Lake, gold_df: DataFrame, contracts: Sequence[str] | None = None
) -> Table:
    """Overwrite only the feature table partitions present in `gold_df`."""
    table = ensure_functional_table(lake)
    # A load overwrites earlier refreshes, so clear the metadata that tracks applied updates.
    table.set_notes({})
    table.overwrite_partitions(
        gold_df if contracts is None else gold_df.filter(has_contract(contracts))
    )
    table.repair()
    return table


def ensure_functional_table(lake: Lake) -> Table:
    """Return the feature table, creating an empty one from its schema if it does not exist."""
    table = lake.table("functional")
    table.declare(GOLD_SCHEMA, CONTRACT_PARTITION_COLUMNS)
    return table


def preview(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return up to five arbitrary rows. Missing columns are filled with null."""
    return (df if columns is None else select_columns_or_null(df, columns)).limit(
        PREVIEW_ROWS
    )


def _read_source_table(
    lake: Lake, source_layer: str, name: str, target_layer: str
) -> DataFrame:
    if source_layer.lower() == target_layer:
        raise LakeError(f"the {target_layer} layer cannot be loaded from itself")
    return lake.table(source_layer, name).read()
