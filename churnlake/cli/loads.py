"""Commands for loading the lake layers and exporting the feature table."""

from argparse import BooleanOptionalAction, Namespace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from churnlake.cli.options import (
    EXPORT_OPTION,
    LAKE_OPTIONS,
    SOURCE_OPTION,
    STORE_OPTIONS,
    UPDATES,
    CommandRegistry,
    Option,
    get_lake,
    get_explicit_store,
    get_store,
)
from churnlake.errors import LakeError
from churnlake.plans import exports, layers
from churnlake.plans.lake import LAYER_TABLES
from churnlake.plans.run import STAGES, LakeRun
from churnlake.quality.records import curate_with_quarantine
from churnlake.schemas import UPDATE_SCHEMA
from churnlake.sources.delimited import (
    TextFiles,
    read_export,
    write_export,
    write_source,
)
from churnlake.sources.partitions import decode_partition_values

command = CommandRegistry()

# Without a persistent metastore, the lake options are also needed to resolve the table.
_TABLE = (
    Option(
        "--table",
        required=True,
        help="catalog table, such as dev_functional.master_churn",
    ),
    *(option.optional() for option in LAKE_OPTIONS),
)
_FOLDER = Option(
    "--output", required=True, help="folder to write; an earlier export is replaced"
)
_MULTI_LINE = Option(
    "--multi-line", action="store_true", help="quoted values may span lines"
)


def _source_layer_option(default: str) -> Option:
    return Option(
        "--source-layer", default=default, help=f"layer to read (default: {default})"
    )


def _table(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.env or args.user or args.base_path:
        get_lake(spark, args).register()
    if not spark.catalog.tableExists(args.table):
        raise LakeError(
            f"the catalog has no table {args.table}; name its lake, or pass --hive"
        )
    return decode_partition_values(spark.table(args.table))


@command(*LAKE_OPTIONS, SOURCE_OPTION)
def workload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the workload table from pipe-delimited customer files, with all columns as strings."""
    layers.load_workload(get_lake(spark, args), TextFiles(args.source))


@command(
    *LAKE_OPTIONS,
    _source_layer_option("workload"),
    Option(
        "--tables",
        default="churnlake.plans.layers:LANDING_TABLES",
        metavar="MODULE:NAME",
        help="a mapping of tables to their partition columns (default: the customers by contract)",
    ),
)
def landing(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the landing tables as Avro, with lowercase names and the configured partitioning."""
    layers.load_landing(
        get_lake(spark, args), args.source_layer, resolve_name(args.tables)
    )


@command(
    *LAKE_OPTIONS,
    UPDATES,
    Option("--layer", choices=("workload", "landing"), default="landing"),
)
def link_updates(spark: SparkSession, args: Namespace) -> None:
    """Register a directory as a layer's external updates table, without copying the data."""
    get_lake(spark, args).table(args.layer, "updates").link(args.updates, UPDATE_SCHEMA)


@command(
    *LAKE_OPTIONS,
    Option("--schema", help="an .avsc file (default: the library's customer record)"),
)
def conform(spark: SparkSession, args: Namespace) -> None:
    """Cast the workload rows to an Avro record schema and write them to customers_conformed."""
    lake = get_lake(spark, args)
    layers.write_conformed(lake, lake.table("workload").read(), args.schema)


@command(
    *LAKE_OPTIONS,
    _source_layer_option("landing"),
    Option(
        "--validate",
        action=BooleanOptionalAction,
        default=True,
        help="drop rows that fail",
    ),
    Option(
        "--tables",
        default="churnlake.plans.layers:CURATED_TABLES",
        metavar="MODULE:NAME",
        help="a list of CuratedTable entries to load (default: the customers)",
    ),
)
def curated(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the curated tables with typed rows that pass the data quality rules."""
    tables = resolve_name(args.tables)
    layers.load_curated(get_lake(spark, args), args.source_layer, args.validate, tables)


@command(*LAKE_OPTIONS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the curated customers table and write rejected rows to customers_quarantine."""
    lake = get_lake(spark, args)
    curate_with_quarantine(lake, lake.table("landing").read())


@command(
    *LAKE_OPTIONS,
    _source_layer_option("curated"),
    Option("--contracts", nargs="+", help="reload only these contracts"),
)
def functional(spark: SparkSession, args: Namespace) -> None:
    """Load the master_churn feature table, overwriting the partitions present in the input."""
    layers.load_functional(get_lake(spark, args), args.source_layer, args.contracts)


@command(
    *_TABLE,
    _FOLDER,
    Option(
        "--files",
        type=int,
        default=1,
        help="number of files (default: 1); 0 follows the size",
    ),
)
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV files with a header."""
    write_export(_table(spark, args), args.output, args.files or None)


@command(*_TABLE, _FOLDER)
def export_source(spark: SparkSession, args: Namespace) -> None:
    """Export a table of string columns as customer files that the workload job can reload."""
    write_source(_table(spark, args), args.output)


@command(
    EXPORT_OPTION,
    _MULTI_LINE,
    Option(
        "--infer-schema", action="store_true", help="for the export of another table"
    ),
    *STORE_OPTIONS,
)
def load_documents(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the document collection from a CSV export and verify the document count."""
    export_files = TextFiles(args.export, multi_line=args.multi_line)
    exports.load_documents(
        spark, export_files, get_store(spark, args), args.infer_schema
    )


@command(*_TABLE, *STORE_OPTIONS)
def export_documents(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the document collection directly from a table and verify the document count."""
    exports.export_documents(_table(spark, args), get_store(spark, args))


@command(EXPORT_OPTION.optional(), _MULTI_LINE, *STORE_OPTIONS)
def check_documents(spark: SparkSession, args: Namespace) -> None:
    """Show total and churned document counts and a sample, optionally compared with an export."""
    export_files = TextFiles(args.export, multi_line=args.multi_line)
    expected = read_export(spark, export_files) if args.export else None
    store = get_store(spark, args)
    exports.check_collection(store.documents(), expected).show(vertical=True)
    print(f"{store.audit()[1]} documents cannot be read as JSON objects")


@command(
    *LAKE_OPTIONS,
    SOURCE_OPTION,
    *STORE_OPTIONS,
    Option(
        "--resume",
        action="store_true",
        help="finish the latest run instead of starting one",
    ),
    Option("--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from customer files through the CSV export to the document collection."""
    lake_run = LakeRun(
        get_lake(spark, args), TextFiles(args.source), get_explicit_store(spark, args)
    )
    if args.resume:
        lake_run.resume(args.until)
    else:
        lake_run.start(args.until)


@command(
    *LAKE_OPTIONS, Option("--columns", nargs="+", help="columns to show (default: all)")
)
def preview(spark: SparkSession, args: Namespace) -> None:
    """Show five rows from each loaded layer."""
    for layer in LAYER_TABLES:
        table = get_lake(spark, args).table(layer)
        if table.exists():
            print(table.full_name)
            layers.preview(table.read(), args.columns).show()
