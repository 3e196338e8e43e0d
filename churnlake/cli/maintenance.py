"""Commands for incremental updates and maintenance of lake tables and the document collection."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from churnlake.cli.options import (
    EXPORT_OPTION,
    LAKE_OPTIONS,
    STORE_OPTIONS,
    UPDATES,
    CommandRegistry,
    Option,
    get_lake,
    get_store,
)
from churnlake.errors import LakeError
from churnlake.incremental import compaction, documents, merge, retention
from churnlake.incremental.history import write_history
from churnlake.plans import publishing
from churnlake.plans.lake_data import LakeData
from churnlake.quality.reconcile import reconcile_layer_counts
from churnlake.sources.delimited import TextFiles
from churnlake.sources.line_archive import LINE_KEY_COLUMNS, export_records, read_lines
from churnlake.sources.scratch import materialize
from churnlake.sources.storage import Location
from churnlake.sources.versions import list_superseded_versions

command = CommandRegistry()

_TYPED_LAYERS = ("curated", "functional")


@command(*LAKE_OPTIONS, UPDATES)
def upsert_curated(spark: SparkSession, args: Namespace) -> None:
    """Upsert updates into the curated table, keeping the latest record for each customer."""
    lake = get_lake(spark, args)
    merge.upsert_curated(
        lake.table("curated"), LakeData(lake, updates=args.updates).updates()
    )


@command(
    *LAKE_OPTIONS,
    UPDATES,
    Option(
        "--received-before",
        type=datetime.fromisoformat,
        help="leave later arrivals for later",
    ),
)
def refresh_features(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the feature table with updates received since the last refresh."""
    lake = get_lake(spark, args)
    updates = LakeData(lake, updates=args.updates).updates()
    merge.refresh_gold(lake.table("functional"), updates, args.received_before)


@command(*LAKE_OPTIONS, UPDATES)
def history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild customer_history, the SCD Type 2 history of contract, monthly charge and label."""
    lake = get_lake(spark, args)
    write_history(lake, LakeData(lake, updates=args.updates).curated_updates())


@command(EXPORT_OPTION, *STORE_OPTIONS)
def upsert_documents(spark: SparkSession, args: Namespace) -> None:
    """Upsert exported records by customer ID, keeping the last record by file name and line order."""
    records = export_records(read_lines(spark, TextFiles(args.export)))
    results = documents.upsert_documents(
        get_store(spark, args), records, LINE_KEY_COLUMNS
    )
    results.groupBy("outcome").count().show()


@command(*STORE_OPTIONS)
def repair_labels(spark: SparkSession, args: Namespace) -> None:
    """Convert string and boolean labels in the document collection to numbers."""
    print(
        f"{documents.repair_labels(get_store(spark, args)).count()} documents repaired"
    )


@command(
    *LAKE_OPTIONS,
    Option("--layer", choices=_TYPED_LAYERS, default="functional"),
    Option(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="size of a file",
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a layer's partitions into files near the target size."""
    compaction.compact(get_lake(spark, args).table(args.layer), args.target_bytes)


@command(
    *LAKE_OPTIONS,
    Option("--layer", choices=("landing", *_TYPED_LAYERS), default="functional"),
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Register partition directories that are missing from the catalog."""
    get_lake(spark, args).table(args.layer).repair()


@command(*LAKE_OPTIONS)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile row counts across layers and fail on any mismatch.

    Run this after a load and before merging updates, since updates change the downstream layers.
    """
    report = materialize(reconcile_layer_counts(get_lake(spark, args)))
    report.orderBy("balanced", "contract").show(truncate=False)
    if not report.filter(~report.balanced).isEmpty():
        raise LakeError("the layers do not add up")


@command(*LAKE_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Register an existing lake's tables in the session catalog so SQL tools can query them by name."""
    publishing.publish(get_lake(spark, args))


@command(
    *LAKE_OPTIONS, Option("--left-before", type=datetime.fromisoformat, required=True)
)
def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete customers who churned before a cutoff, according to the landing updates table.

    Fails and lists any superseded directories from earlier runs that may still contain their records.
    """
    retention.purge(get_lake(spark, args), args.left_before).show(truncate=False)


@command(*LAKE_OPTIONS)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded directories for a retention job to delete."""
    lake = get_lake(spark, args)
    streams, collection = (
        Location(spark, lake.folder(name)) for name in ("streams", "documents")
    )
    outputs = [
        streams / job / name
        for job in streams.names()
        for name in (streams / job).names()
    ]
    folders = [
        folder
        for root in (collection, *outputs)
        for folder in list_superseded_versions(root)
    ]
    for table in lake.register():
        folders += [
            *table.superseded_folders(),
            *merge.list_superseded_checkpoints(table),
        ]
    for folder in folders:
        print(folder)
