"""Entry points for running the lake's jobs against a data directory.

Each function runs a job in an isolated scratch lake and returns the job's output.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.counts import churn_counts
from churnlake.operators.curation import (
    lowercase_columns,
    to_curated,
    to_gold,
    to_landing,
)
from churnlake.operators.documents import SAMPLE_FIELDS, FieldParsers, with_fields
from churnlake.plans import exports, layers, publishing
from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.plans.run import LakeRun
from churnlake.schemas import CONTRACT_PARTITION_COLUMNS, GOLD_SCHEMA, LAYER_COLUMNS
from churnlake.session import TABLE_WRITE_SETTINGS, default_settings
from churnlake.sources.dataset import DataFolder
from churnlake.sources.delimited import read_export, read_source, write_source
from churnlake.sources.document_store import JsonFolderStore
from churnlake.sources.line_archive import is_record
from churnlake.sources.partitions import encode_partition_values
from churnlake.sources.scratch import create_scratch_folder


def workload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workload table from the pipe-delimited customer files.

    Nothing is cast or dropped, so downstream layers can be rebuilt without the source files.
    """
    table = layers.load_workload(
        Lake.scratch(spark), DataFolder(spark, data_dir).source_files()
    )
    return lowercase_columns(table.read())


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing table, using the customer extract as the workload table.

    This normalizes column names and partitions the rows by contract, which downstream jobs rely
    on.
    """
    lake = _create_scratch_lake(
        DataFolder(spark, data_dir), "workload", customers="customers_raw"
    )
    (table,) = layers.load_landing(lake)
    return table.read()


def configured_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers and updates landing tables in one config-driven run; return their union.

    Only the customers are partitioned by contract, so only their empty contracts become null.
    """
    dataset = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(
        dataset, "workload", customers="customers_raw", updates="customer_updates"
    )
    tables = layers.load_landing(
        lake, tables={"CUSTOMERS": ["Contract"], "UPDATES": []}
    )
    customers_df, updates_df = (
        t.read().withColumn("table_name", F.lit(t.name)) for t in tables
    )
    combined_df = customers_df.unionByName(updates_df, allowMissingColumns=True)
    return combined_df.select(
        "table_name", "update_id", "changed_at", "received_at", *LAYER_COLUMNS
    )


def schema_conform(
    spark: SparkSession, data_dir: str, schema_path: str | None = None
) -> DataFrame:
    """Conform the customer extract to an Avro record schema and write it to a table.

    The main landing table keeps its string columns; this one is for consumers that expect the
    declared types.
    """
    raw_df = DataFolder(spark, data_dir).raw()
    return layers.write_conformed(Lake.scratch(spark), raw_df, schema_path).read()


def curated_load(
    spark: SparkSession, data_dir: str, validate: bool = True
) -> DataFrame:
    """Load the curated table, using the customer extract as the landing table.

    This is the first layer with numeric types, and the basis for reports and merges.
    """
    lake = _create_scratch_lake(
        DataFolder(spark, data_dir), "landing", customers="customers_raw"
    )
    (table,) = layers.load_curated(lake, validate=validate)
    return table.read()


def curated_load_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated table without validation: columns are cast but no rows are dropped.

    Use it to inspect rows that fail the quality rules alongside those that pass.
    """
    return curated_load(spark, data_dir, validate=False)


def configured_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate customers and updates in one config-driven run and return per-contract totals."""
    dataset = DataFolder(spark, data_dir)
    lake = _create_scratch_lake(
        dataset, "landing", customers="customers_raw", updates="customer_updates"
    )
    tables = layers.load_curated(lake, tables=layers.WITH_UPDATES)
    gold_dfs = [
        to_gold(table.read()).withColumn("table_name", F.lit(table.name))
        for table in tables
    ]
    return (
        reduce(DataFrame.unionByName, gold_dfs)
        .groupBy("table_name", "contract")
        .agg(
            *churn_counts(),
            F.count_if(F.col("totalcharges").isNull()).alias("null_totalcharges"),
            F.sum("tenure").alias("tenure_months"),
        )
    )


def contract_partition_read(
    spark: SparkSession, data_dir: str, contract: str = "Month-to-month"
) -> DataFrame:
    """Read one contract's rows from the curated table, scanning only that partition's files."""
    table = layers.write_curated(
        Lake.scratch(spark), DataFolder(spark, data_dir).curated()
    )
    return table.scan([contract])


def functional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table from the stored curated table.

    Its ten columns are used for model training and exports.
    """
    lake = Lake.scratch(spark)
    layers.write_curated(lake, DataFolder(spark, data_dir).curated())
    return layers.load_functional(lake).read()


def gold_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    contracts: Sequence[str] = ("One year", "Two year"),
) -> DataFrame:
    """Overwrite the given contract partitions from the updates and return the feature table.

    A corrected batch rewrites only its own partitions. Rows are not upserted by customer.
    """
    dataset = DataFolder(spark, data_dir)
    lake = Lake.scratch(spark)
    layers.write_functional(lake, dataset.gold())
    return layers.write_functional(
        lake, to_gold(to_curated(dataset.updates())), contracts
    ).read()


def partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover feature table partitions written outside the catalog and return their counts.

    Such partitions are not visible to table reads until they are registered.
    """
    table = layers.ensure_functional_table(Lake.scratch(spark))
    gold_df = encode_partition_values(
        DataFolder(spark, data_dir).gold(), CONTRACT_PARTITION_COLUMNS
    )
    with default_settings(spark, TABLE_WRITE_SETTINGS):
        gold_df.write.partitionBy(*CONTRACT_PARTITION_COLUMNS).parquet(
            table.location, mode="append"
        )
    table.repair()
    return table.read().groupBy("contract").agg(*churn_counts())


def layer_preview(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = layers.PREVIEW_COLUMNS
) -> DataFrame:
    """Return up to five rows of the given columns from each layer of the customer extract."""
    dataset = DataFolder(spark, data_dir)
    dfs_by_layer = {
        "workload": dataset.raw(),
        "landing": to_landing(dataset.raw()),
        "curated": dataset.curated(),
        "functional": dataset.gold(),
    }
    preview_dfs = [
        layers.preview(df, columns).select(F.lit(layer).alias("layer"), "*")
        for layer, df in dfs_by_layer.items()
    ]
    return reduce(DataFrame.unionByName, preview_dfs)


def delimited_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer extract as pipe-delimited files and read it back.

    The files use the source format, so another environment can ingest them as source data.
    """
    files = write_source(
        DataFolder(spark, data_dir).raw(), create_scratch_folder(spark, "source")
    )
    return lowercase_columns(read_source(spark, files))


def gold_csv_export(
    spark: SparkSession, data_dir: str, file_count: int | None = None
) -> DataFrame:
    """Export the feature table as CSV and read it back. By default, size sets the file count.

    The export is for non-Spark consumers. Padding is trimmed, and empty strings read back as null.
    """
    lake = Lake.scratch(spark)
    table = layers.write_functional(lake, DataFolder(spark, data_dir).gold())
    files = exports.export_csv(table, lake.folder("export"), file_count)
    return read_export(spark, files)


def document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document collection from the exported CSV files.

    The load fails if the stored document count differs from the number of records sent.
    """
    store = JsonFolderStore(spark, create_scratch_folder(spark, "documents"))
    exports.load_documents(spark, DataFolder(spark, data_dir).export_files(), store)
    return store.read(GOLD_SCHEMA)


def document_store_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collection with schema inference and return the stored values and their types.

    This shows the risk of inference: one anomalous value widens a column to decimal or string.
    """
    store = JsonFolderStore(spark, create_scratch_folder(spark, "documents"))
    export_files = DataFolder(spark, data_dir).export_files()
    exports.load_documents(
        spark, export_files, store, infer_schema=True, names=GOLD_SCHEMA.names
    )
    return exports.extract_stored_features(store.documents())


def gold_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the collection's existing documents directly from the feature rows.

    Unlike loading via CSV, this preserves padding and distinguishes empty strings from null.
    """
    dataset = DataFolder(spark, data_dir)
    store = dataset.copy_of_collection()
    exports.export_documents(dataset.gold(), store)
    return store.read(GOLD_SCHEMA)


def document_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the document count with the export, and report the churned count and a sample.

    The check is read-only. A mismatch is reported in `counts_match` rather than raised.
    """
    dataset = DataFolder(spark, data_dir)
    exported_df = dataset.table("export_lines").filter(is_record())
    return exports.check_collection(dataset.table("churn_documents"), exported_df)


def document_field_projection(
    spark: SparkSession, data_dir: str, parsers: FieldParsers = SAMPLE_FIELDS
) -> DataFrame:
    """Project the requested fields from every document, excluding the store's key.

    Other writers share the collection, so missing fields and type mismatches yield null.
    """
    documents_df = DataFolder(spark, data_dir).table("churn_documents")
    return with_fields(documents_df, parsers).select(*parsers)


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source files through every layer and the CSV export, and return the collection."""
    run = LakeRun(Lake.scratch(spark), DataFolder(spark, data_dir).source_files())
    run.start()
    return run.store.read(GOLD_SCHEMA)


def lake_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "landing"
) -> DataFrame:
    """Stop a run after the given stage, resume it, and return the counts for each stage.

    The resumed run skips completed stages and produces the same data as an uninterrupted run.
    """
    lake = Lake.scratch(spark)
    source = DataFolder(spark, data_dir).source_files()
    LakeRun(lake, source).start(until=stop_after)
    resumed_run = LakeRun(lake, source)
    resumed_run.resume()
    return resumed_run.counts()


def lake_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an unregistered lake to the catalog and describe each layer as seen from SQL."""
    lake = Lake.scratch(spark)
    LakeRun(lake, DataFolder(spark, data_dir).source_files()).start(until="functional")
    for layer in LAYER_TABLES:
        lake.database(layer).unregister()
    publishing.publish(lake)
    return publishing.describe_catalog_columns(lake)


def _create_scratch_lake(dataset: DataFolder, layer: str, **tables: str) -> Lake:
    """Create a scratch lake and link the dataset's tables into `layer` without copying data."""
    lake = Lake.scratch(dataset.spark)
    for name, source_table in tables.items():
        lake.table(layer, name).link(
            dataset.path(source_table), dataset.table(source_table).schema
        )
    return lake
