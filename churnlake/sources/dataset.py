"""Storage-independent access to the input tables of the built-in queries."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators.curation import to_curated, to_gold
from churnlake.schemas import SOURCE_COLUMNS, UPDATE_SCHEMA, text_schema
from churnlake.sources.delimited import TextFiles
from churnlake.sources.document_store import JsonFolderStore
from churnlake.sources.line_archive import unpack_archive
from churnlake.sources.scratch import create_scratch_folder

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
TABLE_SCHEMAS = {
    "source_lines": _LINES_SCHEMA,
    "customers_raw": text_schema(SOURCE_COLUMNS),
    "customer_updates": UPDATE_SCHEMA,
    "export_lines": _LINES_SCHEMA,
    "churn_documents": "doc_id string, doc_json string",
    "record_schemas": "schema_id bigint, schema_json string",
}


class Dataset(ABC):
    """The input tables in `TABLE_SCHEMAS`, plus derived data computed when not materialized."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""

    def raw(self) -> DataFrame:
        """Return the raw customer extract, with all columns as strings."""
        return self.table("customers_raw")

    def updates(self) -> DataFrame:
        """Return the raw updates as full, string-typed customer records, including replays."""
        return self.table("customer_updates")

    def curated(self) -> DataFrame:
        return to_curated(self.raw())

    def curated_updates(self) -> DataFrame:
        """Return the typed updates that pass the quality rules, without deduplicating replays."""
        return to_curated(self.updates())

    def gold(self) -> DataFrame:
        return to_gold(self.curated())

    def source_files(self) -> TextFiles:
        """Unpack the archived customer files into a scratch folder."""
        folder = f"{create_scratch_folder(self.spark, 'source')}/files"
        return unpack_archive(self.table("source_lines"), folder)

    def export_files(self) -> TextFiles:
        """Unpack the archived CSV exports into a scratch folder."""
        folder = f"{create_scratch_folder(self.spark, 'export')}/files"
        return unpack_archive(self.table("export_lines"), folder)

    def copy_of_collection(self) -> JsonFolderStore:
        """Copy the document collection into a scratch folder where a job can safely modify it."""
        store = JsonFolderStore(
            self.spark, create_scratch_folder(self.spark, "documents")
        )
        store.restore(self.table("churn_documents"))
        return store


class DataFolder(Dataset):
    """A dataset backed by a folder that stores each input table as `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))


# Query input: a dataset or the path to a data folder.
DatasetOrPath = Dataset | str


def open_dataset(spark: SparkSession, data: DatasetOrPath) -> Dataset:
    return data if isinstance(data, Dataset) else DataFolder(spark, data)
