"""Expose a live lake as the input dataset for the built-in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.errors import LakeError
from churnlake.operators.curation import lowercase_columns
from churnlake.plans.lake import Lake
from churnlake.schemas import LAYER_COLUMNS, UPDATE_SCHEMA
from churnlake.sources.dataset import Dataset
from churnlake.sources.delimited import TextFiles
from churnlake.sources.document_store import DocumentStore
from churnlake.sources.line_archive import read_lines


class LakeData(Dataset):
    """A dataset backed by a lake's layers, export and collection, plus optional input files.

    `source`, `updates` and `schemas` are the paths to customer files, Parquet updates and .avsc
    files. Each is required only by the reports that read it. Files are identified by path.
    """

    def __init__(
        self,
        lake: Lake,
        source: str | None = None,
        updates: str | None = None,
        schemas: str | None = None,
        export: str | None = None,
        store: DocumentStore | None = None,
    ):
        super().__init__(lake.spark)
        self._lake = lake
        self._paths = {"source": source, "updates": updates, "schemas": schemas}
        self._export = TextFiles(export) if export else lake.export_files()
        self._store = store or lake.collection()

    def table(self, name: str) -> DataFrame:
        readers = {
            "source_lines": lambda: read_lines(self.spark, self.source_files()),
            "customers_raw": lambda: lowercase_columns(
                self._lake.table("workload").read()
            ),
            "customer_updates": self._updates,
            "export_lines": lambda: read_lines(self.spark, self.export_files()),
            "churn_documents": self._store.documents,
            "record_schemas": self._record_schemas,
        }
        return readers[name]()

    def curated(self) -> DataFrame:
        return self._lake.table("curated").read().select(*LAYER_COLUMNS)

    def gold(self) -> DataFrame:
        return self._lake.table("functional").read()

    def source_files(self) -> TextFiles:
        return TextFiles(self._path("source"))

    def export_files(self) -> TextFiles:
        return self._export

    def _updates(self) -> DataFrame:
        reader = self.spark.read.schema(UPDATE_SCHEMA)
        return reader.parquet(self._path("updates"), recursiveFileLookup=True)

    def _record_schemas(self) -> DataFrame:
        return self.spark.read.text(self._path("schemas"), wholetext=True).select(
            F.col("_metadata.file_path").alias("schema_id"),
            F.col("value").alias("schema_json"),
        )

    def _path(self, input_name: str) -> str:
        if self._paths[input_name] is None:
            raise LakeError(f"this needs the path of the {input_name}")
        return self._paths[input_name]
