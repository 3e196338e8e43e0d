"""End-to-end lake pipeline, from the source files to the document collection."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.errors import LakeError, validate_row_count
from churnlake.operators.counts import churn_counts
from churnlake.operators.curation import feature
from churnlake.plans import layers
from churnlake.plans.exports import export_csv
from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.schemas import GOLD_SCHEMA
from churnlake.sources.delimited import TextFiles, read_export
from churnlake.sources.document_store import DocumentStore
from churnlake.sources.storage import Location, JsonStateStore

log = logging.getLogger(__name__)

STAGES = (*LAYER_TABLES, "csv", "documents")

_LABEL_SCHEMA = StructType([GOLD_SCHEMA["label"]])


class LakeRun:
    """Runs the pipeline stages in order, each reading the previous stage's persisted output.

    Progress is checkpointed to the lake after each stage. `resume` needs only that checkpoint and
    the persisted data, so it works from a new session, even one with an empty catalog.
    """

    def __init__(
        self,
        lake: Lake,
        source: TextFiles,
        store: DocumentStore | None = None,
        customers: layers.CuratedTableConfig = layers.CUSTOMERS,
    ):
        self.lake = lake
        self.source = source
        self.store = store or lake.collection()
        self.export = lake.export_files()
        self._customers = customers
        self._progress = JsonStateStore(Location(lake.spark, lake.folder("runs")))

    def start(self, until: str = STAGES[-1]) -> None:
        """Start a new run and execute the stages up to and including `until`."""
        self._save_progress([])
        self.resume(until)

    def resume(self, until: str = STAGES[-1]) -> None:
        """Resume the latest run, skipping completed stages."""
        progress = self._progress.load() or {"finished": []}
        completed_stages = progress["finished"]
        if completed_stages and progress["source"] != self.source.path:
            raise LakeError(
                f"the run to resume loaded other files: {progress['source']}"
            )
        jobs = {
            "workload": lambda: layers.load_workload(self.lake, self.source),
            "landing": lambda: layers.load_landing(self.lake),
            "curated": lambda: layers.load_curated(self.lake, tables=[self._customers]),
            "functional": lambda: layers.load_functional(self.lake),
            "csv": self._export_csv,
            "documents": self._load_documents,
        }
        for stage in STAGES[len(completed_stages) : STAGES.index(until) + 1]:
            log.info("running stage %s of %s", stage, self.lake.env)
            jobs[stage]()
            completed_stages.append(stage)
            self._save_progress(completed_stages)

    def counts(self) -> DataFrame:
        """Return the total and churned row counts for each stage's output."""
        stage_dfs = {layer: self.lake.table(layer).read() for layer in LAYER_TABLES}
        stage_dfs["csv"] = read_export(self.lake.spark, self.export)
        stage_dfs["documents"] = self.store.read(_LABEL_SCHEMA)
        count_dfs = [
            df.select("label" if "label" in df.columns else feature("label")).select(
                F.lit(stage).alias("layer"), *churn_counts()
            )
            for stage, df in stage_dfs.items()
        ]
        return reduce(DataFrame.unionByName, count_dfs)

    def _save_progress(self, completed_stages: Sequence[str]) -> None:
        self._progress.save({"source": self.source.path, "finished": completed_stages})

    def _export_csv(self) -> None:
        export_csv(self.lake.table("functional"), self.export.path, file_count=None)

    def _load_documents(self) -> None:
        expected_count = self.lake.table("functional").read().count()
        log.info("sending %d records to the collection", expected_count)
        self.store.replace(read_export(self.lake.spark, self.export))
        store_counts = self.store.read(_LABEL_SCHEMA).agg(*churn_counts()).first()
        validate_row_count("the collection", expected_count, store_counts.row_count)
        log.info(
            "%d documents, %d of them churned",
            store_counts.row_count,
            store_counts.churned_rows,
        )
