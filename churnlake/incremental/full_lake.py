"""Initial load of a lake from existing tables, with updates already merged."""

from churnlake.incremental.history import write_history
from churnlake.incremental.merge import upsert_curated
from churnlake.plans import layers
from churnlake.plans.lake import Lake
from churnlake.schemas import CONTRACT_PARTITION_COLUMNS
from churnlake.session import run_writes_concurrently
from churnlake.sources.dataset import Dataset
from churnlake.sources.delimited import write_export_unchanged
from churnlake.sources.formats import avro
from churnlake.sources.line_archive import LINE_KEY_COLUMNS, export_records


def load_all_stores(lake: Lake, data: Dataset) -> None:
    """Load the four layers, the update feed, the history, the export and the collection."""
    # Unlike source file lines, table values may contain line breaks, which Avro preserves.
    storage = avro(lake.spark)

    def load_curated_and_functional() -> None:
        upsert_curated(layers.write_curated(lake, data.curated()), data.updates())
        layers.load_functional(lake)

    def write_export() -> None:
        export_df = export_records(data.table("export_lines")).drop(*LINE_KEY_COLUMNS)
        write_export_unchanged(export_df, lake.export_files().path)

    # Start multi-step loads first so the others can use the idle capacity between their steps.
    load_jobs = [
        load_curated_and_functional,
        lambda: write_history(lake, data.curated_updates()),
        lambda: lake.table("workload").replace(data.raw(), storage=storage),
        lambda: lake.table("landing").replace(
            data.raw(), CONTRACT_PARTITION_COLUMNS, storage
        ),
        lambda: lake.table("landing", "updates").replace(
            data.updates(), storage=storage
        ),
        write_export,
        lambda: lake.collection().restore(data.table("churn_documents")),
    ]
    run_writes_concurrently(lake.spark, load_jobs)
