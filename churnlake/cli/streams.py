"""Commands that run the streaming jobs. Each job resumes from its last checkpoint."""

from argparse import Namespace

from pyspark.sql import SparkSession

from churnlake.cli.options import (
    LAKE_OPTIONS,
    MODEL_OPTION,
    SOURCE_OPTION,
    STORE_OPTIONS,
    UPDATES,
    CommandRegistry,
    Option,
    get_lake,
    get_model_folder,
    get_explicit_store,
)
from churnlake.sources.delimited import TextFiles
from churnlake.streaming.arrivals import read_source_stream, read_update_stream
from churnlake.streaming.customers import ChurnAlerts, ContractKpis, DocumentSync
from churnlake.streaming.daily import DailyChurn, QualityMonitor
from churnlake.streaming.logs import ChurnScoring, FeatureLog, SourceIngest

command = CommandRegistry()

_PACE = (
    Option("--interval", help="keep running, with a batch every e.g. '1 minute'"),
    Option("--files-per-batch", type=int, help="the most files to take in one batch"),
)
# Maps each output name to a job factory taking the lake, the job directory and the CLI arguments.
_UPDATE_JOBS = {
    "features": lambda lake, job_dir, _: FeatureLog(lake.spark, job_dir),
    "contract-kpis": lambda lake, job_dir, _: ContractKpis(lake.spark, job_dir),
    "daily-churn": lambda lake, job_dir, _: DailyChurn(lake.spark, job_dir),
    "quality": lambda lake, job_dir, _: QualityMonitor(lake.spark, job_dir),
    "alerts": lambda lake, job_dir, _: ChurnAlerts(
        lake.spark, job_dir, lake.table("curated").read_as_loaded
    ),
    "scores": lambda lake, job_dir, args: ChurnScoring(
        lake.spark, job_dir, get_model_folder(lake, args)
    ),
    "documents": lambda lake, job_dir, args: DocumentSync(
        lake.spark, job_dir, get_explicit_store(lake.spark, args)
    ),
}


@command(*LAKE_OPTIONS, SOURCE_OPTION, *_PACE)
def stream_source(spark: SparkSession, args: Namespace) -> None:
    """Append each new customer file to the landing table, instead of rebuilding the layer."""
    source_stream = read_source_stream(
        spark, TextFiles(args.source), args.files_per_batch
    )
    SourceIngest(get_lake(spark, args)).run(source_stream, args.interval)


@command(
    Option("output", choices=list(_UPDATE_JOBS), help="what to keep current"),
    *LAKE_OPTIONS,
    UPDATES,
    *_PACE,
    MODEL_OPTION,
    *STORE_OPTIONS,
)
def stream_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply streaming updates to one output in the lake's ENV_streams/OUTPUT directory."""
    lake = get_lake(spark, args)
    job = _UPDATE_JOBS[args.output](
        lake, f"{lake.folder('streams')}/{args.output}", args
    )
    job.run(
        read_update_stream(spark, args.updates, args.files_per_batch), args.interval
    ).show()
