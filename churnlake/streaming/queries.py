"""Entry points for running the streaming jobs on a data folder.

Each function streams a table through a job in a scratch folder and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.models.logistic import fit_logistic
from churnlake.plans.lake import Lake
from churnlake.sources.dataset import DataFolder
from churnlake.sources.line_archive import unpack_archive
from churnlake.sources.scratch import create_scratch_folder
from churnlake.streaming.arrivals import read_source_stream, read_update_stream
from churnlake.streaming.customers import ChurnAlerts, ContractKpis, DocumentSync
from churnlake.streaming.daily import DailyChurn, QualityMonitor
from churnlake.streaming.logs import ChurnScoring, FeatureLog, SourceIngest


def stream_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files as a stream and return the landing rows with their file IDs."""
    lines_df = DataFolder(spark, data_dir).table("source_lines")
    files = unpack_archive(lines_df, f"{_folder(spark)}/arrivals")
    landing_df = SourceIngest(Lake.scratch(spark)).run(read_source_stream(spark, files))
    file_id = F.substring_index(
        F.substring_index("source_file", "/file_id=", -1), "/", 1
    )
    return landing_df.select(file_id.cast("bigint").alias("file_id"), "*").drop(
        "source_file"
    )


def stream_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature log, with one row per valid update.

    Replays are deduplicated, and rejected updates are quarantined alongside the log.
    """
    return FeatureLog(spark, _folder(spark)).run(_updates(spark, data_dir))


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the gold data, then predict the churn probability for each valid update."""
    model_folder = create_scratch_folder(spark, "model")
    fit_logistic(DataFolder(spark, data_dir).gold()).save(spark, model_folder)
    return ChurnScoring(spark, _folder(spark), model_folder).run(
        _updates(spark, data_dir)
    )


def stream_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one document per customer from the latest valid update and return the collection."""
    return DocumentSync(spark, _folder(spark)).run(_updates(spark, data_dir))


def stream_contract_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customer and churn counts per contract.

    When a customer's record changes, its previous contribution is retracted.
    """
    return ContractKpis(spark, _folder(spark)).run(_updates(spark, data_dir))


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each active customer reported as churned by an update."""
    load_curated = DataFolder(spark, data_dir).curated
    return ChurnAlerts(spark, _folder(spark), load_curated).run(
        _updates(spark, data_dir)
    )


def stream_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time updates and churn events by event date and contract.

    Updates that lack a timestamp or are over a week late go to a side table, so daily counts stabilize.
    """
    return DailyChurn(spark, _folder(spark)).run(_updates(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replays, validation failures and late updates by arrival date.

    A spike in any of these signals an upstream problem before it appears in the reports.
    """
    return QualityMonitor(spark, _folder(spark)).run(_updates(spark, data_dir))


def _folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    # A streaming source path cannot be a single file. A glob matches either a file or a folder.
    return read_update_stream(
        spark, DataFolder(spark, data_dir).path("{customer_updates}")
    )
