"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from churnlake.schemas import GOLD_SCHEMA, SOURCE_COLUMNS, UPDATE_SCHEMA, text_schema
from churnlake.sources.delimited import TextFiles
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.sql import statement
from tests.odd_data import HEADER_LINE, SCHEMAS

# Tuned for many short jobs on small local files, where startup overhead dominates.
TEST_SPARK_CONFIG = {
    "spark.master": "local[4]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
}


def make_customer(customerid: str | None, **overrides: str | None) -> tuple:
    """Build an all-string customer record from defaults and the given overrides."""
    record = {
        **dict.fromkeys(SOURCE_COLUMNS, "No"),
        "customerid": customerid,
        "gender": "Male",
        "seniorcitizen": "0",
        "tenure": "10",
        "contract": "Month-to-month",
        "paymentmethod": "Mailed check",
        "monthlycharges": "20",
        "totalcharges": "200",
        **overrides,
    }
    return tuple(record.values())


def update(
    update_id: int, customerid, changed_at: str | None, received_at: str, **overrides
) -> tuple:
    timestamps = [ts and datetime.fromisoformat(ts) for ts in (changed_at, received_at)]
    return (update_id, *timestamps, *make_customer(customerid, **overrides))


def make_raw_df(spark, records):
    return create_local_dataframe(spark, records, text_schema(SOURCE_COLUMNS))


def make_updates_df(spark, updates):
    return create_local_dataframe(spark, updates, UPDATE_SCHEMA)


def make_gold_df(spark, rows: list[dict]):
    """Build a gold feature DataFrame, filling each row's unspecified columns with defaults."""
    defaults = dict(
        zip(GOLD_SCHEMA.names, ("A", 0, 0, 0, 0, 10, 20.0, 200.0, 0, "Month-to-month"))
    )
    return create_local_dataframe(
        spark, [tuple({**defaults, **row}.values()) for row in rows], GOLD_SCHEMA
    )


def source_file(path: Path, records) -> TextFiles:
    """Write records, unquoted, to a pipe-delimited customer file and return its directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        "|".join("\\N" if value is None else value for value in record)
        for record in records
    ]
    path.write_text("\n".join([HEADER_LINE, *lines]) + "\n", encoding="utf-8")
    return TextFiles(str(path.parent))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_rows_equal(df, expected) -> None:
    """Assert that the DataFrame matches the expected rows in any order, with a float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def run_sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query, which may use the library's shared CTEs, and return a pandas DataFrame."""
    columns, rows = run_sql(data_dir, statement(query))
    return pd.DataFrame(rows, columns=columns)


def get_data_file_mtimes(location: str) -> dict[Path, int]:
    """Recursively list data files under a local directory or URI with their modification times."""
    directory = Path(location.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def inject_task_failure(df):
    """Add a filter that fails inside a Spark task when the DataFrame is evaluated."""
    return df.where(F.assert_true(F.rand() < 0, "stopped for the test").isNull())


def stop(*_args, **_kwargs):
    """Raise InterruptedError. Use as a stub to interrupt a job at a chosen step."""
    raise InterruptedError("stopped for the test")


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def measure_write_stage_memory(spark, job) -> list[int]:
    """Run the job and return the peak execution memory, in bytes, of each stage that writes rows."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return [stage.peakExecutionMemory() for stage in stages if stage.outputRecords()]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first so that floating-point error rarely changes the order."""
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    rounded_values = [
        f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact_values, rounded_values


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)
