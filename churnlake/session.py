"""Spark session creation, job-scoped settings and concurrent job execution."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, which Spark generates for many computed
# columns. With this limit, Spark generates several small methods instead.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# At the default 4 MB, small files from rare contract types push the large files into the same task.
_FILE_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}

TABLE_WRITE_SETTINGS = {
    **CODEGEN_SETTINGS,
    **_FILE_SCAN_SETTINGS,
    # A task keeps one writer open per partition and only falls back to sorting at this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

_MAX_CONCURRENT_JOBS = 4
_SETTINGS_LOCK = threading.Lock()
# Session config prefix for reference counts: the number of active blocks using each default.
_REF_COUNT_PREFIX = "churnlake.holders."

_JOB_SETTINGS = {
    **CODEGEN_SETTINGS,
    **_FILE_SCAN_SETTINGS,
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a session for unattended jobs. `spark-submit` sets its master and resources."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_JOB_SETTINGS, **settings}
    )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    If blocks overlap across threads, a setting stays in effect until the last one exits: a write
    that was planned without a sort must also execute with concurrent output writers enabled.
    """
    acquired_keys = []
    try:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _get_ref_count(spark, key):
                    continue
                spark.conf.set(_REF_COUNT_PREFIX + key, _get_ref_count(spark, key) + 1)
                acquired_keys.append(key)
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired_keys:
                if remaining_refs := _get_ref_count(spark, key) - 1:
                    spark.conf.set(_REF_COUNT_PREFIX + key, remaining_refs)
                else:
                    spark.conf.unset(_REF_COUNT_PREFIX + key)
                    spark.conf.unset(key)


def _get_ref_count(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(_REF_COUNT_PREFIX + key, "0"))


def run_writes_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], object]]
) -> None:
    """Run jobs that write to different stores concurrently, to use otherwise idle cores.

    Jobs start in the given order. A failure is raised once the running jobs have finished.
    """
    with default_settings(spark, TABLE_WRITE_SETTINGS):
        pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
            ]
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
