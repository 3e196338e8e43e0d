"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnlake.errors import LakeError
from churnlake.sources.storage import Location, OwnedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise LakeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _new_folder(spark, purpose).qualified()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once into a scratch table and read it back, truncating their lineage."""
    return _write_and_read_back(create_scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = _new_folder(spark, "temporary")
    try:
        yield partial(_write_and_read_back, folder.qualified())
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    parent = Location(spark, get_checkpoint_dir(spark))
    folder = OwnedFolder.make(parent, f"churnlake-{purpose}-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
