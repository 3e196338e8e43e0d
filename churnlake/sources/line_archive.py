"""Text files archived as a table with one row per line: file_id, line_no and line_text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.errors import LakeError
from churnlake.functions.text import is_blank
from churnlake.operators.lookup import LookupTable
from churnlake.schemas import GOLD_COLUMNS, SOURCE_COLUMNS
from churnlake.sources.delimited import (
    EXPORT_DIALECT,
    TextFiles,
    split_lines,
    cast_export_columns,
)
from churnlake.sources.formats import LINE_FEED, PIPE_DIALECT
from churnlake.sources.scratch import materialize

LINE_KEY_COLUMNS = ("file_id", "line_no")

_LINES_PER_PART = 100_000


def read_lines(spark: SparkSession, files: TextFiles) -> DataFrame:
    """Read text files into a line archive, using each file's path as its `file_id`.

    Each task assigns row IDs within its own splits, and a per-split offset table converts them to
    line numbers, so a large file is neither shuffled nor read by a single task.
    """
    if files.spans_lines(spark):
        raise LakeError(
            f"values in {files.path} span lines, so its lines are not its records"
        )
    lines_df = materialize(
        spark.read.text(
            files.path, lineSep=files.line_end, recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("number"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = lines_df.groupBy("file_id", "split").agg(
        (cumulative_count - F.max("number")).alias("shift")
    )
    return (
        LookupTable(materialize(offsets_df), ["file_id", "split"])
        .join(lines_df)
        .select(
            "file_id", (F.col("number") + F.col("shift")).alias("line_no"), "line_text"
        )
    )


def is_header() -> Column:
    """Return a predicate matching the header, which is line 1 regardless of its content."""
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return a predicate matching non-header, non-blank lines."""
    return ~is_header() & ~is_blank(F.col("line_text"))


def source_records(lines_df: DataFrame) -> DataFrame:
    """Parse archived customer files into `file_id`, `line_no` and 21 string columns."""
    return split_lines(
        _with_header_flag(lines_df), SOURCE_COLUMNS, PIPE_DIALECT, LINE_KEY_COLUMNS
    )


def export_records(lines_df: DataFrame) -> DataFrame:
    """Parse archived CSV exports into `file_id`, `line_no` and ten typed columns."""
    return cast_export_columns(
        split_lines(
            _with_header_flag(lines_df), GOLD_COLUMNS, EXPORT_DIALECT, LINE_KEY_COLUMNS
        )
    )


def unpack_archive(lines_df: DataFrame, folder: str) -> TextFiles:
    """Write archived lines verbatim to a new folder, with one subfolder per file_id.

    Large files are written in parts so that no single task has to assemble a whole file. Parts
    that do not contain the file's header get an empty header line.
    """
    partition_columns = ["file_id", "part"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(~is_header(), "line_no")
    )
    needs_header = (F.col("place") == 1) & ~is_header()
    output_text = F.when(
        needs_header, F.concat(F.lit(LINE_FEED), "line_text")
    ).otherwise(lines_df.line_text)
    (
        lines_df.withColumn("part", F.floor(F.col("line_no") / _LINES_PER_PART))
        .withColumn("place", row_number)
        .sortWithinPartitions(*partition_columns, "place")
        .select(*partition_columns, output_text)
        .write.partitionBy(*partition_columns)
        .text(folder, lineSep=LINE_FEED)
    )
    return TextFiles(folder, LINE_FEED)


def _with_header_flag(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("is_header", is_header())
