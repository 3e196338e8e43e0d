"""Readers and writers for customer data as pipe-delimited source files and CSV exports."""

import csv
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from churnlake.errors import LakeError
from churnlake.functions.delimited import parse_field_values
from churnlake.functions.evaluation import evaluate_once
from churnlake.functions.numbers import narrowest_type, read_as
from churnlake.functions.text import empty_to_null, is_blank, replace_line_breaks, strip
from churnlake.schemas import (
    GOLD_COLUMNS,
    GOLD_TYPES,
    SOURCE_HEADER,
    SOURCE_SCHEMA,
    text_schema,
)
from churnlake.sources.formats import (
    PRESERVE_WHITESPACE_OPTIONS,
    LINE_FEED,
    PIPE_DIALECT,
)
from churnlake.sources.storage import Location

EXPORT_DIALECT = {"sep": ",", "nullValue": "", **PRESERVE_WHITESPACE_OPTIONS}
# Marker file written alongside an export's data files when any value contains a line break.
_MULTI_LINE_MARKER = "_MULTI_LINE"


@dataclass(frozen=True)
class TextFiles:
    """A file, a glob, or a folder to read recursively. Line 1 of each file is its header.

    Unless `line_end` is set, lines may end in LF, CRLF or CR. With `multi_line`, quoted values in
    an export may span lines, but the files are no longer splittable across tasks.
    """

    path: str
    line_end: str | None = None
    multi_line: bool = False

    def spans_lines(self, spark: SparkSession) -> bool:
        """Return whether `multi_line` is set or the export has a multi-line marker file."""
        return self.multi_line or _is_marked_multi_line(Location(spark, self.path))


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, files: TextFiles
) -> DataFrame:
    """Read lines as `source_file`, `line_text` and `is_header`, in batch or streaming mode.

    Spark's CSV reader treats the first non-blank line as the header. Here the header is always
    line 1, detected as the first row of a file's first split. Only one integer per line is sent to
    the Python UDF, and files are split across tasks as usual.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        values = np.zeros(1, np.int64)
        for batch in batches:
            values = np.concatenate([values[-1:], batch.to_numpy()])
            yield pa.array(values[1:] != values[:-1])

    path = F.col("_metadata.file_path")
    is_first_split = F.col("_metadata.file_block_start") == 0
    split_marker = F.when(is_first_split, F.xxhash64(path).bitwiseOR(1)).otherwise(0)
    return reader.text(
        files.path, lineSep=files.line_end, recursiveFileLookup=True
    ).select(
        path.alias("source_file"),
        F.col("value").alias("line_text"),
        (
            differs_from_previous.asNondeterministic()(split_marker) & is_first_split
        ).alias("is_header"),
    )


def split_lines(
    lines_df: DataFrame,
    column_names: Sequence[str],
    dialect: dict[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse non-header, non-blank lines into string columns, passing through the `keep` columns.

    Fields map to `column_names` by position. Missing fields are null and extra fields are dropped.
    """
    line_text = F.col("line_text")
    values = parse_field_values(
        line_text, dialect["sep"], len(column_names), dialect["nullValue"]
    )
    return (
        lines_df.filter(~F.col("is_header") & ~is_blank(line_text))
        .select(*keep, evaluate_once(values).alias("fields"))
        .selectExpr(
            *keep, *(f"get(fields, {index})" for index in range(len(column_names)))
        )
        .toDF(*keep, *column_names)
    )


def read_source(spark: SparkSession, files: TextFiles) -> DataFrame:
    """Read customer files as 21 string columns, skipping headers and blank lines."""
    return split_lines(
        read_file_lines(spark.read, files), SOURCE_SCHEMA.names, PIPE_DIALECT
    )


def write_source(rows: DataFrame, folder: str) -> TextFiles:
    """Write all-string customer rows as files that round-trip through `read_source`.

    The format has one record per line, so line breaks inside values are replaced with spaces. It
    also cannot distinguish the literal string \\N from null.
    """
    records_df = rows.select(
        *(replace_line_breaks(F.col(name)).alias(name) for name in SOURCE_HEADER)
    )
    return _replace_files(records_df, folder, PIPE_DIALECT)


def read_export_text(
    spark: SparkSession, files: TextFiles, column_names: Sequence[str] = GOLD_COLUMNS
) -> DataFrame:
    """Read exported files as string columns. Empty fields, quoted or not, become null."""
    if not files.spans_lines(spark):
        return split_lines(
            read_file_lines(spark.read, files), column_names, EXPORT_DIALECT
        )
    line_sep = files.line_end if files.multi_line else LINE_FEED
    reader = spark.read.options(**EXPORT_DIALECT, header=True, multiLine=True)
    return reader.csv(files.path, text_schema(column_names), lineSep=line_sep)


def read_export(spark: SparkSession, files: TextFiles) -> DataFrame:
    """Read exported feature files using the feature table's types, without schema inference."""
    return cast_export_columns(read_export_text(spark, files))


def read_inferred(
    spark: SparkSession, files: TextFiles, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Read any table's export, inferring the narrowest type for each column in an extra pass.

    Column names default to those in the most common header.
    """
    column_names = column_names or _read_header_names(spark, files)
    raw_df = read_export_text(
        spark, files, [f"_{index}" for index in range(len(column_names))]
    )
    columns = [F.col(name) for name in raw_df.columns]
    data_types = map(
        DataType.fromDDL, raw_df.agg(*map(narrowest_type, columns)).first()
    )
    return raw_df.select(*map(read_as, columns, data_types)).toDF(*column_names)


def cast_export_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the ten string columns to their gold types. IDs stay strings to keep leading zeros."""
    return raw_df.withColumns(
        {
            name: read_as(F.col(name), data_type)
            for name, data_type in GOLD_TYPES.items()
        }
    )


def normalize_for_export(rows: DataFrame) -> DataFrame:
    """Trim string columns and convert empty strings to null, matching what a CSV export stores."""
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns(
        {name: empty_to_null(strip(F.col(name))) for name in string_columns}
    )


def write_export(rows: DataFrame, folder: str, file_count: int | None = 1) -> TextFiles:
    """Write rows as comma-separated files with a header.

    Each file is written by a single task. For large tables, pass `file_count=None` to write one
    file per input split without a shuffle. If any value contains a line break, a marker file is
    added so that readers enable multi-line parsing.
    """
    rows = normalize_for_export(rows)
    if file_count is not None:
        rows = (
            rows.coalesce(file_count)
            if file_count == 1
            else rows.repartition(file_count)
        )
    return write_export_unchanged(rows, folder)


def write_export_unchanged(rows: DataFrame, folder: str) -> TextFiles:
    """Write one file per input split like `write_export`, but without trimming strings."""
    combined_text = F.concat_ws(
        "", *(name for name, data_type in rows.dtypes if data_type == "string")
    )
    has_line_break = combined_text.contains("\n") | combined_text.contains("\r")
    observation = Observation()
    files = _replace_files(
        rows.observe(observation, F.count_if(has_line_break)),
        folder,
        PRESERVE_WHITESPACE_OPTIONS,
    )
    if any(observation.get.values()):
        (Location(rows.sparkSession, folder) / _MULTI_LINE_MARKER).create()
    return files


def _replace_files(rows: DataFrame, folder: str, dialect: dict[str, str]) -> TextFiles:
    """Overwrite a previous export, raising `LakeError` if the folder contains unrelated files."""
    target = Location(rows.sparkSession, folder)
    export_glob = f"{{part-*.csv,_SUCCESS,_temporary,.*.crc,{_MULTI_LINE_MARKER}}}"
    if target.count() != target.count(export_glob):
        raise LakeError(f"{folder} holds files that are not from an earlier export")
    rows.write.options(**dialect, header=True, lineSep=LINE_FEED).csv(
        folder, mode="overwrite"
    )
    return TextFiles(folder, LINE_FEED)


def _is_marked_multi_line(location: Location) -> bool:
    return any(
        (folder / _MULTI_LINE_MARKER).exists() for folder in (location, location.parent)
    )


def _read_header_names(spark: SparkSession, files: TextFiles) -> list[str]:
    line_text = F.col("line_text")
    headers_df = read_file_lines(spark.read, files).filter(
        F.col("is_header") & ~is_blank(line_text)
    )
    header = headers_df.agg(F.mode(line_text, True)).first()[0]
    if header is None:
        raise LakeError(f"no file in {files.path} has a header")
    return next(csv.reader([header], escapechar="\\"))
