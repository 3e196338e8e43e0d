"""Quality checks for source text files, represented as rows of file_id, line_no and line_text."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.delimited import (
    field_count,
    has_malformed_quotes,
    split_fields,
)
from churnlake.functions.evaluation import evaluate_once
from churnlake.functions.numbers import total
from churnlake.functions.text import is_blank, normalize_text
from churnlake.operators.curation import passes_quality_rules, to_landing
from churnlake.operators.lookup import LookupTable
from churnlake.schemas import HEADER_ALIASES, SOURCE_COLUMNS, EXPECTED_VALUES
from churnlake.sources.line_archive import (
    LINE_KEY_COLUMNS,
    is_header,
    is_record,
    source_records,
)
from churnlake.sources.scratch import materialize

_EXPECTED_FIELD_COUNT = len(SOURCE_COLUMNS)


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Find lines the load would pad, truncate or misread as data, each with its first problem."""
    text = F.col("line_text")
    headers_df = materialize(
        lines_df.filter(is_header()).select("file_id", "line_text")
    )
    record_lines_df = lines_df.filter(is_record()).withColumn(
        "field_count", F.when(~has_malformed_quotes(text), field_count(text))
    )

    # There may be millions of files but few distinct headers. Prefilter on the distinct headers
    # so that only candidate lines are joined to their own file's header.
    distinct_headers_df = headers_df.select(
        "line_text", F.lit(True).alias("like_a_header")
    ).distinct()
    candidates_df = (
        LookupTable(distinct_headers_df, ["line_text"])
        .join(record_lines_df, "left")
        .filter(
            F.col("like_a_header")
            | ~F.col("field_count").eqNullSafe(_EXPECTED_FIELD_COUNT)
        )
    )
    file_header_lookup = LookupTable(
        headers_df.withColumn("is_own_header", F.lit(True)), ["file_id", "line_text"]
    )
    problem = (
        F.when(F.col("field_count").isNull(), "bad_quotes")
        .when(F.col("is_own_header"), "repeated_header")
        .when(F.col("field_count") < _EXPECTED_FIELD_COUNT, "too_few_fields")
        .when(F.col("field_count") > _EXPECTED_FIELD_COUNT, "too_many_fields")
    )
    return (
        file_header_lookup.join(candidates_df, "left")
        .select(*LINE_KEY_COLUMNS, problem.alias("problem"), "field_count", "line_text")
        .filter(F.col("problem").isNotNull())
    )


def quarantine_lines(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Write malformed lines to a new folder as Parquet and read them back."""
    malformed_df = find_malformed_lines(lines_df)
    malformed_df.hint("rebalance").write.parquet(output_path)
    return lines_df.sparkSession.read.schema(malformed_df.schema).parquet(output_path)


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns and count the file's records.

    The load maps columns by position, so a renamed column is harmless and a swapped one is not;
    both are reported. The comparison ignores quotes, case and surrounding whitespace.
    """
    record_counts_df = lines_df.groupBy("file_id").agg(
        F.count_if(is_record()).alias("record_count")
    )
    mismatch_flags = F.zip_with(
        F.coalesce("names", F.array()),
        F.lit(list(SOURCE_COLUMNS)),
        lambda actual, expected: ~actual.eqNullSafe(expected),
    )
    return (
        record_counts_df.join(_parse_header_names(lines_df), "file_id", "left")
        .withColumn("wrong", mismatch_flags)
        .select(
            "file_id",
            F.zeroifnull(F.array_size("names")).alias("header_fields"),
            F.size(F.array_remove("wrong", False)).alias("wrong_positions"),
            F.nullifzero(F.array_position("wrong", True))
            .cast("int")
            .alias("first_wrong_position"),
            "record_count",
        )
    )


def summarise_file_faults(lines_df: DataFrame) -> DataFrame:
    """Count rejected rows and rows with unexpected values for each file that has records.

    A file `is_suspect` if its fault count is over three standard deviations above twice the count
    expected at the other files' rate. This catches shifted or re-encoded files with a valid header.
    """
    unexpected_flags = [
        ~F.col(name).isin(*expected_values)
        for name, expected_values in EXPECTED_VALUES.items()
    ]
    records_df = to_landing(source_records(lines_df)).select(
        "file_id",
        passes_quality_rules().alias("passes"),
        reduce(or_, unexpected_flags).alias("is_unusual"),
    )
    file_stats_df = materialize(
        records_df.groupBy("file_id").agg(
            F.count("*").alias("record_count"),
            F.count_if(~records_df.passes).alias("rejected_rows"),
            F.count_if(records_df.passes & records_df.is_unusual).alias("unusual_rows"),
        )
    )
    record_count = F.col("record_count")
    fault_count = F.col("rejected_rows") + F.col("unusual_rows")
    total_records, total_faults = file_stats_df.agg(
        total(record_count), total(fault_count)
    ).first()
    baseline_rate = F.try_divide(
        total_faults - fault_count, total_records - record_count
    )
    tolerated_faults = 2 * baseline_rate * record_count
    return file_stats_df.withColumns(
        {
            "fault_rate": fault_count / record_count,
            "others_fault_rate": baseline_rate,
            "is_suspect": (
                fault_count > tolerated_faults + 3 * F.sqrt(tolerated_faults + 1)
            ).eqNullSafe(True),
        }
    )


def parse_records_by_header(
    lines_df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES
) -> DataFrame:
    """Parse source records, mapping fields to columns by each file's header.

    Handles swapped, extra and missing columns. `aliases` maps alternative names to canonical ones.
    If several fields match a column, the first with the canonical name takes precedence. Columns
    missing from the header are null. Only files without a header fall back to positional mapping.
    """

    def find_column_index(column: str) -> Column:
        candidate_names = [
            column,
            *(name.lower() for name in aliases if aliases[name] == column),
        ]
        positions = (
            F.nullifzero(F.array_position("names", name)) for name in candidate_names
        )
        return F.coalesce(*positions) - 1

    column_indices = F.array(*map(find_column_index, SOURCE_COLUMNS)).cast("array<int>")
    layouts_df = _parse_header_names(lines_df).select(
        "file_id", column_indices.alias("at")
    )
    nonstandard_layouts_df = materialize(
        layouts_df.filter(F.col("at") != F.lit(list(range(_EXPECTED_FIELD_COUNT))))
    )

    text = F.col("line_text")
    reordered_fields = F.transform("at", lambda index: F.get("fields", index))
    reordered_line = F.array_join(reordered_fields, "|", null_replacement="")
    return source_records(
        LookupTable(nonstandard_layouts_df, ["file_id"])
        .join(lines_df.filter(is_record()), "left")
        .withColumn(
            "fields", evaluate_once(F.when(F.isnotnull("at"), split_fields(text)))
        )
        .withColumn("line_text", evaluate_once(F.coalesce(reordered_line, text)))
    )


def _parse_header_names(lines_df: DataFrame) -> DataFrame:
    """Return the unquoted, trimmed, lowercase column `names` for each file that has a header."""
    text = F.col("line_text")
    names = F.transform(
        split_fields(text), lambda name: normalize_text(F.replace(name, F.lit('"')))
    )
    return lines_df.filter(is_header() & ~is_blank(text)).select(
        "file_id", names.alias("names")
    )
