"""Column-level data quality reports. Each scans the data once, regardless of column count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import is_finite, narrowest_type, to_int, total
from churnlake.functions.text import is_blank, normalize_text
from churnlake.operators.curation import (
    BINARY_FLAGS,
    NUMERIC_PARSERS,
    passes_quality_rules,
)
from churnlake.schemas import EXPECTED_VALUES


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and exact distinct counts, max length and mode for each string column."""
    value, count = F.col("value"), F.col("count")
    frequencies_df = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A placeholder row with a null count keeps each column in the profile of an empty table.
    column_names_df = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        frequencies_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(is_blank(value), count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def count_cast_losses(raw_df: DataFrame) -> DataFrame:
    """Count the values per numeric column that casting preserves, truncates, zeroes or nulls."""
    outcomes_df = raw_df.select(
        passes_quality_rules().alias("passes"),
        *(_classify_cast_outcome(name).alias(name) for name in NUMERIC_PARSERS)
    )
    return (
        outcomes_df.unpivot("passes", list(NUMERIC_PARSERS), "column_name", "outcome")
        .groupBy("column_name", "outcome")
        .agg(
            F.count("*").alias("row_count"), F.count_if("passes").alias("curated_rows")
        )
    )


def _classify_cast_outcome(name: str) -> Column:
    text, parser = F.col(name), NUMERIC_PARSERS[name]
    number = parser(text)
    outcome = (
        F.when(text.isNull(), "null")
        .when(
            is_blank(text),
            F.when(number.isNull(), "blank_to_null").otherwise("blank_to_zero"),
        )
        .when(number.isNull(), "unreadable")
    )
    if parser is to_int:
        return outcome.when(text.rlike(r"\.0*+[1-9]"), "truncated").otherwise("ok")
    return outcome.when(~is_finite(number), "not_finite").otherwise("ok")


def find_flag_coercions(curated_df: DataFrame) -> DataFrame:
    """Count the unexpected values that binary flag encoding coerces to 0.

    `near_positive` marks those that match the flag's positive value after normalization.
    """
    positive_values = dict(BINARY_FLAGS.values())
    value = F.col("raw_value")
    name = F.col("column_name")
    is_expected = F.coalesce(
        *(F.when(name == c, value.isin(*EXPECTED_VALUES[c])) for c in positive_values),
        F.lit(False)
    )
    positive_value = F.coalesce(
        *(F.when(name == c, v.lower()) for c, v in positive_values.items())
    )
    return (
        curated_df.unpivot([], list(positive_values), "column_name", "raw_value")
        .filter(~is_expected)
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("near_positive", normalize_text(value).eqNullSafe(positive_value))
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column."""
    summaries = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            narrowest_type(F.col(name)).alias("inferred_type"),
            F.count(name).alias("value_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
