"""Column expressions shared by the corpus operators.

Operators that add columns pack each input row into a struct, so their intermediate columns cannot
collide with the caller's. A new column overwrites an existing column of the same name.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Identifies a document even if ids are null or non-unique. Rows with the same key are duplicates.
DOCUMENT_KEY_COLUMNS = ("id", "text_hash")


def text_or_empty(text_column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit(""))


def text_as_binary(text_column: str) -> Column:
    return text_or_empty(text_column).cast("binary")


def split_words(text: Column) -> Column:
    """Split text into `WORD_PATTERN` words. A one-character split is much faster than matching."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("bigint")


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Build the column expressions for `DOCUMENT_KEY_COLUMNS`."""
    text_hash = F.xxhash64(text_column, F.col(text_column).isNull())
    return [F.col(id_column).alias("id"), text_hash.alias("text_hash")]


def id_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Build a struct that sorts by id (nulls last), then by the tie-breaker columns."""
    return F.struct(
        F.col(id_column).isNull().alias("lacks_id"), id_column, *tie_breakers
    )


def hash_to_uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def pack_rows(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and select `extra_columns` alongside it."""
    return df.select(F.struct("*").alias("row"), *extra_columns)


def unpacked(
    packed_df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct from `pack_rows` into its original columns and add `new_columns`."""
    row = F.col("row")
    for name, column in (new_columns or {}).items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")
