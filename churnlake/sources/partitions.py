"""Partition folder helpers and encoding for string values that are unsafe in folder names.

A value is unsafe if it is too long, contains a NUL, or starts with the null sentinel or the digest
prefix. Its partition is then named by a digest, and the original value goes in a separate column.
"""

import hashlib
import re
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnlake.sources.storage import Location

# Sentinel for a null partition value in folder names and the catalog.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DIGEST_PREFIX = "__SHA256__"

# Escaping can triple a value's length, and most file systems limit names to 255 bytes.
_MAX_VALUE_BYTES = 72
_TRUE_VALUE_COLUMN_PATTERN = re.compile("(.+)__true_value")


def partition_folders(root: Location) -> list[str]:
    return [(root / name).path for name in root.names() if "=" in name]


def parse_partition_value(folder: str) -> str | None:
    """Parse the partition value from a folder path, returning None for the null partition."""
    value = unquote(folder.rpartition("=")[2])
    return None if value == NULL_PARTITION else value


def folder_value(value: str | None) -> str | None:
    """Encode a partition value for use in a folder name, hashing it if it is unsafe."""
    if value and (
        len(value.encode()) > _MAX_VALUE_BYTES
        or value.startswith((NULL_PARTITION, DIGEST_PREFIX))
        or "\0" in value
    ):
        return DIGEST_PREFIX + hashlib.sha256(value.encode()).hexdigest()
    return value


def in_partitions(key: str, values: Collection[str | None]) -> Column:
    """Return a partition pruning predicate that matches encoded rows with any of `values`."""
    is_in_values = F.col(key).isin(
        [folder_value(value) for value in values if value is not None]
    )
    return is_in_values | F.col(key).isNull() if None in values else is_in_values


def is_bookkeeping(column: str) -> bool:
    return _TRUE_VALUE_COLUMN_PATTERN.fullmatch(column) is not None


def encoded_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Return the schema produced by `encode_partition_values`."""
    keys = _get_string_partition_keys(schema, partition_by)
    return StructType(
        [
            *schema,
            *(StructField(_true_value_column_name(key), StringType()) for key in keys),
        ]
    )


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Hash unsafe partition values like `folder_value`, keeping originals in internal columns."""
    columns = {}
    for key in _get_string_partition_keys(df.schema, partition_by):
        value = F.col(key)
        is_unsafe = (
            (F.octet_length(value) > _MAX_VALUE_BYTES)
            | value.startswith(NULL_PARTITION)
            | value.startswith(DIGEST_PREFIX)
            | value.contains("\0")
        )
        digest = F.concat(F.lit(DIGEST_PREFIX), F.sha2(value, 256))
        columns[key] = F.when(is_unsafe, digest).otherwise(value)
        columns[_true_value_column_name(key)] = F.when(is_unsafe, value)
    return df.withColumns(columns)


def decode_partition_values(encoded_df: DataFrame) -> DataFrame:
    """Reverse `encode_partition_values`, restoring the original partition values."""
    decoded_columns = {
        key: F.coalesce(_true_value_column_name(key), key)
        for key in _get_encoded_partition_keys(encoded_df)
    }
    return drop_internal_columns(encoded_df.withColumns(decoded_columns))


def decode_partition_values_for_pruning(encoded_df: DataFrame) -> DataFrame:
    """Decode like `decode_partition_values`, but let later filters prune unhashed partitions."""
    has_digest = reduce(
        or_,
        (
            F.col(key).startswith(DIGEST_PREFIX)
            for key in _get_encoded_partition_keys(encoded_df)
        ),
    )
    unhashed_df = encoded_df.filter(~has_digest.eqNullSafe(True))
    return drop_internal_columns(unhashed_df).unionByName(
        decode_partition_values(encoded_df.filter(has_digest))
    )


def drop_internal_columns(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(
        *(f"`{name}`" for name in encoded_df.columns if not is_bookkeeping(name))
    )


def _true_value_column_name(key: str) -> str:
    return f"{key}__true_value"


def _get_encoded_partition_keys(encoded_df: DataFrame) -> list[str]:
    return [
        match[1]
        for match in map(_TRUE_VALUE_COLUMN_PATTERN.fullmatch, encoded_df.columns)
        if match
    ]


def _get_string_partition_keys(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    keys = {key.lower() for key in partition_by}
    return [
        f.name for f in schema if f.name.lower() in keys and f.dataType == StringType()
    ]
