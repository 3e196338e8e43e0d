"""Join a large, possibly skewed table to a lookup table with one row per key."""

import math
import re
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import total
from churnlake.session import get_shuffle_partitions

# Maximum estimated size of a lookup table for a broadcast join.
BROADCAST_BYTES = 32 * 1024 * 1024
# Maximum number of salt buckets per hot key.
MAX_SALTS = 1024
# Minimum target row count per salt bucket, to avoid over-splitting a key.
_LEAST_SHARE_ROWS = 32

_SALT = "_salt"


class LookupTable:
    """A lookup table with one row per key, joined with null-safe equality.

    Its estimated size determines the join strategy. A small table is broadcast to avoid shuffling
    the large side. A larger one uses a shuffle join, salting the other side's hot keys. The lookup
    is scanned more than once, so it should be stored or materialized. When joining it to several
    subsets of one table, pass that table as `skewed` to detect its hot keys only once.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], skewed: DataFrame | None = None
    ):
        self._rows = rows
        self._keys = list(keys)
        self._skewed = skewed

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows`, as the left side, to the lookup: inner, left, left_semi or left_anti."""
        if self._size <= BROADCAST_BYTES:
            return null_safe_join(rows, F.broadcast(self._rows), self._keys, how)
        if rows.isStreaming:
            # Hot keys cannot be detected in advance on a stream.
            return null_safe_join(rows, self._rows, self._keys, how)
        return self.join_by_shuffle(rows, how)

    def join_by_shuffle(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Use a shuffle join without estimating size, for a lookup that grows with `rows`."""
        salts_by_hash = (
            hot_keys(rows, self._keys) if self._skewed is None else self._hot_in_skewed
        )
        if not salts_by_hash:
            return null_safe_join(rows, self._rows.hint("merge"), self._keys, how)
        num_salts = salt_count(salts_by_hash, self._keys)
        salted_df = rows.withColumn(_SALT, compute_salt(rows, num_salts))
        salt_values = F.sequence(F.lit(0), num_salts - 1)
        replicated_df = self._rows.withColumn(_SALT, F.explode(salt_values)).hint(
            "merge"
        )
        return null_safe_join(salted_df, replicated_df, [*self._keys, _SALT], how).drop(
            _SALT
        )

    @cached_property
    def _size(self) -> int:
        """Estimated in-memory size: 8 bytes per value and per row, plus variable-length data."""
        row_bytes = F.lit(8 * (len(self._rows.columns) + 1)).cast("bigint")
        for name, dtype in self._rows.dtypes:
            if dtype.startswith(("string", "binary", "array", "map", "struct")):
                row_bytes += F.coalesce(
                    F.octet_length(F.col(name).cast("string")), F.lit(0)
                )
        return self._rows.agg(total(row_bytes)).first()[0]

    @cached_property
    def _hot_in_skewed(self) -> dict[int, int]:
        return hot_keys(self._skewed, self._keys)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that exceeds the target bucket size to its number of salt buckets.

    There are at most `MAX_SALTS` buckets. A bounded-size sketch finds the keys in one pass, with a
    count error of less than half a bucket.
    """
    num_buckets = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    top_keys = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(num_buckets), F.lit(8 * num_buckets)
    )
    row_count, counts = rows.agg(F.count("*"), top_keys).first()
    bucket_size = max(row_count / num_buckets, _LEAST_SHARE_ROWS)
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in counts or ()
        if count > bucket_size
    }


def salt_count(salts_by_hash: Mapping[int, int], keys: Sequence[str]) -> Column:
    """Look up the salt count for a row's key in the result of `hot_keys`, defaulting to 1."""
    hashes, counts = (
        F.lit(list(items)).cast("array<bigint>")
        for items in (salts_by_hash, salts_by_hash.values())
    )
    num_salts = F.try_element_at(F.map_from_arrays(hashes, counts), F.xxhash64(*keys))
    return F.coalesce(num_salts, F.lit(1)).cast("int")


def compute_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Compute a per-row salt in [0, `num_salts`) that is stable across task retries.

    Hashing the row's values distributes the rows of one partition. Including the partition ID
    distributes identical rows from different partitions.
    """
    hash_columns = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    return F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *hash_columns), num_salts)
    ).otherwise(0)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
