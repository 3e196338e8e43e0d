"""Hash fingerprints for comparing wide rows without shuffling the full rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that match for equal rows (null equals null, NaN equals NaN).

    Across a trillion distinct rows, the probability of any collision on both is about 1e-15.
    """
    # xxhash64 skips nulls, so include null flags to capture their positions.
    hash_inputs = [*map(F.col, columns), *map(F.isnull, columns)]
    return [
        F.xxhash64(*hash_inputs).alias("_forward"),
        F.xxhash64(*hash_inputs[::-1]).alias("_backward"),
    ]
