"""Cosine similarity self-join using the epsilon grid order algorithm (Böhm et al., 2001).

Unit vectors have cosine similarity of at least c if and only if they are within a distance of
epsilon = sqrt(2 - 2c), and projection never increases that distance. Vectors are sorted by their
cell in an epsilon-wide grid over the leading principal axes. Intervals of the sorted sequence are
joined by recursive splitting, pruning pairs whose bounding boxes are more than epsilon apart. Spark
runs the recursion down to block pairs, and each task continues locally. No match is missed.

Pruning effectiveness depends on the data. Vectors spread evenly over many dimensions are within
epsilon along every axis, so nearly all block pairs must be compared. To keep that step cheap,
vectors are shuffled in their original precision, packed one leaf per row, and an upper bound over a
few axes filters out most pairs before the exact cosine similarity is computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numbers import total
from churnlake.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    sum_runs,
    iter_text_chunks,
)
from churnlake.llm.components import merge_roots
from churnlake.operators.ordered import OrderedGroups
from churnlake.session import get_shuffle_partitions
from churnlake.sources.scratch import materialize

# PCA uses at most this many leading dimensions, which caps the covariance matrix at 8 MB.
_MAX_PCA_DIMENSIONS = 1024
# Number of sub-intervals that Spark splits an interval of blocks into at each level.
_FAN_OUT = 16
# Leaves are kept small enough for Spark to handle thousands of rows per batch.
_LEAF_BYTES = 32 << 10
_MIN_BLOCK_BYTES = 1 << 20
_LEAF_SCHEMA = (
    "width int, nodes array<bigint>, weights array<bigint>, vectors binary, "
    "low array<double>, high array<double>"
)


@dataclass(frozen=True)
class GridJoinConfig:
    """Grid join settings. `min_cosine` is the match threshold; the rest only affect performance.

    The grid has `grid_axes` axes, and pairs are prefiltered on `screen_axes` axes. Each block is
    replicated for every block it is compared with, so blocks are as large as possible while still
    giving each task a pair, up to `block_bytes`. Tasks bisect intervals until they hold at most
    `leaf_vectors` vectors.
    """

    min_cosine: float = 0.95
    grid_axes: int = 12
    screen_axes: int = 23
    block_bytes: int = 16 << 20
    leaf_vectors: int = 512

    def __post_init__(self):
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("min_cosine must be between -1 and 1")
        if (
            min(self.grid_axes, self.screen_axes, self.block_bytes, self.leaf_vectors)
            < 1
        ):
            raise ValueError("all sizes must be positive")

    @property
    def epsilon(self) -> float:
        """Maximum distance between matching unit vectors, with a tolerance for rounding error."""
        return math.sqrt(2 - 2 * self.min_cosine) + 1e-6


def grid_join(
    vectors_df: DataFrame, dtype: np.dtype, settings: GridJoinConfig
) -> DataFrame:
    """Self-join a materialized DataFrame of `node`, `rows` (a weight) and `vector` by similarity.

    Each vector must be a serialized array of finite `dtype` values, not all zero. Matches are
    aggregated per block pair rather than listed. Within a block pair, each matched `node` gets the
    total weight of its matches as `partners` and its smallest connected node as `parent`.
    """
    axes = _compute_principal_axes(
        vectors_df, dtype, max(settings.grid_axes, settings.screen_axes)
    )
    grid_basis = axes[:, : settings.grid_axes]
    leaves_df = materialize(
        _build_sorted_leaves(vectors_df, dtype, grid_basis, settings)
    )
    leaf_blocks_df = materialize(_assign_blocks(leaves_df, settings))
    corners_df = leaf_blocks_df.withColumn("point", F.explode(F.array("low", "high")))
    pairs_df = find_candidate_block_pairs(
        corners_df, grid_basis.shape[1], settings.epsilon
    )
    pair_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    assignments_df = leaf_blocks_df.join(pair_blocks_df, ["width", "block"]).select(
        "leaf", "block", "left", "right"
    )

    def join_blocks(block_pair: pa.Table) -> pa.Table:
        return _join_blocks(block_pair.sort_by("leaf"), dtype, axes, settings)

    return (
        leaves_df.select("leaf", "width", "nodes", "weights", "vectors")
        .join(assignments_df, "leaf")
        .groupBy("width", "left", "right")
        .applyInArrow(join_blocks, "node bigint, partners bigint, parent bigint")
    )


def find_candidate_block_pairs(
    points_df: DataFrame, num_axes: int, epsilon: float
) -> DataFrame:
    """Find block pairs (`left` <= `right`) per `width` whose bounding boxes are within epsilon."""
    corners = (
        F.array(*(agg_fn(F.col("point")[axis]) for axis in range(num_axes))).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    )
    bounding_box = F.struct(*corners).alias("box")
    blocks_df = materialize(points_df.groupBy("width", "block").agg(bounding_box))
    block_corners_df = blocks_df.withColumn(
        "point", F.explode(F.array("box.low", "box.high"))
    )
    max_block = blocks_df.agg(F.max("block")).first()[0] or 0
    span = 1
    while span <= max_block:
        span *= _FAN_OUT

    left = F.col("left_box")
    right = F.col("right_box")
    gaps = (
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0.0),
        )
        for axis in range(num_axes)
    )
    within_epsilon = sum(gap**2 for gap in gaps) <= epsilon**2
    pairs_df = blocks_df.filter("block = 0").selectExpr(
        "width", "block AS left", "block AS right"
    )
    while span := span // _FAN_OUT:
        interval = F.floor(F.col("block") / span).alias("interval")
        boxes_df = block_corners_df.groupBy("width", interval).agg(bounding_box)
        for side in ("left", "right"):
            first_child = F.col(side) * _FAN_OUT
            expanded_df = pairs_df.withColumn(
                side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs_df = expanded_df.join(
                boxes_df.toDF("width", side, f"{side}_box"), ["width", side]
            )
        pairs_df = (
            pairs_df.filter("left <= right")
            .filter(within_epsilon)
            .select("width", "left", "right")
        )
    return pairs_df


@dataclass(frozen=True)
class Interval:
    """A contiguous range [start, stop) of points in grid order."""

    points: np.ndarray
    start: int
    stop: int

    def __len__(self) -> int:
        return self.stop - self.start

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        points = self.points[self.start : self.stop]
        return points.min(axis=0), points.max(axis=0)

    @cached_property
    def halves(self) -> tuple[Interval, Interval]:
        middle = (self.start + self.stop) // 2
        return Interval(self.points, self.start, middle), Interval(
            self.points, middle, self.stop
        )

    def distance(self, other: Interval) -> float:
        gaps = np.maximum(self.box[0] - other.box[1], other.box[0] - self.box[1])
        return float(np.linalg.norm(np.maximum(gaps, 0)))


def find_candidate_leaf_pairs(
    left: Interval, right: Interval, settings: GridJoinConfig
) -> Iterator[tuple[Interval, Interval]]:
    """Yield the pairs of leaf-sized sub-intervals whose bounding boxes are within epsilon."""
    if left.distance(right) > settings.epsilon:
        return
    if max(len(left), len(right)) <= settings.leaf_vectors:
        yield left, right
        return
    if left is right:
        first, second = left.halves
        child_pairs = [(first, first), (first, second), (second, second)]
    elif len(left) >= len(right):
        child_pairs = [(half, right) for half in left.halves]
    else:
        child_pairs = [(left, half) for half in right.halves]
    for pair in child_pairs:
        yield from find_candidate_leaf_pairs(*pair, settings)


def build_screening_vectors(points: np.ndarray) -> np.ndarray:
    """Append the residual norm to each projected unit vector.

    By the Cauchy-Schwarz inequality, the dot product of two screening vectors is an upper bound on
    the cosine similarity of the original vectors.
    """
    residual_norms = np.sqrt(np.maximum(1 - np.sum(points**2, axis=1), 0))
    return np.column_stack([points, residual_norms]).astype(np.float32)


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    screening_vectors: np.ndarray,
    left: Interval,
    right: Interval,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching vectors across two intervals, listing each pair once."""
    upper_bounds = (
        screening_vectors[left.start : left.stop]
        @ screening_vectors[right.start : right.stop].T
    )
    tolerance = 2 * (screening_vectors.shape[1] + 1) * float(np.finfo(np.float32).eps)
    candidates = right.start + np.flatnonzero(
        upper_bounds.max(axis=0) >= min_cosine - tolerance
    )
    left_idx, right_idx = np.nonzero(
        unit_vectors[left.start : left.stop] @ unit_vectors[candidates].T >= min_cosine
    )
    left_idx = left_idx + left.start
    right_idx = candidates[right_idx]
    return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _join_blocks(
    leaves: pa.Table, dtype: np.dtype, axes: np.ndarray, settings: GridJoinConfig
) -> pa.Table:
    nodes, weights, vectors = (
        leaves[c].combine_chunks() for c in ("nodes", "weights", "vectors")
    )
    block_ids = np.repeat(leaves["block"].to_numpy(), nodes.value_lengths().to_numpy())
    nodes = nodes.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    width = leaves["width"][0].as_py()
    vectors = build_binary_array(
        width * np.arange(len(nodes) + 1), unpack_binary_array(vectors)[1]
    )
    unit_vectors = _normalize_vectors(vectors, dtype, width // dtype.itemsize)
    points = unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
    screening_vectors = build_screening_vectors(points[:, : settings.screen_axes])
    left_block = Interval(points, 0, int(np.sum(block_ids == block_ids[0])))
    right_block = (
        Interval(points, left_block.stop, len(nodes))
        if left_block.stop < len(nodes)
        else left_block
    )

    sorted_nodes, node_ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for left, right in find_candidate_leaf_pairs(left_block, right_block, settings):
        left_idx, right_idx = _find_similar_pairs(
            unit_vectors, screening_vectors, left, right, settings.min_cosine
        )
        np.add.at(match_counts, left_idx, weights[right_idx])
        np.add.at(match_counts, right_idx, weights[left_idx])
        roots = merge_roots(roots, node_ranks[left_idx], node_ranks[right_idx])
    summary = pa.table(
        {
            "node": nodes,
            "partners": match_counts,
            "parent": sorted_nodes[roots[node_ranks]],
        }
    )
    return summary.filter(match_counts > 0)


def _build_sorted_leaves(
    vectors_df: DataFrame, dtype: np.dtype, axes: np.ndarray, settings: GridJoinConfig
) -> DataFrame:
    """Pack grid-sorted vectors into `_LEAF_SCHEMA` rows, with ascending `leaf` ids and `bytes`."""

    def project_vectors(batch: pa.Array) -> np.ndarray:
        return _normalize_vectors(batch, dtype, len(axes)) @ axes

    @F.arrow_udf("array<int>")
    def compute_grid_cells(batch: pa.Array) -> pa.Array:
        cells = np.floor(project_vectors(batch) / settings.epsilon).astype(np.int32)
        return build_list_array(
            np.arange(len(batch) + 1) * axes.shape[1], cells.ravel()
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_leaves(
                batch,
                project_vectors(batch["vector"]),
                min(_LEAF_BYTES, settings.block_bytes),
            )

    sort_columns = ["width", "cell", "node"]
    cells_df = vectors_df.select(
        "node",
        "rows",
        "vector",
        F.length("vector").alias("width"),
        compute_grid_cells("vector").alias("cell"),
    )
    sorted_df = (
        cells_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("cell")
    )
    return sorted_df.mapInArrow(pack_batches, _LEAF_SCHEMA).withColumns(
        {"leaf": F.monotonically_increasing_id(), "bytes": F.length("vectors")}
    )


def _pack_leaves(
    batch: pa.RecordBatch, points: np.ndarray, leaf_bytes: int
) -> pa.RecordBatch:
    """Pack consecutive equal-width vectors into leaves, each with its projected bounding box."""
    offsets, data = unpack_binary_array(batch["vector"])
    leaf_starts = np.flatnonzero(
        run_start_mask(np.diff(offsets), offsets[:-1] // leaf_bytes)
    )
    leaf_offsets = np.append(leaf_starts, len(batch))
    corner_offsets = np.arange(len(leaf_offsets)) * points.shape[1]
    return pa.record_batch(
        {
            "width": batch["width"].take(leaf_starts),
            "nodes": build_list_array(leaf_offsets, batch["node"]),
            "weights": build_list_array(leaf_offsets, batch["rows"]),
            "vectors": build_binary_array(offsets[leaf_offsets], data).cast(
                pa.binary()
            ),
            "low": build_list_array(
                corner_offsets, np.minimum.reduceat(points, leaf_starts).ravel()
            ),
            "high": build_list_array(
                corner_offsets, np.maximum.reduceat(points, leaf_starts).ravel()
            ),
        }
    )


def _assign_blocks(leaves_df: DataFrame, settings: GridJoinConfig) -> DataFrame:
    """Return each leaf's bounding box and `block` within its `width`, without reading vectors."""
    num_partitions = get_shuffle_partitions(leaves_df.sparkSession)
    target_bytes = (
        leaves_df.agg(total(F.col("bytes"))).first()[0]
        // math.isqrt(2 * num_partitions)
        + 1
    )
    block_bytes = min(max(target_bytes, _MIN_BLOCK_BYTES), settings.block_bytes)
    metadata_df = leaves_df.select("width", "leaf", "bytes", "low", "high")
    running_totals = OrderedGroups.of(metadata_df, ["width"], ["leaf"])
    running_totals = running_totals.with_total_before("before", F.col("bytes")).rows
    return running_totals.withColumn("block", F.floor(F.col("before") / block_bytes))


def _compute_principal_axes(
    vectors_df: DataFrame, dtype: np.dtype, num_axes: int
) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as orthonormal columns."""
    most_common_width = vectors_df.agg(F.mode(F.length("vector"), True)).first()[0]
    if most_common_width is None:
        return np.ones((1, 1))
    size = min(most_common_width // dtype.itemsize, _MAX_PCA_DIMENSIONS)
    moments_df = (
        vectors_df.select("vector")
        .mapInArrow(
            partial(_compute_moments, dtype=dtype, size=size),
            "place bigint, value double",
        )
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    moments = (
        moments_df.toArrow()
        .sort_by("place")["value"]
        .to_numpy()
        .reshape(size + 1, size + 1)
    )
    scatter_matrix = (
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    )
    return np.linalg.eigh(scatter_matrix)[1][:, ::-1][:, :num_axes].copy()


def _compute_moments(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, size: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((size + 1, size + 1))
    for batch in batches:
        augmented = np.insert(
            _normalize_vectors(batch["vector"], dtype, size), 0, 1, axis=1
        )
        moments += augmented.T @ augmented
    yield pa.record_batch({"place": np.arange(moments.size), "value": moments.ravel()})


def _normalize_vectors(vectors: pa.Array, dtype: np.dtype, size: int) -> np.ndarray:
    """L2-normalize vectors into float64 rows, then truncate or zero-pad them to `size` columns."""
    matrix = np.zeros((len(vectors), size))
    for row_slice in iter_text_chunks(vectors):
        offsets, data = unpack_binary_array(vectors[row_slice])
        offsets = offsets // dtype.itemsize
        values = data.view(dtype).astype(float)
        row_idx = lengths_to_run_ids(np.diff(offsets))
        max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        values = np.ldexp(values, -np.frexp(max_abs)[1][row_idx])
        values /= np.sqrt(sum_runs(values**2, offsets, float))[row_idx]
        lengths = np.minimum(np.diff(offsets), size)
        matrix[row_slice][lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = (
            values[concat_ranges(offsets[:-1], lengths)]
        )
    return matrix
