"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.lookup import LookupTable
from churnlake.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
# Number of edges a task buffers before contracting them.
_MAX_EDGES_IN_MEMORY = 1 << 21


def build_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges so that each non-root node points to the smallest node in its component.

    The result preserves connectivity and has fewer edges than nodes.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = merge_roots(
        np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
    )
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return every node's root (smallest connected node)."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    The input has `EDGE_SCHEMA` and comes from per-task `build_spanning_stars` calls, so a node has
    at most one parent per call. Each iteration partitions edges by node, contracts them within each
    task, and replaces every parent with the grandparent (pointer jumping), halving path lengths.
    High-degree nodes only appear as parents, and the join on `parent` handles skewed keys.
    """
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        edges_df = materialize(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if _has_converged(edges_df):
            return edges_df.withColumnRenamed("parent", "root")
        min_parents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        grandparents_df = LookupTable(min_parents_df, ["parent"]).join_by_shuffle(
            edges_df, "left"
        )
        edges_df = grandparents_df.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def get_component_representatives(
    nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return each `node` in a multi-row component with that component's minimum `first`.

    `nodes_df` must be materialized, with one record per `node` giving the number of source `rows`
    it represents and the `first` of those rows.
    """
    components_df = materialize(
        nodes_df.join(connected_components(edges_df), "node", "left").select(
            "node", "first", "rows", F.coalesce("root", "node").alias("root")
        )
    )
    representatives_df = materialize(
        components_df.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    members_df = LookupTable(representatives_df, ["root"]).join_by_shuffle(
        components_df.select("node", "root")
    )
    return materialize(members_df.drop("root"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = F.explode(F.create_map("node", F.lit(True), "parent", F.lit(False)))
    endpoints_df = edges_df.select(roles.alias("node", "is_child"))
    role_count = F.count_if("is_child") + F.bool_or(~endpoints_df.is_child).cast("int")
    return (
        endpoints_df.groupBy("node")
        .agg(role_count.alias("ties"))
        .filter(F.col("ties") > 1)
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_batch(buffer)
            buffer = []
    if buffer:
        yield _build_star_batch(buffer)


def _build_star_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    star_edges = build_spanning_stars(
        edges["node"].to_numpy(), edges["parent"].to_numpy()
    )
    return pa.record_batch(list(star_edges), names=["node", "parent"])
