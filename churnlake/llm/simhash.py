"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Documents with identical fingerprints share one graph node. Distinct fingerprints are sharded by
bit blocks so that any pair within the Hamming radius shares at least one shard. Each shard is
indexed as one BK-tree (several if it is oversized) and queried with its own fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.arrays import (
    WordSpans,
    apply_in_chunks,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    sum_runs,
)
from churnlake.llm.bk_tree import BKTree
from churnlake.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    text_as_binary,
    document_key,
    id_sort_key,
    pack_rows,
    unpacked,
)
from churnlake.llm.components import (
    EDGE_SCHEMA,
    get_component_representatives,
    merge_roots,
    build_spanning_stars,
)
from churnlake.operators.lookup import LookupTable
from churnlake.sources.scratch import materialize

_SEED = 42
_MAX_BLOCKS = 3
_SHINGLE_BATCH_SIZE = 1 << 14
# Batch queries to limit the number of tree nodes visited at once.
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and sharding settings for near-duplicate detection.

    `matching_blocks` and `tree_nodes` only affect performance. Two fingerprints are a candidate
    pair if they match on `matching_blocks` of `max_distance + matching_blocks` bit blocks. More
    matching blocks increase replication but reduce false-positive candidates. The default is the
    smallest number that gives about one tree per shard: at distance 3, one block for up to
    7 * 10^7 fingerprints and two for up to 5 * 10^10. `tree_nodes` is the approximate maximum
    number of fingerprints per tree.
    """

    shingle_words: int = 3
    max_distance: int = 3
    matching_blocks: int | None = None
    tree_nodes: int = 1024

    def __post_init__(self):
        if min(self.shingle_words, self.matching_blocks or 1, self.tree_nodes) < 1:
            raise ValueError(
                "shingle_words, matching_blocks and tree_nodes must be positive"
            )
        if not 0 <= self.max_distance <= 64 - (self.matching_blocks or _MAX_BLOCKS):
            raise ValueError("max_distance must leave a bit for each matching block")

    def masks(self, num_fingerprints: int) -> list[int]:
        """Return signed bit masks; any pair within `max_distance` matches under at least one."""

        def has_capacity(num_matching: int) -> bool:
            mask_bits = 64 * num_matching / (self.max_distance + num_matching)
            return num_fingerprints <= self.tree_nodes * 2**mask_bits

        min_matching = next(filter(has_capacity, range(1, _MAX_BLOCKS)), _MAX_BLOCKS)
        num_matching = self.matching_blocks or min_matching
        num_blocks = self.max_distance + num_matching
        block_masks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        combined_masks = [
            sum(subset) for subset in combinations(block_masks, num_matching)
        ]
        return np.array(combined_masks, np.uint64).view(np.int64).tolist()


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    ASCII letters are lowercased. Each shingle of `shingle_words` space-joined words is hashed with
    XXH64 (seed 42); a shorter text forms a single shingle. A bit is set if it is set in more than
    half of the hashes, so ties give 0. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            texts, partial(_compute_fingerprints, shingle_words=shingle_words)
        )

    return simhash(text_as_binary(text_column))


def group_by_simhash(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. It is null only if every id in
    the component is null. Texts without words have fingerprint 0 and are matched like any other.
    Duplicate input rows each produce an output row. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(docs, settings, id_column, text_column)
    grouped = _find_duplicate_groups(fingerprints, settings).join_by_shuffle(
        fingerprints, "left"
    )
    return grouped.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("first.id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each `group_by_simhash` component, unchanged.

    If several rows have the same id and text, only one is kept.
    """
    fingerprints = _fingerprint_documents(docs, settings, id_column, text_column)
    grouped = _find_duplicate_groups(fingerprints, settings).join_by_shuffle(
        fingerprints
    )
    is_representative = (id_sort_key(*DOCUMENT_KEY_COLUMNS) == F.col("first")).alias(
        "is_first"
    )
    duplicate_keys = materialize(
        grouped.groupBy(*DOCUMENT_KEY_COLUMNS, is_representative)
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    rows = pack_rows(docs, *document_key(id_column, text_column))
    deduplicated = LookupTable(
        duplicate_keys.select(*DOCUMENT_KEY_COLUMNS), DOCUMENT_KEY_COLUMNS
    ).join_by_shuffle(rows, "left_anti")
    tied_keys = duplicate_keys.filter("is_first").select(*DOCUMENT_KEY_COLUMNS)
    if not tied_keys.isEmpty():
        tied_rows = LookupTable(tied_keys, DOCUMENT_KEY_COLUMNS).join(rows, "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        )
    return unpacked(deduplicated)


def build_hamming_edges(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Build edges with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be materialized and distinct. The result follows `EDGE_SCHEMA`.
    """
    num_fingerprints = fingerprints.count()
    masks = settings.masks(num_fingerprints)
    num_shards = 1 + 2 * len(masks) * num_fingerprints // settings.tree_nodes
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    shard_members = fingerprints.select(
        "fingerprint",
        F.explode(
            F.array(*(F.pmod(key, F.lit(num_shards)) for key in shard_keys))
        ).alias("shard"),
    )
    oversized_shards = materialize(
        shard_members.groupBy("shard")
        .agg(F.ceil(F.count(F.lit(1)) / settings.tree_nodes).alias("trees"))
        .filter(F.col("trees") > 1)
    )
    tree_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("trees", F.lit(1)))
    trees = materialize(
        LookupTable(oversized_shards, ["shard"])
        .join(shard_members, "left")
        .groupBy("shard", tree_id.alias("tree"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .mapInArrow(
            _build_trees, "shard bigint, tree bigint, nodes binary, edges binary"
        )
    )
    # Query each tree's fingerprints against that tree and all earlier trees in the same shard.
    # `LookupTable` broadcasts the trees if their measured size allows, and shuffles them otherwise.
    queries = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("tree"))).alias("tree"),
        F.col("nodes").alias("queries"),
    ).repartition("shard", "tree", F.xxhash64("queries"))
    queries_with_trees = (
        LookupTable(trees, ["shard", "tree"])
        .join(queries)
        .select("queries", "nodes", "edges")
    )
    return queries_with_trees.mapInArrow(
        partial(_search_trees, radius=settings.max_distance), EDGE_SCHEMA
    )


def _fingerprint_documents(
    docs: DataFrame, settings: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    simhash = fingerprint(text_column, settings.shingle_words).alias("fingerprint")
    return materialize(docs.select(*document_key(id_column, text_column), simhash))


def _find_duplicate_groups(
    fingerprints: DataFrame, settings: SimHashConfig
) -> LookupTable:
    """Map each fingerprint in a multi-row component to its representative document (`first`)."""
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(id_sort_key(*DOCUMENT_KEY_COLUMNS)).alias("first"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    edges = build_hamming_edges(
        nodes.select(F.col("node").alias("fingerprint")), settings
    )
    representatives = get_component_representatives(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    return LookupTable(representatives, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordSpans.of(texts)
    is_uppercase = words.data - np.uint8(ord("A")) < 26
    words = replace(
        words, data=words.data | (is_uppercase.view(np.uint8) * np.uint8(0x20))
    )

    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    data, offsets = words.spaced()
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1

    # Cap chunks at 255 shingles so eight one-byte bit counters fit in a uint64 without overflow.
    chunk_counts = -(-shingle_counts // 255)
    chunk_sizes = np.minimum(
        np.repeat(shingle_counts, chunk_counts) - 255 * concat_ranges(0, chunk_counts),
        255,
    )
    chunk_offsets = lengths_to_offsets(chunk_sizes)
    bit_counts = np.zeros((len(chunk_sizes), 8), np.uint64)
    for batch in iter_chunks(chunk_sizes, _SHINGLE_BATCH_SIZE):
        shingle_slice = slice(chunk_offsets[batch.start], chunk_offsets[batch.stop])
        shingles = [
            data[start:end]
            for start, end in zip(
                starts[shingle_slice].tolist(), ends[shingle_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts[batch] = np.add.reduceat(
            bits.view(np.uint64), chunk_offsets[batch] - shingle_slice.start, axis=0
        )
    majority_bits = (
        2 * sum_runs(bit_counts.view(np.uint8), lengths_to_offsets(chunk_counts))
        > shingle_counts[:, None]
    )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.of(row.values.to_numpy().view(np.uint64)) for row in batch["members"]
        ]
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "tree": batch["tree"],
                "nodes": pa.array(
                    [tree.nodes.tobytes() for tree in trees], pa.binary()
                ),
                "edges": pa.array(
                    [tree.edges.tobytes() for tree in trees], pa.binary()
                ),
            }
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            queries, nodes, edges = (
                np.frombuffer(value.as_py(), np.uint64) for value in row
            )
            tree = BKTree(nodes, edges)
            fingerprints = np.concatenate([nodes, queries]).view(np.int64)
            roots = np.arange(len(fingerprints))
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_indices, node_indices = tree.search(
                    queries[start : start + _QUERY_BATCH_SIZE], radius
                )
                roots = merge_roots(
                    roots, len(nodes) + start + query_indices, node_indices
                )
            yield pa.record_batch(
                list(build_spanning_stars(fingerprints, fingerprints[roots])),
                names=["node", "parent"],
            )
