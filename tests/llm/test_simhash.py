import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from churnlake.llm.bk_tree import BKTree
from churnlake.llm.components import EDGE_SCHEMA, connected_components
from churnlake.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_hamming_edges,
    group_by_simhash,
)
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    words,
)
from tests.support import collect_sorted_rows, session_settings


def reference_fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_near_duplicate_pairs(fingerprints, radius: int = 3) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(300)
    tree = BKTree.of(np.repeat(fingerprints[::2], 2))
    assert sorted(tree.nodes) == list(fingerprints[::2])
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ tree.nodes) <= radius
    )
    assert sorted(zip(*tree.search(fingerprints, radius))) == list(map(tuple, expected))


@pytest.mark.parametrize(
    "settings", [SimHashConfig(tree_nodes=8), SimHashConfig(3, 4, matching_blocks=2)]
)
def test_shard_splitting_preserves_connected_components(
    spark, settings, without_broadcasts
):
    fingerprints = generate_clustered_fingerprints(400)
    index_by_fingerprint = {
        value: index for index, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in index_by_fingerprint], "fingerprint bigint"
    )
    edges = [
        (index_by_fingerprint[a], index_by_fingerprint[b])
        for a, b in build_hamming_edges(fingerprints_df, settings).collect()
    ]
    expected = find_near_duplicate_pairs(fingerprints.tolist(), settings.max_distance)
    assert reference_connected_components(
        len(fingerprints), edges
    ) == reference_connected_components(len(fingerprints), expected)


def test_larger_corpus_uses_wider_masks():
    mask_sets = [SimHashConfig().masks(count) for count in (10**6, 10**9, 10**11)]
    assert [len(masks) for masks in mask_sets] == [4, 10, 20]
    assert [
        min((mask % 2**64).bit_count() for mask in masks) for masks in mask_sets
    ] == [16, 25, 31]


def test_connected_components_on_shuffled_chain_and_star(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[201:290]),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(connected_components(edges_df))
    expected = enumerate(reference_connected_components(300, edges))
    assert actual == [(node, root) for node, root in expected if node != root]


def test_groups_match_brute_force(spark):
    originals = [generate_text(seed, 800) for seed in range(6)]
    edited = [
        f"{text} {'more ' * extra}" for text in originals for extra in (0, 1, 3, 6)
    ]
    texts = [
        *originals,
        *edited,
        originals[0].upper(),
        "A b",
        "a  B",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
    ]
    texts += ["tie of four words", "same " * 70_000]
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = reference_connected_components(
        len(texts), find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(groups)) < len(set(fingerprints))
    actual = collect_sorted_rows(
        group_by_simhash(corpus.with_conflicting_columns(documents(spark, texts)))
    )
    assert [(signed % 2**64, group) for _, signed, group in actual] == list(
        zip(fingerprints, groups)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (7, first),
        (5, first),
        (5, first),
        (None, first),
        (5, second),
        (None, third),
    ]
    rows += [(None, third), (None, fourth), (9, None), (9, ""), (10, " ")]
    doc_ids, texts = zip(*rows)
    docs = corpus.with_conflicting_columns(documents(spark, texts, doc_ids))
    deduplicated = drop_near_duplicates(docs).collect()
    expected = [(5, first), (5, second), (None, third), (None, fourth), (9, "")]
    assert Counter((row.doc_id, row.text or "") for row in deduplicated) == Counter(
        expected
    )
    assert all(map(corpus.has_clashing_columns, deduplicated))


def test_empty_input(spark):
    assert collect_sorted_rows(group_by_simhash(documents(spark, []))) == []
