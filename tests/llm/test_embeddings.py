from collections import Counter

import numpy as np
import pytest

from churnlake.llm.embeddings import group_similar_embeddings
from churnlake.llm.grid_join import (
    GridJoinConfig,
    Interval,
    find_candidate_block_pairs,
    find_candidate_leaf_pairs,
    build_screening_vectors,
)
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    "width, settings",
    [
        (24, GridJoinConfig()),
        (4, GridJoinConfig(0.99, grid_axes=3, block_bytes=500, leaf_vectors=4)),
    ],
)
def test_link_counts_and_groups_match_brute_force(spark, width, settings):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(40, width))[rng.integers(0, 40, 400)]
    vectors += 0.22 * rng.normal(size=vectors.shape)
    vectors = np.concatenate(
        [vectors, 3 * vectors[:20], np.repeat(vectors[:1], 200, axis=0)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= settings.min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    groups = reference_connected_components(len(unit_vectors), np.argwhere(adjacency))
    embeddings_df = create_local_dataframe(
        spark, list(enumerate(vectors.tolist())), SCHEMA
    ).repartition(3)
    assert collect_sorted_rows(group_similar_embeddings(embeddings_df, settings)) == [
        (n, adjacency[n].sum(), group, group == n) for n, group in enumerate(groups)
    ]


def test_float32_vectors_at_threshold_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.normal(size=(300, 40, 2)))[0]
    vectors = np.concatenate([planes @ [1, 0], planes @ [0.95, np.sqrt(1 - 0.95**2)]])
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = np.sum(unit_vectors @ unit_vectors.T >= 0.95, axis=1) - 1
    assert 0.2 < n_links.mean() < 0.8

    rows = [
        *enumerate(vectors.tolist()),
        (600, [1.0, None]),
        (601, [-0.0]),
        (602, None),
    ]
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    result_df = group_similar_embeddings(
        embeddings_df,
        GridJoinConfig(screen_axes=40, block_bytes=20_000, leaf_vectors=16),
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == list(
        enumerate([*n_links, 0, 0, 0])
    )


def test_screening_upper_bounds_cosine_similarity_and_prunes_unrelated_vectors():
    vectors = np.random.default_rng(2).normal(size=(500, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    screening_vectors = build_screening_vectors(
        unit_vectors[:, : GridJoinConfig().screen_axes]
    )
    upper_bounds = screening_vectors @ screening_vectors.T
    assert np.all(upper_bounds >= unit_vectors @ unit_vectors.T - 1e-6)
    assert np.sum(upper_bounds >= 0.95) == len(unit_vectors)


def test_distant_intervals_are_pruned(spark):
    points = np.arange(64.0)[:, None] / 4
    settings = GridJoinConfig(leaf_vectors=2)
    expected_pairs = [
        (n, n + step) for n in range(32) for step in (0, 1) if n + step < 32
    ]
    full_interval = Interval(points, 0, len(points))
    leaf_pairs = find_candidate_leaf_pairs(full_interval, full_interval, settings)
    assert (
        sorted((left.start // 2, right.start // 2) for left, right in leaf_pairs)
        == expected_pairs
    )

    rows = [(8, i // 2, point) for i, point in enumerate(points.tolist())]
    points_df = create_local_dataframe(
        spark, rows, "width int, block bigint, point array<double>"
    )
    assert (
        collect_sorted_rows(
            find_candidate_block_pairs(points_df, 1, settings.epsilon), "left", "right"
        )
        == expected_pairs
    )


def test_handles_edge_case_vectors_and_ids(spark, without_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        (23, [1.0] * 3000),
        (24, [2.0] * 3000),
    ]
    actual = collect_sorted_rows(
        group_similar_embeddings(
            with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert Counter(actual) == Counter(
        [*expected, (23, 1, 23, True), (24, 1, 23, False)]
    )


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            group_similar_embeddings(create_local_dataframe(spark, [], SCHEMA))
        )
        == []
    )
