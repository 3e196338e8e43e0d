"""Burkhard-Keller (BK) tree over 64-bit fingerprints, built and searched level by level."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from churnlake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask


@dataclass(frozen=True)
class BKTree:
    """Array-backed BK-tree in breadth-first order, with children sorted by distance to the parent.

    Bit `d - 1` of a node's `edges` is set if it has a child at Hamming distance `d`. That child's
    subtree contains exactly the node's descendants at distance `d` from the node.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from a non-empty array of unsigned fingerprints, dropping duplicates."""
        nodes = np.unique(fingerprints)
        edges = np.zeros(len(nodes), np.uint64)
        pending = nodes[1:].copy()
        parents = np.zeros(len(nodes) - 1, np.int64)
        num_inserted = 1
        while len(pending):
            distances = np.bitwise_count(pending ^ nodes[parents])
            order = np.lexsort((distances, parents))
            pending = pending[order]
            parents = parents[order]
            distances = distances[order]
            # The first value per (parent, distance) becomes the child; the rest go in its subtree.
            is_first = run_start_mask(parents, distances)
            edge_bits = np.uint64(1) << (distances[is_first] - 1).astype(np.uint64)
            np.add.at(edges, parents[is_first], edge_bits)
            children = num_inserted + np.cumsum(is_first) - 1
            nodes[children[is_first]] = pending[is_first]
            pending = pending[~is_first]
            parents = children[~is_first]
            num_inserted = children[-1] + 1
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance `radius`.

        By the triangle inequality, a query at distance `d` from a node only needs to follow the
        edges from `d - radius` to `d + radius`.
        """
        first_child = 1 + lengths_to_offsets(np.bitwise_count(self.edges))
        prefix_masks = np.array(
            [(1 << distance) - 1 for distance in range(65)], np.uint64
        )
        skip_masks = prefix_masks[np.clip(np.arange(65) - radius - 1, 0, 64)]
        visit_masks = prefix_masks[np.clip(np.arange(65) + radius, 0, 64)] & ~skip_masks

        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(query_idx):
            distances = np.bitwise_count(
                queries[query_idx] ^ self.nodes[node_idx]
            ).astype(np.int64)
            match_idx = np.flatnonzero(distances <= radius)
            matches.append(np.stack([query_idx[match_idx], node_idx[match_idx]]))
            edges = self.edges[node_idx]
            visit_counts = np.bitwise_count(edges & visit_masks[distances]).astype(
                np.int64
            )
            skip_counts = np.bitwise_count(edges & skip_masks[distances])
            query_idx = np.repeat(query_idx, visit_counts)
            node_idx = concat_ranges(first_child[node_idx] + skip_counts, visit_counts)
        return tuple(np.concatenate(matches, axis=1))
