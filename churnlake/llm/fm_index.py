"""FM-index over integer sequences that computes matching statistics by backward search.

The search follows Ohlebusch, Gog and Kügel (2010): extend the match to the left while it still
occurs, and otherwise truncate it on the right to the parent longest common prefix (LCP) interval.
"""

import numpy as np

from churnlake.llm.arrays import run_start_mask
from churnlake.llm.wavelet_tree import WaveletTree

END = 0


class FMIndex:
    """Index of `END`-terminated sequences over the symbols 1 to n, all of which must occur.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with the LCP array. The original
    sequences and their suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray):
        suffix_array, lcp = build_suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._common = np.append(lcp, 0).astype(np.min_scalar_type(lcp.max()))
        self._interval_start = _find_previous_smaller(self._common)
        self._interval_end = (
            self._size - _find_previous_smaller(self._common[::-1])[::-1]
        )

    def matching_statistics(
        self, symbols: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        A match must appear in the index at least `occurrences` times. `symbols` has the same format
        as the indexed sequences. All sequences are searched together, from right to left.
        """
        lengths = np.zeros(len(symbols), np.int32)
        positions = np.flatnonzero(symbols == END) - 1
        match_lengths = np.zeros(len(positions), np.int64)
        interval = np.repeat([[0], [self._size]], len(positions), axis=1)
        while len(active := np.flatnonzero(symbols[positions] != END)):
            positions = positions[active]
            match_lengths = match_lengths[active]
            interval = interval.take(active, axis=1)
            extended_interval = self._transform.sorted_positions(
                symbols[positions], interval
            )
            can_extend = extended_interval[1] - extended_interval[0] >= occurrences
            should_advance = can_extend | (match_lengths == 0)

            # A truncated match uses the parent interval, given by the boundary with the larger LCP.
            boundary_lcp = self._common[interval]
            boundary = np.where(
                boundary_lcp[0] >= boundary_lcp[1], interval[0], interval[1]
            )
            parent_interval = np.stack(
                [self._interval_start[boundary], self._interval_end[boundary]]
            )
            interval = np.where(can_extend, extended_interval, parent_interval)
            lengths[positions] = match_lengths = np.where(
                can_extend, match_lengths + 1, self._common[boundary]
            )
            positions = positions - should_advance
        return lengths


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling.

    Each `END` is treated as a unique symbol, so common prefixes never cross a sequence boundary.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    is_group_start = run_start_mask(symbols[suffix_array]) | (
        symbols[suffix_array] == END
    )
    unresolved_idx = np.arange(size)
    rank = np.empty(size, np.int32)
    # Suffixes have the same `ranks[k]` if their first 2**k symbols match.
    ranks = []
    while True:
        rank[suffix_array[unresolved_idx]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved_idx, 0)
        )
        unresolved_idx = unresolved_idx[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        if not len(unresolved_idx):
            break
        tied_suffixes = suffix_array[unresolved_idx]
        keys = (
            rank[tied_suffixes].astype(np.int64) * size
            + rank[tied_suffixes + (1 << len(ranks))]
        )
        ranks.append(rank.copy())
        order = np.argsort(keys)
        suffix_array[unresolved_idx], is_group_start = tied_suffixes[
            order
        ], run_start_mask(keys[order])

    prev_positions = suffix_array[:-1].copy()
    curr_positions = suffix_array[1:].copy()
    while ranks:
        rank = ranks.pop()
        step = (rank[prev_positions] == rank[curr_positions]) * (1 << len(ranks))
        prev_positions += step
        curr_positions += step
    return suffix_array, np.concatenate([[0], curr_positions - suffix_array[1:]])


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. `values[0]` must be 0."""
    nearest = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    active = np.flatnonzero(values)
    while len(active := active[values[nearest[active]] >= values[active]]):
        nearest[active] = nearest[nearest[active]]
    return nearest
