"""An entropy-compressed wavelet tree with vectorized rank queries."""

import numpy as np

from churnlake.llm.arrays import lengths_to_offsets


class BitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        prefix_masks = ~(-1 << (positions & 63))
        rank_in_word = np.bitwise_count(
            self._words.take(word_indices) & prefix_masks.view(np.uint64)
        )
        return self._ones_before.take(word_indices) + rank_in_word


class WaveletTree:
    """A wavelet tree over a sequence that must contain every symbol 0, 1, ... n, with n >= 1.

    Each node splits its symbol range at the frequency-weighted median and stores one bit per
    occurrence. Frequent symbols therefore get short paths, and the tree's size stays close to the
    sequence's entropy. The bits of all nodes are stored in a single bit vector in level order.
    """

    def __init__(self, symbols: np.ndarray):
        cum_counts = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits, splits, children, shifts = [], [], [], []
        node_offset = bit_offset = rank_offset = 0
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            split = np.clip(
                np.searchsorted(cum_counts, cum_counts[low] + sizes / 2),
                low + 1,
                high - 1,
            )
            goes_right = symbols >= np.repeat(split, sizes)
            starts = bit_offset + lengths_to_offsets(sizes)
            ranks = rank_offset + lengths_to_offsets(
                cum_counts[high] - cum_counts[split]
            )
            node_offset = node_offset + len(low)
            bit_offset = starts[-1]
            rank_offset = ranks[-1]

            # The next level holds all left children, then all right children, excluding leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            sizes = cum_counts[high] - cum_counts[low]
            is_internal = high - low > 1
            symbols = np.concatenate([symbols[~goes_right], symbols[goes_right]])
            symbols = symbols[np.repeat(is_internal, sizes)]
            child_starts = np.where(
                is_internal,
                bit_offset + lengths_to_offsets(sizes * is_internal)[:-1],
                cum_counts[low],
            )
            child_ids = np.where(
                is_internal, node_offset + np.cumsum(is_internal) - 1, -1
            )
            base_ranks = np.concatenate([(starts - ranks)[:-1], ranks[:-1]])

            bits.append(goes_right)
            splits.append(split)
            children.append(child_ids.reshape(2, -1).T)
            shifts.append((child_starts - base_ranks).reshape(2, -1).T)
            low, high = low[is_internal], high[is_internal]

        self.bits = BitVector(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._shifts = np.concatenate(shifts).ravel()

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the symbol's rank at each position.

        `positions` has one column per entry in `symbols` and any number of rows.
        """
        results = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            goes_right = symbols >= self._splits.take(nodes)
            edges = 2 * nodes + goes_right
            ranks = self.bits.rank(positions)
            positions = np.where(
                goes_right, ranks, positions - ranks
            ) + self._shifts.take(edges)
            nodes = self._children.take(edges)
            if len(done := np.flatnonzero(nodes < 0)):
                results[:, query_ids.take(done)] = positions.take(done, axis=1)
                active = np.flatnonzero(nodes >= 0)
                query_ids = query_ids.take(active)
                nodes = nodes.take(active)
                symbols = symbols.take(active)
                positions = positions.take(active, axis=1)
        return results
