"""Vectorised byte-pair encoding (BPE) merges over batches of short words."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from churnlake.llm.arrays import build_list_array, lengths_to_offsets


class MergeTable:
    """BPE merge rules in priority order. If a pair repeats in a word, the leftmost merges first."""

    def __init__(self, vocab: Mapping[str, int], merges: Sequence[Sequence[str]]):
        left, right, self._merged = np.array(
            [
                (vocab[first], vocab[second], vocab[first + second])
                for first, second in merges
            ],
            np.int32,
        ).T
        self._pairs = pd.Index(_pack_pair_keys(left, right))

    def apply(self, offsets: np.ndarray, symbols: np.ndarray) -> pa.ListArray:
        """Return token ids for non-empty words, given as offsets into their initial symbols.

        Words of equal length are processed as one matrix, longest first. Each word merges its
        highest-priority pair and moves to the next shorter group, or is finished if no rule applies.
        """
        lengths, finished = np.diff(offsets), []
        max_length = lengths.max(initial=1)
        word_indices = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_length), np.int32), np.empty(
            (0, max_length), np.uint32
        )
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = symbols[offsets[new_indices, None] + np.arange(width)]
            right_tokens = np.concatenate(
                [new_tokens[:, 1:], np.full((len(new_tokens), 1), -1, np.int32)], axis=1
            )
            word_indices, tokens = np.concatenate(
                [word_indices, new_indices]
            ), np.concatenate([tokens, new_tokens])
            ranks = np.concatenate([ranks, self._ranks(new_tokens, right_tokens)])

            positions = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(word_indices)), positions]
            can_merge = best_ranks < len(self._merged)
            finished.append((word_indices[~can_merge], tokens[~can_merge]))
            if width > 1:
                word_indices = word_indices[can_merge]
                tokens, ranks = self._merge(
                    *(
                        array.compress(can_merge, axis=0)
                        for array in (tokens, ranks, positions, best_ranks)
                    )
                )

        token_counts = np.concatenate([np.full(*ids.shape) for _, ids in finished])
        token_lists = build_list_array(
            lengths_to_offsets(token_counts),
            np.concatenate([ids.ravel() for _, ids in finished]),
        )
        return token_lists.take(
            np.argsort(np.concatenate([word_indices for word_indices, _ in finished]))
        )

    def _merge(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        best_ranks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row and recompute the ranks of the pairs containing the new token."""
        row_indices = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        keep_mask = np.ones(tokens.size, bool)
        keep_mask[row_indices * (width + 1) + positions] = False
        tokens = tokens.compress(keep_mask)
        ranks = ranks.compress(keep_mask)
        merged_indices = row_indices * width + positions
        tokens[merged_indices] = self._merged[best_ranks]
        changed_indices = np.concatenate(
            [merged_indices[positions > 0] - 1, merged_indices[positions < width - 1]]
        )
        ranks[changed_indices] = self._ranks(
            tokens[changed_indices], tokens[changed_indices + 1]
        )
        return tokens.reshape(-1, width), ranks.reshape(-1, width)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        ranks = self._pairs.get_indexer(_pack_pair_keys(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
