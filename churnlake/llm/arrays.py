"""Vectorised building blocks for the work inside a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in portions of about this size, which keeps temporary arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

# Odd 64-bit multipliers: the golden ratio, and the first of the SplitMix64 finaliser.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, after which any of their bits serve as a hash."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before in any column."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return begins


def sum_runs(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sums of the rows between consecutive offsets, which must cover all rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=dtype)
    return sums


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and how often each occurs."""
    values = np.sort(values)
    firsts = np.flatnonzero(run_start_mask(values))
    return values[firsts], np.diff(firsts, append=len(values))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive hashes, in a number of passes logarithmic in it."""
    if length == 1:
        return hashes
    if length % 2:
        return (
            hash_ngrams(hashes, length - 1)[:-1] * _HASH_MULTIPLIER
            + hashes[length - 1 :]
        )
    halves = hash_ngrams(hashes, length // 2)
    return mix_bits(halves[: -(length // 2)]) + halves[length // 2 :]


def build_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The offsets and values of a list array, in which null counts as the empty list."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive groups of rows, each of at most `limit` in size beyond its last row."""
    cuts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """`portions` of texts. Each text counts for some bytes more, which bounds their number too."""
    return iter_chunks(pc.binary_length(texts).to_numpy() + 64, limit)


def apply_in_chunks(
    texts: pa.Array, work: Callable[[pa.Array], pa.Array], limit: int = CHUNK_BYTES
) -> pa.Array:
    """Apply a function that gives one value per text, to a portion of the texts at a time."""
    return pa.concat_arrays(
        [work(texts[rows]) for rows in iter_text_chunks(texts, limit)]
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def map_characters(
    texts: pa.Array, value_of: Callable[[str, str], int], dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the texts, and `value_of(character, Unicode category)` for every character."""
    strings = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    table = np.zeros(points.max(initial=0x7F) + 1, dtype)
    for point in [*range(0x80), *np.unique(points[points >= 0x80]).tolist()]:
        table[point] = value_of(chr(point), unicodedata.category(chr(point)))
    return lengths_to_offsets([len(string) for string in strings]), table.take(points)


@dataclass(frozen=True)
class WordSpans:
    """The words of some texts as ranges of their bytes. Text `i` has `offsets[i:i + 2]` of them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        # Spaces around each text keep its words apart from the next text's, and let eight bytes be
        # read from the start of any word.
        padding = pa.scalar(b" " * 8, pa.large_binary())
        padded = pc.binary_join_element_wise(
            padding, padding, texts.cast(pa.large_binary())
        )
        bounds, data = unpack_binary_array(padded)
        spaces = is_space(data)
        starts, ends = (
            (np.flatnonzero(spaces[1:] != spaces[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's length and its first and last eight bytes."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).view(np.uint64)
        surplus_bits = np.uint64(64) - (
            np.minimum(lengths, np.uint64(8)) << np.uint64(3)
        )
        first = octets[self.starts] << surplus_bits
        last = octets[self.ends - 8] >> surplus_bits
        return mix_bits(mix_bits(first + lengths) + last)

    def select(self, wanted: np.ndarray) -> WordSpans:
        """Only the words that the mask names."""
        offsets = lengths_to_offsets(sum_runs(wanted, self.offsets))
        return WordSpans(self.data, self.starts[wanted], self.ends[wanted], offsets)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and the offset of each word in those bytes."""
        edges = np.zeros(len(self.data), bool)
        edges[self.starts] = edges[self.ends] = True
        inside = np.logical_xor.accumulate(edges)
        inside[self.ends] = True
        data = self.data[inside]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 0x20
        return data.tobytes(), offsets

    def phrases(self, firsts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The words from each first up to each stop, joined by single spaces."""
        data, offsets = self.spaced()
        begins = offsets[firsts]
        ends = np.maximum(offsets[stops] - 1, begins)
        return [data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())]
