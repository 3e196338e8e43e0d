"""Byte-pair encoding (BPE) and decoding for documents of any length.

Long texts are split recursively at the midpoint into short leaves. The leaves are encoded in
parallel and their tokens are merged bottom-up. At each boundary, a window of text is re-encoded,
doubling in size until its tokens match the existing ones on both sides. The result is identical to
encoding the whole text at once.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.llm.arrays import (
    build_binary_array,
    apply_in_chunks,
    build_list_array,
    unpack_list_array,
    iter_text_chunks,
)
from churnlake.llm.columns import pack_rows, text_or_empty, unpacked
from churnlake.llm.vocabulary import Vocabulary, is_deterministic_bpe

# Bytes of text encoded per chunk. Larger chunks re-encode fewer repeated words.
_ENCODE_CHUNK_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The validity of a BPE sequence depends only on adjacent tokens, so one matching token would be
# enough. The margin also covers the context used by pre-tokenizer patterns and special tokens.
_MIN_OVERLAP_TOKENS = 16
_INITIAL_WINDOW_CHARS = 128


@dataclass(frozen=True)
class BytePairCodec:
    """DataFrame encoder and decoder backed by a `tokenizers` BPE tokenizer file."""

    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> BytePairCodec:
        """Load a local tokenizer file from `directory`, which defaults to `$TOKENIZER_DIR`.

        Token ids and decoded text are several times larger than their input, so this sets a small
        Arrow batch size unless one is already configured. The setting persists for the session.
        """
        if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
            spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * _ENCODE_CHUNK_BYTES)
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        if not is_deterministic_bpe(definition):
            raise ValueError(f"{name} is not a BPE tokenizer without dropout")
        return cls(spark.sparkContext.broadcast(definition))

    def encode(
        self,
        docs_df: DataFrame,
        text_column: str = "text",
        leaf_chars: int = 32_768,
        as_bytes: bool = False,
        with_decoded: bool = False,
    ) -> DataFrame:
        """Replace the text column with `token_ids`, without adding special tokens.

        Ids are returned as an array, or as little-endian uint32 bytes if `as_bytes` is set.
        `with_decoded` adds the output of `decode` as `decoded`, saving a second Python round trip.

        Null text is treated as empty and yields no ids. Invalid UTF-8 is replaced with U+FFFD.
        Duplicate rows are preserved. Only texts longer than `leaf_chars` characters are shuffled.
        All other columns must have types that can be used as grouping keys.
        """
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        packed_df = pack_rows(
            docs_df, _to_valid_utf8(text_column).alias("text")
        ).withColumn("row", F.col("row").withField(text_column, F.lit("")))
        ids_type = "binary" if as_bytes else "array<int>"
        output_schema = StructType.fromDDL(
            f"token_ids {ids_type}" + ", decoded string" * with_decoded
        )
        definition = self.definition

        def encode_rows(df: DataFrame, encode_fn: Callable) -> DataFrame:
            def encode_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for vocabulary, batch in _with_vocabulary(definition, batches):
                    for row_slice, ids in encode_fn(vocabulary, batch[1]):
                        columns = [
                            batch["row"][row_slice],
                            _serialize_token_ids(ids) if as_bytes else ids,
                        ]
                        columns += [vocabulary.decode(ids)] if with_decoded else []
                        yield pa.record_batch(
                            columns, names=["row", *output_schema.names]
                        )

            return df.mapInArrow(
                encode_batches, StructType([packed_df.schema["row"], *output_schema])
            )

        is_long = F.length("text") > leaf_chars
        short_df = encode_rows(packed_df.filter(~is_long), _encode_texts)
        long_df = encode_rows(
            self._encoded_leaves(packed_df.filter(is_long), leaf_chars),
            _merge_leaf_encodings,
        )
        new_columns = {name: F.col(name) for name in output_schema.names}
        return unpacked(short_df.unionByName(long_df), new_columns).drop(text_column)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Null and unknown ids are skipped. A null array decodes to an empty string.
        """
        definition = self.definition

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vocabulary, batch in _with_vocabulary(definition, batches):
                yield vocabulary.decode(batch)

        return bpe_decode(ids)

    def count(self, text_column: str = "text") -> Column:
        """Count the tokens that `encode` would produce, without materializing the ids."""
        definition = self.definition

        @F.arrow_udf("bigint")
        def bpe_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vocabulary, texts in _with_vocabulary(definition, batches):
                yield apply_in_chunks(texts, vocabulary.count, _ENCODE_CHUNK_BYTES)

        return bpe_count(_to_valid_utf8(text_column))

    def _encoded_leaves(self, rows: DataFrame, leaf_chars: int) -> DataFrame:
        """Split each text into `leaves`, encode them in parallel and collect them in order."""
        definition = self.definition

        @F.arrow_udf("array<string>")
        def split_into_leaves(texts: pa.Array) -> pa.Array:
            leaves = [halves(text, leaf_chars) for text in texts.to_pylist()]
            return pa.array(leaves, pa.list_(pa.string()))

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vocabulary, texts in _with_vocabulary(definition, batches):
                yield apply_in_chunks(texts, vocabulary.encode, _ENCODE_CHUNK_BYTES)

        key_columns = ["row", "digest"]
        leaves_df = rows.select(
            "row",
            F.sha2("text", 256).alias("digest"),
            split_into_leaves("text").alias("leaves"),
        ).select(*key_columns, F.posexplode("leaves").alias("place", "text"))
        # This shuffle distributes leaves across tasks and deduplicates those from identical rows.
        deduped_df = leaves_df.groupBy(*key_columns, "place", "text").agg(
            F.count(F.lit(1)).alias("copies")
        )
        encoded_df = (
            deduped_df.withColumn("ids", bpe_encode("text"))
            .groupBy(*key_columns, "copies")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                    "leaves"
                )
            )
        )
        copy_number = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
        return encoded_df.select("row", "leaves", copy_number).drop("copy")


@dataclass(frozen=True)
class EncodedText:
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def halves(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect the text into ordered leaves of at most `leaf_chars` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], leaf_chars) + halves(text[middle:], leaf_chars)


def concat_encodings(
    vocabulary: Vocabulary, leaves: Sequence[EncodedText]
) -> EncodedText:
    """Merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    left = concat_encodings(vocabulary, leaves[: len(leaves) // 2])
    right = concat_encodings(vocabulary, leaves[len(leaves) // 2 :])
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _splice_encodings(vocabulary, left, right, window_chars)) is None:
        window_chars *= 2
    return EncodedText(left.text + right.text, ids)


def _splice_encodings(
    vocabulary: Vocabulary, left: EncodedText, right: EncodedText, window_chars: int
) -> np.ndarray | None:
    """Return the merged token ids, or None if boundary effects extend beyond `window_chars`."""
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    encoded = vocabulary.encode(pa.array([tail, head, tail + head]))
    tail_ids, head_ids, window_ids = (row.values.to_numpy() for row in encoded)
    left_splice = (
        _find_splice_point(left.ids, tail_ids, window_ids)
        if window_chars < len(left.text)
        else (0, 0)
    )
    right_splice = (
        _find_splice_point(right.ids[::-1], head_ids[::-1], window_ids[::-1])
        if window_chars < len(right.text)
        else (0, 0)
    )
    # Unicode normalization can reorder and compose combining marks across a run of any length.
    in_combining_run = any(
        len(side) == window_chars and all(map(unicodedata.combining, side))
        for side in (tail, head)
    )
    if (
        left_splice is None
        or right_splice is None
        or left_splice[1] + right_splice[1] > len(window_ids)
        or in_combining_run
    ):
        return None
    return np.concatenate(
        [
            left.ids[: left_splice[0]],
            window_ids[left_splice[1] : len(window_ids) - right_splice[1]],
            right.ids[len(right.ids) - right_splice[0] :],
        ]
    )


def _find_splice_point(
    text_ids: np.ndarray, tail_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the splice offsets in `text_ids` and `window_ids`, or None if too few tokens overlap.

    The window starts with the text's tail. Both are cut at arbitrary positions, so the window's
    first ids and the text's last ids may be wrong. The tail encoded in isolation has both boundary
    errors, so it shows whether enough tokens match between them.
    """
    overlap_end = _common_prefix_length(tail_ids, window_ids)
    overlap_start = len(tail_ids) - _common_prefix_length(
        tail_ids[::-1], text_ids[::-1]
    )
    if overlap_end - overlap_start < _MIN_OVERLAP_TOKENS:
        return None
    return len(text_ids) - (len(tail_ids) - overlap_end), overlap_end


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


def _encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> Iterator[tuple[slice, pa.Array]]:
    for row_slice in iter_text_chunks(texts, _ENCODE_CHUNK_BYTES):
        yield row_slice, vocabulary.encode(texts[row_slice])


def _merge_leaf_encodings(
    vocabulary: Vocabulary, rows: pa.Array
) -> Iterator[tuple[slice, pa.Array]]:
    for row_idx, row in enumerate(rows):
        leaves = [
            EncodedText(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
            for leaf in row
        ]
        ids = concat_encodings(vocabulary, leaves).ids
        yield slice(row_idx, row_idx + 1), build_list_array([0, len(ids)], ids)


def _serialize_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets, values = unpack_list_array(ids)
    return build_binary_array(4 * offsets, values.to_numpy().astype("<u4")).cast(
        pa.binary()
    )


def _with_vocabulary(
    definition: Broadcast, batches: Iterator[pa.Array]
) -> Iterator[tuple[Vocabulary, pa.Array]]:
    """Yield (vocabulary, batch) pairs, loading the vocabulary lazily so empty tasks skip it."""
    vocabulary = None
    for batch in batches:
        vocabulary = vocabulary or Vocabulary(definition.value)
        yield vocabulary, batch


def _to_valid_utf8(name: str) -> Column:
    return F.make_valid_utf8(text_or_empty(name))
