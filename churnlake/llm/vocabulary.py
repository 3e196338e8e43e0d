"""Batch encoding and decoding within a Spark task, using a `tokenizers` BPE definition.

Texts are pre-tokenized into words, and each distinct word is encoded once. Plain Latin words use
vectorized BPE merges, which are several times faster than the library; all other words fall back
to it. Both optimizations are first checked against the library's output and are disabled for
incompatible tokenizers.
"""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from churnlake.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    is_space,
    build_list_array,
    unpack_list_array,
    iter_chunks,
    sum_runs,
    iter_text_chunks,
)
from churnlake.llm.merges import MergeTable

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Sample text with mixed whitespace, used to detect whether tokenization depends on adjacent words.
_SPACING_PROBE = (
    "It's  of the\n\nend .\n \tA 12 345 ?!\r\n\r\nx    'll  y  z\nso, e.g. a-b (c) d/2"
)
# ASCII and Latin-1 letters.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_PLAIN_LETTERS}]{{1,24}}$"
# Keep batches small: the library uses on the order of a hundred bytes of memory per token.
_TOKENIZER_BATCH_BYTES = 1 << 18


class Vocabulary:
    """Encodes without special tokens, truncation or padding, and decodes with special tokens."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        offsets, words = self._words(texts)
        ids = self._encode_words(words.dictionary).take(words.indices)
        return build_list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        offsets, words = self._words(texts)
        lengths = pc.list_value_length(self._encode_words(words.dictionary))
        return pa.array(sum_runs(lengths.take(words.indices).to_numpy(), offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. Null lists give empty strings."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = iter_chunks(lengths + 1, _TOKENIZER_BATCH_BYTES)
        return pa.concat_arrays([self._decode_each(ids[rows]) for rows in chunks])

    def _decode_each(self, ids: pa.ListArray) -> pa.Array:
        offsets, values = unpack_list_array(ids)
        values = values.fill_null(-1).to_numpy()
        is_unknown = (values < 0) | (values >= len(self._tokens))
        tokens = self._tokens.take(pa.array(values, mask=is_unknown))
        if tokens.null_count:
            is_valid = tokens.is_valid().to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(is_valid)])[offsets]
            values, tokens = values[is_valid], tokens.drop_null()
        if self._tokenizer.decoder is None:
            return pc.binary_join(build_list_array(offsets, tokens), " ")
        sequences = [part.tolist() for part in np.split(values, offsets[1:-1])]
        return pa.array(
            self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Split texts into independently encodable pieces; return per-text offsets and pieces."""
        if not self._encodes_words_apart:
            return np.arange(len(texts) + 1), texts.dictionary_encode()
        offsets, words = _pretokenize(texts, self._special_tokens)
        return offsets, words.dictionary_encode()

    @cached_property
    def _encodes_words_apart(self) -> bool:
        """Whether a word with its leading space encodes the same in isolation as in context."""
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if token.lstrip or token.rstrip or len(token.content.split()) != 1:
                return False
        probe = pa.array([_SPACING_PROBE])
        per_word_ids = self._encode_each(
            _pretokenize(probe, self._special_tokens)[1]
        ).flatten()
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        return has_pre_tokenizer and per_word_ids.equals(
            self._encode_each(probe).flatten()
        )

    @cached_property
    def _special_tokens(self) -> list[bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [token.content.encode() for token in added_tokens]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        use_fast_path = (
            len(words) > 1_000 and self._encodes_words_apart and self._merges_in_bulk
        )
        return (
            self._encode_in_bulk(words) if use_fast_path else self._encode_each(words)
        )

    @cached_property
    def _merges_in_bulk(self) -> bool:
        model = self._tokenizer.model
        if (
            model.ignore_merges
            or model.continuing_subword_prefix
            or self._byte_ids is None
        ):
            return False
        templates = [" {0}", "{0}", " Th{0}ring", "\n{0}{0}{0}", "ma{0}"]
        probe = pa.array(
            [
                template.format(letter)
                for template in templates
                for letter in _PLAIN_LETTERS
            ]
        )
        return self._encode_in_bulk(probe).equals(self._encode_each(probe))

    def _encode_in_bulk(self, words: pa.Array) -> pa.ListArray:
        whitespace_ids, upper_ids, lower_ids = self._encode_each(
            pa.array([" \n", "A", "a"])
        ).to_pylist()
        words = words.cast(pa.large_string())
        normalized = words if whitespace_ids else pc.ascii_ltrim_whitespace(words)
        is_plain = pc.match_substring_regex(normalized, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = normalized.filter(is_plain)
        offsets, data = unpack_binary_array(
            pc.utf8_lower(plain_words) if upper_ids == lower_ids else plain_words
        )
        inner_ids, word_end_ids = self._byte_ids
        symbols = inner_ids.take(data)
        last_indices = offsets[1:] - 1
        symbols[last_indices] = word_end_ids[data[last_indices]]
        encoded_parts = [
            self._encode_each(words.filter(~is_plain)),
            self._merges.apply(offsets, symbols),
        ]
        reorder_indices = (
            np.where(
                is_plain,
                len(encoded_parts[0]) + np.cumsum(is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return pa.concat_arrays(encoded_parts).take(reorder_indices)

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._definition)["model"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return MergeTable(model["vocab"], pairs)

    @cached_property
    def _byte_ids(self) -> np.ndarray | None:
        """Each byte's in-word and end-of-word ids, or None if the vocabulary is not byte-level."""
        # Byte-level BPE maps visible bytes to themselves and the rest to code points from U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_tokens = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        suffixes = ("", self._tokenizer.model.end_of_word_suffix or "")
        ids = [
            [self._tokenizer.token_to_id(token + suffix) for token in byte_tokens]
            for suffix in suffixes
        ]
        return None if None in ids[0] + ids[1] else np.array(ids, np.int32)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for rows in iter_text_chunks(texts, _TOKENIZER_BATCH_BYTES):
            strings = (
                texts[rows]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(chunks)


def is_deterministic_bpe(tokenizer_json: str) -> bool:
    model = json.loads(tokenizer_json)["model"]
    return "merges" in model and not model.get("dropout")


def _pretokenize(
    texts: pa.Array, special_tokens: list[bytes]
) -> tuple[np.ndarray, pa.Array]:
    """Split before the last whitespace preceding a word, and between a letter and punctuation.

    Skip any split that could fall inside a special token or the whitespace before one.
    """
    text_offsets, data = unpack_binary_array(texts)
    punctuation = set(string.punctuation.encode()).difference(*special_tokens)
    can_start_word = data > 0x20
    for lead_byte in {
        *_UNICODE_SPACE_LEAD_BYTES,
        *(token[0] for token in special_tokens),
    }:
        can_start_word &= data != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = is_space(data[:-1]) & can_start_word[1:]
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    after_letter = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & can_start_word[1:]) + 1
    )
    is_boundary[after_letter[np.isin(data[after_letter], list(punctuation))]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, text_offsets), build_binary_array(
        boundaries, data
    )
