"""Surface-level text metrics that are independent of topic and language."""

import numpy as np
import pyarrow as pa

from churnlake.llm.arrays import (
    WordSpans,
    hash_ngrams,
    map_characters,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    sum_runs,
    mix_bits,
)

_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL, _OTHER = _KINDS = (
    range(8)
)
_PHRASE_WORDS = 5
_TEXT_INDEX_BITS = np.uint64(16)


def measure(
    texts: pa.Array, words: WordSpans, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute all metrics for each text in a chunk, given its words and their hashes."""
    offsets, char_classes = map_characters(texts, _classify_character, np.uint8)
    class_counts = [
        np.bincount(part, minlength=len(_KINDS))
        for part in np.split(char_classes, offsets[1:-1])
    ]
    _, lowercase, uppercase, digits, terminators, exclamations, symbols, others = (
        np.array(class_counts).T
    )
    letters = lowercase + uppercase
    punctuation = terminators + exclamations + symbols + others
    non_whitespace = letters + digits + punctuation
    n_words = words.counts
    text_indices = lengths_to_run_ids(words.counts)

    def count_distinct(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(64) - _TEXT_INDEX_BITS
        keys = np.sort(
            text_indices.view(np.uint64) << shift | hashes >> _TEXT_INDEX_BITS
        )
        return np.bincount(
            (keys[run_start_mask(keys)] >> shift).view(np.int64), minlength=len(texts)
        )

    n_ngrams = np.maximum(n_words - _PHRASE_WORDS + 1, 0)
    ngram_starts = concat_ranges(words.offsets[:-1], n_ngrams)
    n_distinct_ngrams = count_distinct(
        text_indices[ngram_starts], hash_ngrams(hashes, _PHRASE_WORDS)[ngram_starts]
    )

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = np.union1d(line_starts, words.offsets)
    word_positions = concat_ranges(0, np.diff(line_offsets)).view(np.uint64)
    n_lines = np.bincount(text_indices[line_offsets[:-1]], minlength=len(texts))
    n_distinct_lines = count_distinct(
        text_indices[line_offsets[:-1]],
        sum_runs(mix_bits(hashes + word_positions), line_offsets, np.uint64),
    )

    return {
        "words": n_words,
        "word_length": _safe_ratio(non_whitespace, n_words),
        "sentence_words": _safe_ratio(n_words, terminators + exclamations),
        "letter_share": _safe_ratio(letters, letters + punctuation),
        "capital_share": _safe_ratio(uppercase, letters),
        "digit_share": _safe_ratio(digits, non_whitespace),
        "symbols_per_word": _safe_ratio(symbols, n_words),
        "exclamations_per_word": _safe_ratio(exclamations, n_words),
        "stray_mark_share": _safe_ratio(
            sum_runs(_is_short_symbol_token(words), words.offsets), n_words
        ),
        "stutter_share": _safe_ratio(
            sum_runs(~run_start_mask(text_indices, hashes), words.offsets), n_words
        ),
        "repeated_phrase_share": _safe_ratio(n_ngrams - n_distinct_ngrams, n_ngrams),
        "repeated_line_share": _safe_ratio(n_lines - n_distinct_lines, n_lines),
        # Herdan's index, which is much less sensitive to text length than the type-token ratio.
        "vocabulary": np.log1p(count_distinct(text_indices, hashes))
        / np.log1p(np.maximum(n_words, 1)),
    }


def _classify_character(character: str, category: str) -> int:
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    for char_class, members in (
        (_STOP, ".?。？؟।"),
        (_EXCLAMATION, "!！"),
        (_SYMBOL, "#*$%&|<>�"),
    ):
        if character in members:
            return char_class
    return _SPACE if character.isspace() else _OTHER


def _is_short_symbol_token(words: WordSpans) -> np.ndarray:
    """Flag words of one to three ASCII characters that start and end with a non-alphanumeric."""
    is_symbol = np.array(
        [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
    )
    has_symbol_ends = (
        is_symbol[words.data[words.starts]] & is_symbol[words.data[words.ends - 1]]
    )
    return has_symbol_ends & (words.ends - words.starts <= 3)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
