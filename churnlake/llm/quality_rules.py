"""Quality rules and hashed n-gram likelihood ratio scoring, using only DataFrame functions.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated
from trusted documents and one from the whole raw corpus, as in DSIR (Xie et al., 2023). A
document's score is its mean log-likelihood ratio per n-gram. Only counts are shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.evaluation import (
    evaluate_once,
    evaluate_fields_once,
    bind_once,
)
from churnlake.functions.text import strip
from churnlake.llm.columns import pack_rows, text_or_empty, unpacked, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5
_SYMBOLS = "#*$%&|<>"
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to raw n-gram probability for each of 2**k hash buckets."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        text_column: str = "text",
        bucket_bits: int = 16,
        smoothing: float = 5.0,
    ) -> LikelihoodRatio:
        """Estimate log ratios from both tables' n-gram counts; all 0 if either has no n-grams.

        Raw counts are scaled to the trusted total before `smoothing` is added to both, so buckets
        with few observations get a log ratio near 0.
        """
        num_buckets = 1 << bucket_bits
        trusted_counts, raw_counts = (
            _count_by_bucket(docs, text_column, num_buckets)
            for docs in (trusted_df, raw_df)
        )
        if not trusted_counts or not raw_counts:
            return cls([0.0])
        scale = sum(trusted_counts.values()) / sum(raw_counts.values())
        return cls(
            [
                math.log(trusted_counts.get(bucket, 0) + smoothing)
                - math.log(raw_counts.get(bucket, 0) * scale + smoothing)
                for bucket in range(num_buckets)
            ]
        )

    def summed(self, hashes: Column) -> Column:
        """Sum the log ratios over an array of n-gram hashes."""
        # Spark constant-folds this into one array, which is far cheaper than a literal per bucket.
        ratios_json = json.dumps([round(ratio, 7) for ratio in self.log_ratios])
        ratio_lookup = F.from_json(F.lit(ratios_json), "array<double>")
        num_buckets = len(self.log_ratios)
        return F.aggregate(
            hashes,
            F.lit(0.0),
            lambda acc, ngram_hash: acc
            + F.get(ratio_lookup, _hash_bucket(ngram_hash, num_buckets)),
        )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    threshold: float = -0.15,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each row, based on its text alone.

    - `n_words` and `word_chars`: the number of words and of code points in them.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by repeated 5-grams, including the first occurrence.
    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them repeated.
    - `log_ratio`: the likelihood ratio score.
    - `kept`: the base rules pass and the score is at least `threshold`.

    Null text is treated as empty: its metrics are 0 and it is not kept. Duplicate rows are preserved.
    """
    text, words, unigrams, bigrams, fivegrams = map(
        F.col, ("text", "words", "hashes", "pairs", "fives")
    )
    counts = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.octet_length(text)
        - F.octet_length(reduce(F.replace, map(F.lit, _SYMBOLS), text)),
        _count_duplicates(F.col("lines")),
        F.when(
            _count_duplicates(fivegrams) > 0, _count_repeated_words(words, fivegrams)
        ).otherwise(0),
    )
    num_ngrams = F.greatest(F.size(unigrams) + F.size(bigrams), F.lit(1))
    score = (model.summed(unigrams) + model.summed(bigrams)) / num_ngrams
    metrics = F.struct(
        *(
            count.cast("bigint").alias(name)
            for name, count in zip(_BASE_COUNTS, counts)
        ),
        score.alias("log_ratio"),
    )
    # Each array is referenced more than once, which stops Spark from inlining it into a lambda.
    metrics_df = (
        pack_rows(docs, text_or_empty(text_column).alias("text"))
        .withColumn("words", split_words(text))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: strip(line) != "")
        )
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("pairs", _combine_ngram_hashes(unigrams, unigrams, 1, 1))
        .withColumn("fours", _combine_ngram_hashes(bigrams, bigrams, 2, 2))
        .withColumn("fives", _combine_ngram_hashes(F.col("fours"), unigrams, 4, 1))
        .select("row", evaluate_fields_once(metrics))
    )
    n_words = F.col("n_words")
    log_ratio = F.col("log_ratio")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return unpacked(
        metrics_df,
        {
            **{name: F.col(name) for name in _BASE_COUNTS},
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= threshold),
            "log_ratio": log_ratio,
        },
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _hash_bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return ngram_hash.bitwiseAND(F.lit(num_buckets - 1).cast("bigint")).cast("int")


def _combine_hashes(left: Column, right: Column, right_n: int) -> Column:
    """Combine the hashes of two adjacent n-grams into the hash of their concatenation."""
    return F.shiftleft(left, right_n).bitwiseXOR(right)


def _combine_ngram_hashes(
    left_hashes: Column, right_hashes: Column, left_n: int, right_n: int
) -> Column:
    """Combine two of a text's n-gram hash arrays into hashes of `left_n + right_n` words each."""
    num_ngrams = F.greatest(F.size(left_hashes) - right_n, F.lit(0))
    return F.zip_with(
        F.slice(left_hashes, 1, num_ngrams),
        F.slice(right_hashes, left_n + 1, num_ngrams),
        lambda left, right: _combine_hashes(left, right, right_n),
    )


def _count_by_bucket(
    docs: DataFrame, text_column: str, num_buckets: int
) -> dict[int, int]:
    unigram_hash = F.xxhash64("word")
    next_word = F.get("words", F.col("place") + 1)
    bigram_hash = F.when(
        next_word.isNotNull(), _combine_hashes(unigram_hash, F.xxhash64(next_word), 1)
    )
    counts_df = (
        docs.select(
            evaluate_once(split_words(text_or_empty(text_column))).alias("words")
        )
        .select("words", F.posexplode("words").alias("place", "word"))
        .select(F.explode(F.array(unigram_hash, bigram_hash)).alias("ngram"))
        .dropna()
        .groupBy(_hash_bucket(F.col("ngram"), num_buckets))
        .count()
    )
    return dict(counts_df.collect())


def _count_repeated_words(words: Column, ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts by hash to find candidates, then sorts those by text to rule out hash collisions.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, index: Column) -> Column:
                prev_key, next_key = (
                    key(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
                )
                return key(entry).eqNullSafe(prev_key) | key(entry).eqNullSafe(next_key)

            return F.filter(sorted_entries, is_duplicate)

        return bind_once(F.sort_array(entries), keep_adjacent_duplicates)

    def resolve_phrase(entry: Column) -> Column:
        position = entry.bitwiseAND(2**31 - 1).cast("int")
        phrase = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), position.alias("place"))

    def count_covered_words(positions: Column) -> Column:
        def count_newly_covered(position: Column, index: Column) -> Column:
            return F.least(
                position - F.get(positions, index - 1), F.lit(_REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(positions, count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    packed_entries = F.transform(
        ngram_hashes,
        lambda ngram_hash, position: F.shiftleft(ngram_hash, 31) + position,
    )
    candidates = find_duplicates(packed_entries, lambda entry: F.shiftright(entry, 31))
    duplicates = find_duplicates(
        F.transform(candidates, resolve_phrase), lambda entry: entry.phrase
    )
    return bind_once(F.sort_array(duplicates.place), count_covered_words)
