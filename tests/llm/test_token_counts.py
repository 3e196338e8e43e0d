import numpy as np

from churnlake.llm.bpe import BytePairCodec
from churnlake.llm.token_counts import (
    compute_length_quantiles,
    compute_token_length_histogram,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import TOKENIZER_FILES, reference_token_ids
from tests.support import assert_rows_equal, collect_sorted_rows


def test_histogram_statistics_match_raw_token_lengths(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 20, 3 * (seed % 20)) for seed in range(53)),
    ]
    lengths = [len(reference_token_ids(TOKENIZER_FILES[0], text)) for text in texts]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    histogram = compute_token_length_histogram(
        docs, BytePairCodec.load(spark, TOKENIZER_FILES[0])
    )

    def count_tokens_after_truncation(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n_tokens: int) -> tuple:
        tail_lengths = [length for length in lengths if length >= n_tokens]
        quantile = sum(length <= n_tokens for length in lengths) / len(lengths)
        totals = (len(tail_lengths), sum(tail_lengths), len(lengths), sum(lengths))
        return (
            n_tokens,
            lengths.count(n_tokens),
            *totals,
            quantile,
            count_tokens_after_truncation(n_tokens),
        )

    assert_rows_equal(histogram, map(build_expected_row, set(lengths)))
    limits = [0, 1, 37, max(lengths), 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert collect_sorted_rows(compute_truncation_totals(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_tokens_after_truncation(limit),
        )
        for limit in limits
    ]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted(
        collect_sorted_rows(compute_length_quantiles(histogram, probabilities))
    ) == list(zip(probabilities, quantiles))


def test_empty_input(spark):
    histogram = compute_token_length_histogram(
        documents(spark, []), BytePairCodec.load(spark, TOKENIZER_FILES[0])
    )
    assert (
        collect_sorted_rows(histogram)
        == collect_sorted_rows(compute_truncation_totals(histogram, [8]))
        == []
    )
