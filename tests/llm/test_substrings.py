import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.llm import substrings
from churnlake.llm.fm_index import END, FMIndex
from churnlake.llm.substrings import (
    SubstringDedupConfig,
    remove_repeated_passages,
    clean_repeated_passages,
)
from churnlake.llm.wavelet_tree import WaveletTree
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=5
)


def reference_substring_dedup(texts, window: int) -> list[list[str]]:
    tokens_by_doc = [words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(tokens[offset:] for offset in range(window))))
        for tokens in tokens_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokens_by_doc, ngrams_by_doc):
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, config: SubstringDedupConfig) -> None:
    rows = sorted(remove_repeated_passages(documents(spark, texts), config).collect())
    assert [words(row.text) for row in rows] == reference_substring_dedup(
        texts, config.window_words
    )
    for row, text in zip(rows, texts):
        assert row.n_words == len(words(text)) == len(words(row.text)) + row.n_removed
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)


def test_wavelet_tree_computes_ranks_and_compresses_skewed_input():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 200)
    positions = rng.integers(0, len(symbols) + 1, (1, 200))
    expected = [
        np.sum(symbols < s) + np.sum(symbols[:p] == s)
        for s, p in zip(query_symbols, positions[0])
    ]
    assert tree.sorted_positions(query_symbols, positions).tolist() == [expected]
    assert 8 * tree.bits.nbytes < len(symbols) * np.log2(symbols.max())


@settings(deadline=None, max_examples=150)
@given(indexed=TEXTS_STRATEGY, streamed=TEXTS_STRATEGY, occurrences=st.integers(1, 2))
def test_matching_statistics_match_brute_force(indexed, streamed, occurrences):
    indexed = [*indexed, [1, 2, 3]]
    substring_counts = Counter(
        tuple(text[a:b])
        for text in indexed
        for b in range(len(text) + 1)
        for a in range(b)
    )
    expected = [
        sum(
            substring_counts[tuple(text[a:b])] >= occurrences
            for b in range(a + 1, len(text) + 1)
        )
        for text in streamed
        for a in range(len(text) + 1)
    ]
    indexed_symbols, query_symbols = (
        np.hstack([[*text, END] for text in texts]) for texts in (indexed, streamed)
    )
    assert (
        FMIndex(indexed_symbols)
        .matching_statistics(query_symbols, occurrences)
        .tolist()
        == expected
    )


def test_removes_all_occurrences_of_repeated_passages_meeting_min_length(spark):
    passage = generate_text("passage", 35)
    short_passage = generate_text("short", 34)
    long_passage = generate_text("long", 9_000)
    texts = [
        *(
            f"{generate_text(n, 30 * n)} u{n} {passage} v{n} {short_passage} w{n}"
            for n in range(4)
        ),
        passage.replace(" ", " \t\n"),
        passage.upper(),
        f"{generate_text('twice', 40)} between {generate_text('twice', 40)}",
        *("same " * count for count in (34, 35, 2_000)),
        "only " * 35,
        "again " * 36,
        long_passage,
        f"a new start {long_passage}",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, SubstringDedupConfig())


@pytest.mark.parametrize("window, anchor", [(1, 16), (7, 3), (12, 12)])
def test_repetitive_random_text_matches_brute_force(spark, window, anchor):
    rng = random.Random(window)
    vocabulary = ["a", "b", "long-prefix-1-long-suffix", "long-prefix-2-long-suffix"]
    texts = [
        " ".join(rng.choices(vocabulary, [6, 6, 1, 1], k=rng.randrange(80)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, "unique"],
        SubstringDedupConfig(window, anchor, 16, (2_000, 2_000)),
    )


def test_skewed_shard_is_repartitioned(spark, monkeypatch, without_broadcasts):
    template = words(generate_text("template", 90))
    rng = random.Random(0)
    level_configs = []
    texts = [
        " ".join(
            f"edit{rng.randrange(2)}" if rng.random() < 0.03 else word
            for word in template
        )
        for _ in range(80)
    ]
    original_passages = substrings._passages
    monkeypatch.setattr(
        substrings,
        "_passages",
        lambda *args: level_configs.append(args[1]) or original_passages(*args),
    )
    assert_matches_brute_force(
        spark, texts, SubstringDedupConfig(block_words=64, shard_words=(500, 500))
    )
    assert [config.block_words for config in level_configs] == [64, 1]


def test_handles_edge_case_ids_and_preserves_columns_and_whitespace(spark):
    texts = [
        "\n keep  this\tx y z and\nthat ",
        "x y z",
        "p q r",
        "p q r",
        "s t u",
        None,
        "k x y z",
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, texts, [None, None, 1, 1, 1, 2, 3])
    )
    result_df = clean_repeated_passages(docs, SubstringDedupConfig(window_words=3))
    assert result_df.columns == docs.columns
    rows = result_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        [(None, "\n keep  this\tand\nthat "), (1, "s t u"), (2, None), (3, "k ")]
    )
    assert all(map(corpus.has_clashing_columns, rows))


def test_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []
