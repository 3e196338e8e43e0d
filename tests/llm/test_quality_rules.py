import math
from collections import Counter

import pytest

from churnlake.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.llm.test_substrings import reference_substring_dedup
from tests.support import get_executed_plan, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeat_words = len(tokens) - len(reference_substring_dedup([text], 5)[0])
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_ngrams(text: str) -> list:
    return [*words(text), *zip(words(text), words(text)[1:])]


def test_base_metrics_match_reference(spark):
    phrase = "v w x y z"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \na\r\na",
        "#1 <b> & 5% | $*",
        "a a a a a",
        "a " * 30_000,
    ]
    texts += [
        f"{phrase} {generate_text(0, n_filler_words)} {phrase}"
        for n_filler_words in (39, 40)
    ]
    texts += 2 * [generate_text(1, 5_000) + " " + generate_text(1, 700)]
    docs = corpus.with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    result_df = apply_quality_rules(docs, LikelihoodRatio([0.0]))
    assert "Python" not in get_executed_plan(result_df)
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert tuple(
            row[name] for name in BASE_METRIC_COLUMNS
        ) == reference_base_metrics(row.text)
        assert row.kept == (not row.base_failed) and corpus.has_clashing_columns(row)


def test_score_is_mean_ngram_log_ratio(spark):
    trusted_texts = ["the cat sat", "the dog sat"]
    raw_texts = [*trusted_texts, "buy buy buy now", "the"]
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted_texts, raw_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    model = LikelihoodRatio.fit(
        documents(spark, trusted_texts), documents(spark, raw_texts), smoothing=0.5
    )
    for row in apply_quality_rules(documents(spark, raw_texts), model).collect():
        log_ratios = [
            math.log((trusted_counts[ngram] + 0.5) / (raw_counts[ngram] * scale + 0.5))
            for ngram in extract_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_rejects_text_dissimilar_to_trusted_corpus(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(400)]
    # Deliberately corrupted text that still passes the base rules.
    corrupted_texts = [
        " | ".join(words(generate_text(-seed, 150))) for seed in range(1, 40)
    ]
    docs = documents(spark, clean_texts + corrupted_texts)
    model = LikelihoodRatio.fit(docs.filter("doc_id < 200"), docs)
    actual = collect_sorted_rows(
        apply_quality_rules(docs, model), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        (n, False, n < len(clean_texts))
        for n in range(len(clean_texts + corrupted_texts))
    ]


def test_only_base_rules_apply_when_trusted_corpus_is_empty(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [generate_text(0, 20), "short"])
    model = LikelihoodRatio.fit(empty_df, docs)
    assert collect_sorted_rows(apply_quality_rules(docs, model), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
    assert collect_sorted_rows(apply_quality_rules(empty_df, model)) == []
