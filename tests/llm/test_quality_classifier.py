import numpy as np
import pytest

from churnlake.llm.quality_classifier import QualityClassifier
from churnlake.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import collect_sorted_rows


def junk(seed: int) -> str:
    """Generate low-quality text by applying one of five corruptions, selected by the seed."""
    tokens = words(generate_text(seed, 60 + seed % 90))
    return [
        " ".join(f"{word}$$$" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(word for word in tokens[:4] for _ in range(30)),
        "\n".join([" ".join(tokens[:9])] * 12),
    ][seed % 5]


@pytest.fixture(scope="module")
def training_docs(spark):
    clean_texts = [generate_text(seed, 8 + seed) for seed in range(400)]
    return documents(
        spark,
        [
            *clean_texts,
            *map(junk, range(80)),
            *EDGE_CASE_TEXTS,
            *[clean_texts[50]] * 200,
        ],
    )


@pytest.fixture(scope="module")
def classifier(training_docs):
    return QualityClassifier.fit(training_docs)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.6, 0.8])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.4, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_keeps_clean_text_and_drops_corrupted_text_on_unseen_data(spark, classifier):
    clean_texts = [
        generate_text(1_000 + n, 12 + n**3, variant)
        for n in range(30)
        for variant in corpus.SYLLABLES
    ]
    docs = documents(spark, [*clean_texts, *map(junk, range(1_000, 1_050))])
    assert collect_sorted_rows(classifier.keep_good(docs), "doc_id") == [
        (n,) for n in range(len(clean_texts))
    ]


def test_fit_is_independent_of_partitioning(training_docs):
    partitioned_dfs = (training_docs.coalesce(1), training_docs.repartition(7))
    first, second = (
        QualityClassifier.fit(docs, max_training_documents=150)
        for docs in partitioned_dfs
    )
    assert first.weights.any() and np.array_equal(first.weights, second.weights)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [generate_text(seed, 20 + 5 * seed) for seed in range(100)])
    assert QualityClassifier.fit(docs).keep_good(docs).count() == 100


def test_handles_edge_case_rows(spark, classifier):
    texts = 2 * EDGE_CASE_TEXTS
    docs = corpus.with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    rows = classifier.classify(docs).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        map(corpus.has_clashing_columns, rows)
    )
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert {(row.quality_score, row.kept) for row in rows if not words(row.text)} == {
        (0, False)
    }


def test_empty_training_set(spark):
    untrained = QualityClassifier.fit(documents(spark, []))
    assert collect_sorted_rows(untrained.classify(documents(spark, ["word"]))) == [
        (0, "word", 0.5, True)
    ]
    assert collect_sorted_rows(untrained.classify(documents(spark, []))) == []
