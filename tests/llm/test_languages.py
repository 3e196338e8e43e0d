from collections import Counter

import numpy as np
import pytest

from churnlake.llm.languages import MAX_CENTROIDS, LanguageModel
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows, session_settings

SCHEMA = "text string, lang string"
# The synthetic language "mixed" is written in two scripts.
LANGUAGE_LABELS = {"north": "north", "south": "mixed", "east": "mixed"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 3 + 2 * n, variant), LANGUAGE_LABELS[variant])
        for n in range(80)
        for variant in LANGUAGE_LABELS
    ]
    rows += [rows[0]] * 300 + [
        (generate_text(0, 50), None),
        (None, "north"),
        ("123", "digits"),
    ]
    return LanguageModel.fit(
        create_local_dataframe(spark, rows, SCHEMA), max_texts_per_language=60
    )


def test_identifies_language_of_unseen_texts(spark, model):
    variants = [variant for _ in range(20) for variant in LANGUAGE_LABELS]
    docs = documents(
        spark,
        [
            generate_text(-1 - n, 6 + n * n, variant)
            for n, variant in enumerate(variants)
        ],
    )
    expected = [(n, LANGUAGE_LABELS[variant]) for n, variant in enumerate(variants)]
    assert collect_sorted_rows(model.identify(docs), "doc_id", "language") == expected
    assert Counter(model.languages).keys() == {"north", "mixed"}
    assert Counter(model.languages)["mixed"] > 1


def test_centroids_are_independent_of_arrow_batch_size(spark):
    docs = create_local_dataframe(
        spark, [(generate_text(n, 20 + n), "north") for n in range(40)], SCHEMA
    )
    baseline_model = LanguageModel.fit(docs)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        batched_model = LanguageModel.fit(docs.repartition(3))
    assert baseline_model.centroids.any() and np.array_equal(
        baseline_model.centroids, batched_model.centroids
    )


def test_unknown_languages_are_rejected(spark, model):
    # Synthetic words in an unseen script and in a known script.
    docs = documents(
        spark, ["αβγ δεζη θικλ μνξο πρστ", "kupi mubak jixo vupuk fimba zukop bajmu"]
    )
    for row in model.identify(docs).collect():
        assert (row.language, row.rejected) == ("und", True)
        assert row.nearest_language in model.languages


def test_handles_edge_case_rows(spark, model):
    texts = 2 * [*EDGE_CASE_TEXTS, "12 + 3!", "́", "ß"]
    docs = corpus.with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    rows = model.identify(docs).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.nearest_language != "und"
        ) == has_letter and 0 <= row.score <= has_letter
        assert corpus.has_clashing_columns(row, but=["score"])


def test_empty_training_set(spark):
    untrained = LanguageModel.fit(create_local_dataframe(spark, [], SCHEMA))
    actual = collect_sorted_rows(untrained.identify(documents(spark, ["word"])))
    assert actual == [(0, "word", "und", "und", 0.0, True)]
    assert collect_sorted_rows(untrained.identify(documents(spark, []))) == []


def test_fit_raises_on_too_many_languages(spark):
    rows = [("word", f"language {n}") for n in range(MAX_CENTROIDS)]
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(create_local_dataframe(spark, rows, SCHEMA))
