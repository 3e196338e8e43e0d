"""Integration tests for the predefined queries and the pipeline on a realistic sample dataset."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from churnlake.llm import queries, sql
from churnlake.sources.scratch import materialize
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    reference_connected_components,
    words,
)
from tests.llm.test_bpe import library, reference_token_ids
from tests.llm.test_quality_classifier import junk
from tests.llm.test_quality_rules import BASE_METRIC_COLUMNS, reference_base_metrics
from tests.llm.test_simhash import find_near_duplicate_pairs, reference_fingerprint
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def read(data_dir: str, table_name: str, key_column: str) -> dict[int, dict]:
    rows = (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by(key_column)
        .to_pylist()
    )
    return {row[key_column]: row for row in rows}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: row["text"]
        for doc_id, row in read(sample_dir, "documents", "doc_id").items()
    }


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "embedding_near_duplicates", "repeated_passage_removal"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("pages", "embeddings", "documents"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").to_view(table)
        expected = connection.sql(getattr(sql, name.upper()))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def test_simhash_near_duplicates(spark, sample_dir, texts):
    doc_ids = list(texts)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    groups = reference_connected_components(
        len(doc_ids), find_near_duplicate_pairs(fingerprints)
    )
    assert collect_sorted_rows(queries.simhash_near_duplicates(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", doc_ids[group])
        for doc_id, fingerprint, group in zip(doc_ids, fingerprints, groups)
    ]


def test_bpe_round_trip(spark, sample_dir, texts):
    def build_expected_row(doc_id: int) -> tuple:
        token_ids = reference_token_ids(queries.TOKENIZER, texts[doc_id])
        decoded = library(queries.TOKENIZER).decode(
            token_ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4").tobytes()),
            sha256(decoded.encode()),
        )

    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == list(
        map(build_expected_row, texts)
    )


def test_language_identification_accuracy_on_held_out_set(spark, sample_dir):
    docs = read(sample_dir, "documents", "doc_id")
    rows = queries.language_identification(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in held_out]) > 0.97
    )


@pytest.mark.parametrize(
    "query", [queries.weak_label_quality, queries.quality_rule_verdicts]
)
def test_quality_predictions_agree_with_labels(spark, sample_dir, texts, query):
    rows_by_id = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert rows_by_id.keys() == texts.keys()
    labels = read(sample_dir, "labels", "doc_id").values()
    good_predictions, bad_predictions = (
        [rows_by_id[x["doc_id"]].kept for x in labels if x["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean(good_predictions) > 0.95 and np.mean(bad_predictions) < 0.2
    if query is queries.quality_rule_verdicts:
        assert all(
            rows_by_id[doc_id][1 : len(BASE_METRIC_COLUMNS) + 1]
            == reference_base_metrics(texts[doc_id])
            for doc_id in texts
        )


def test_each_pipeline_stage_produces_expected_output(spark):
    passage = generate_text("shared", 60)
    clean_texts = [generate_text(seed, 150) for seed in range(90)]
    texts = [
        *clean_texts,
        *(f"{generate_text(-n, 200)} {passage}" for n in (1, 2)),
        clean_texts[0],
        clean_texts[1].lower(),
    ]
    texts += [*map(junk, range(20)), *EDGE_CASE_TEXTS]
    sources = ["a", "b", "b", "b", None]
    rows = [(n, text, None, sources[n % 5], None) for n, text in enumerate(texts)]
    docs = corpus.with_conflicting_columns(
        create_local_dataframe(spark, [*rows, rows[5]], DOCUMENT_SCHEMA)
    )
    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())

    filtered, deduplicated, passages_removed, mixed, encoded = stage_outputs
    assert {row.doc_id for row in filtered if row.doc_id < 114} == set(range(94))
    assert sorted(row.doc_id for row in deduplicated if row.doc_id < 114) == list(
        range(92)
    )
    assert all(
        passage not in row.text and row.n_chars == len(row.text)
        for row in passages_removed
    )
    assert [row.text for row in sorted(passages_removed)[:90]] == clean_texts
    assert set(mixed) < set(passages_removed) and max(Counter(mixed).values()) == 3
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4")) for row in encoded
    )
    assert actual == Counter(
        (row.doc_id, *reference_token_ids(queries.TOKENIZER, row.text)) for row in mixed
    )
    assert all(map(corpus.has_clashing_columns, encoded))


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_local_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
