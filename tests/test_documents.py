"""Tests for schemaless documents and document stores. All documents are synthetic."""

import json
import math
import random
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from churnlake.errors import RowCountMismatchError
from churnlake.functions.documents import (
    as_number,
    as_string,
    is_json_object,
    set_fields,
)
from churnlake.incremental.documents import repair_labels, upsert_documents
from churnlake.operators.documents import with_fields
from churnlake.plans import queries
from churnlake.plans.exports import export_documents
from churnlake.schemas import GOLD_SCHEMA
from churnlake.sources.document_store import JsonFolderStore, MongoStore, open_store
from churnlake.sources.small_tables import create_local_dataframe
from tests.odd_data import EDGE_CASE_DOCUMENTS
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    make_gold_df,
    collect_sorted_rows,
    run_sql_to_pandas,
)


def make_dump_df(spark, texts):
    rows = [(f"{index:024x}", text) for index, text in enumerate(texts)]
    return create_local_dataframe(spark, rows, "doc_id string, doc_json string")


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts():
    """Generate random JSON documents, some corrupted by deleting one character."""
    rng = random.Random(7)

    def generate_value(depth):
        random_string = "".join(rng.choices('a1 "\\{[,:\né😀', k=rng.randrange(4)))
        scalars = [
            random_string,
            "1",
            "true",
            None,
            True,
            -3,
            10**25,
            rng.random(),
            1e-300,
        ]
        return rng.choice(
            scalars
            + (
                [[generate_value(0), random_string], generate_document(0)]
                if depth
                else []
            )
        )

    def generate_document(depth):
        return {
            name: generate_value(depth)
            for name in rng.sample(["a", "A", " a", 'q"\\', "n", ""], 3)
        }

    valid_docs = [
        json.dumps(
            generate_document(1),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        for _ in range(1500)
    ]
    surrogate_free_docs = [text for text in valid_docs if "ud83d" not in text]
    corrupted_docs = [
        text[:pos] + text[pos + 1 :]
        for text in surrogate_free_docs
        for pos in [rng.randrange(len(text))]
    ]
    return [*EDGE_CASE_DOCUMENTS, '{"a": -1e999}', *valid_docs, *corrupted_docs]


def test_field_extraction_matches_json_parser(spark, texts):
    field_specs = {
        "text": ("a", as_string),
        "number": ("a", as_number),
        "upper": ("A", as_string),
    }
    actual_df = with_fields(make_dump_df(spark, texts), field_specs)

    def build_expected_row(text):
        lower, upper = ((parse_json_object(text) or {}).get(name) for name in "aA")
        number = float(lower) if type(lower) in (int, float) else None
        strings = [
            value if isinstance(value, str) else None for value in (lower, upper)
        ]
        return text, parse_json_object(text) is not None, strings[0], number, strings[1]

    assert_rows_equal(
        actual_df.select("doc_json", is_json_object(actual_df.doc_json), *field_specs),
        map(build_expected_row, texts),
    )


def test_set_fields_preserves_other_fields(spark, texts):
    objects_df = make_dump_df(
        spark, [text for text in texts if parse_json_object(text) is not None]
    )
    updated_json = set_fields(objects_df.doc_json, ["n"])
    parse_exact = partial(json.loads, parse_float=Decimal)
    for before, after in (
        objects_df.withColumn("n", F.lit(5)).select("doc_json", updated_json).collect()
    ):
        assert parse_exact(after) == {**parse_exact(before), "n": 5}


def test_label_repair_preserves_other_fields_verbatim_and_writes_one_id_per_line(
    spark, tmp_path
):
    other_fields = '"_id": 7,"big":12345678901234567.89,"deep":[1e-400, {"x":1e999}],"half":"\\ud83d,}"'
    store = JsonFolderStore(spark, str(tmp_path))
    store.restore(make_dump_df(spark, ['{"l\\u0061bel":"1",' + other_fields + "}"]))
    repair_labels(store)
    assert collect_sorted_rows(store.documents()) == [
        (f"{0:024x}", '{"label":1,' + other_fields + "}")
    ]
    for path in get_data_file_mtimes(str(tmp_path)):
        for line in path.read_text().splitlines():
            assert [name for name, _ in json.loads(line, object_pairs_hook=list)].count(
                "_id"
            ) == 1


def test_audit_counts_unparseable_documents(spark, tmp_path, caplog):
    store = JsonFolderStore(spark, str(tmp_path))
    store.restore(
        make_dump_df(spark, ["{}", "junk", '{"a":' + "[" * 2000 + "]" * 2000 + "}"])
    )
    assert store.audit() == (3, 2)
    assert "2 of 3 documents cannot be read" in caplog.text


def test_connector_preserves_nulls(spark, tmp_path):
    store = open_store(spark, "parquet", {"path": str(tmp_path)})
    store.replace(make_gold_df(spark, [{"label": None}]).select("customerid", "label"))
    assert collect_sorted_rows(store.documents(), "doc_json") == [
        ('{"customerid":"A","label":null}',)
    ]


def test_mongodb_connector_receives_expected_options_modes_and_rows(spark, monkeypatch):
    calls = []

    def capture_options(writer, **options):
        calls.append(options)
        return writer

    def capture_save(writer, mode):
        calls.append((mode, writer._df.first()))

    monkeypatch.setattr(DataFrameWriter, "options", capture_options)
    monkeypatch.setattr(DataFrameWriter, "save", capture_save)
    store = MongoStore(spark, {"collection": "churn"})
    gold_df = make_gold_df(spark, [{"label": None}])
    store.upsert(
        gold_df.withColumn("doc_id", F.lit("ab" * 12)), ["customerid", "label"]
    )
    store.replace(gold_df)

    options, (upsert_mode, upserted_row), _, (replace_mode, replacement_row) = calls
    assert options.items() >= {"collection": "churn", "operationType": "update"}.items()
    assert (upsert_mode, replace_mode) == ("append", "overwrite")
    expected_id = json.dumps({"$oid": "ab" * 12}, separators=",:")
    assert upserted_row.asDict() == {
        "_id": expected_id,
        "customerid": "A",
        "label": None,
    }
    assert (
        len(json.loads(replacement_row["_id"])["$oid"]) == 24
        and replacement_row[1:] == gold_df.first()
    )


def test_restore_preserves_ids_and_unparseable_documents(spark, tmp_path):
    store = JsonFolderStore(spark, str(tmp_path))
    store.restore(make_dump_df(spark, EDGE_CASE_DOCUMENTS))
    for (_, stored_text), text in zip(
        collect_sorted_rows(store.documents()), EDGE_CASE_DOCUMENTS, strict=True
    ):
        assert (
            stored_text == text
            if parse_json_object(text) is None
            else parse_json_object(stored_text) == parse_json_object(text)
        )
    lines = [
        line
        for path in get_data_file_mtimes(str(tmp_path))
        for line in path.read_text().splitlines()
    ]
    assert all("_id" in json.loads(line) for line in lines)


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_export_overwrites_collection_and_round_trips(spark, tmp_path, kind):
    store = open_store(spark, kind, {"path": str(tmp_path / "collection")})
    export_documents(make_gold_df(spark, [{"customerid": "old"}]), store)
    edge_cases = [
        {"customerid": " 007"},
        {"customerid": ""},
        {"totalcharges": math.nan},
        {"label": None},
    ]
    gold_df = make_gold_df(
        spark, [*edge_cases, *edge_cases, {"monthlycharges": -math.inf}]
    )
    assert export_documents(gold_df, store) == 9
    assert_rows_equal(store.read(GOLD_SCHEMA), gold_df.collect())
    assert store.documents().select("doc_id").distinct().count() == 9


def test_export_fails_on_row_count_mismatch(spark, tmp_path):
    class DeduplicatingStore(JsonFolderStore):
        def replace(self, df):
            super().replace(df.distinct())

    with pytest.raises(RowCountMismatchError, match="expected 2 rows, found 1"):
        export_documents(
            make_gold_df(spark, [{}, {}]), DeduplicatingStore(spark, str(tmp_path))
        )


def test_open_store_selects_backend_by_type(spark):
    assert isinstance(open_store(spark, "mongodb", {}), MongoStore)
    with pytest.raises(ValueError, match="path"):
        open_store(spark, "json", {})


def test_upsert_is_idempotent_and_preserves_ids_and_extra_fields(spark, tmp_path):
    store = JsonFolderStore(spark, str(tmp_path))
    existing_docs = [
        '{"customerid":"A","tenure":1,"tags":["x",{"y":2}]}',
        '{"customerid":"B"}',
        "junk",
    ]
    store.restore(make_dump_df(spark, existing_docs))
    updates_df = make_gold_df(
        spark, [{"tenure": 3}, {"tenure": 2}, {"customerid": "C"}]
    )

    result_df = upsert_documents(store, updates_df, order=["tenure"])
    assert collect_sorted_rows(result_df, "outcome") == [("inserted",), ("updated",)]
    docs_by_id = dict(store.documents().collect())
    updated_doc = json.loads(docs_by_id[f"{0:024x}"])
    assert (updated_doc["tenure"], updated_doc["tags"]) == (3, ["x", {"y": 2}])
    assert [docs_by_id[f"{index:024x}"] for index in (1, 2)] == existing_docs[1:]

    upsert_documents(store, updates_df, order=["tenure"])
    assert dict(store.documents().collect()) == docs_by_id


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_store_check_returns_counts_and_one_sample_document(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    documents_pdf = run_sql_to_pandas(
        data_dir,
        "SELECT label, (customerid, monthlycharges, cltv) AS sample FROM document_fields",
    )
    export_count = len(run_sql_to_pandas(data_dir, "SELECT line_no FROM export_texts"))
    (check_row,) = queries.document_store_check(spark, data_dir).collect()
    churned_count = (documents_pdf["label"] == 1).sum()
    assert check_row[:4] == (
        len(documents_pdf),
        export_count,
        len(documents_pdf) == export_count,
        churned_count,
    )
    assert check_row[4:] in set(documents_pdf["sample"])


def test_store_check_returns_no_sample_for_empty_collection(spark, empty_dir):
    check_df = queries.document_store_check(spark, empty_dir)
    assert collect_sorted_rows(check_df) == [(0, 0, True, 0, None, None, None)]
