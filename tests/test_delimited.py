"""Tests for reading and writing delimited customer files and CSV exports."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.errors import LakeError
from churnlake.plans.exports import load_documents
from churnlake.plans.layers import load_workload
from churnlake.quality.source_files import find_malformed_lines, parse_records_by_header
from churnlake.schemas import GOLD_COLUMNS, SOURCE_COLUMNS
from churnlake.sources.delimited import (
    TextFiles,
    read_export,
    read_source,
    write_export,
    write_source,
)
from churnlake.sources.line_archive import (
    LINE_KEY_COLUMNS,
    read_lines,
    source_records,
    unpack_archive,
)
from churnlake.sources.small_tables import create_local_dataframe
from churnlake.streaming.arrivals import read_source_stream
from churnlake.streaming.logs import SourceIngest
from tests.odd_data import HEADER_LINE
from tests.support import (
    assert_rows_equal,
    make_customer,
    get_data_file_mtimes,
    make_gold_df,
    make_raw_df,
    collect_sorted_rows,
    session_settings,
)

# The deliberately corrupted strings in this module are synthetic test data.
EDGE_CASE_CHARS = list('aN\\\\""|| \t,#é\0\'')


def make_lines_df(spark, lines):
    rows = [(1, line_no, text) for line_no, text in enumerate(lines, start=1)]
    return create_local_dataframe(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )


def test_source_fields_are_mapped_by_position(spark, tmp_path):
    lines = [
        "any header",
        "1||a",
        '2|""|b',
        '3|\\N|"\\N"',
        "",
        " \t",
        "4| ",
        '5|"q|r"|"\\"\\\\"',
    ]
    (tmp_path / "customers.data").write_bytes(
        "\r\n".join([*lines, "any header"]).encode()
    )
    assert_rows_equal(
        read_source(spark, TextFiles(str(tmp_path))).select(*SOURCE_COLUMNS[:3]),
        [
            ("1", None, "a"),
            ("2", "", "b"),
            ("3", None, None),
            ("4", " ", None),
            ("5", "q|r", '"\\'),
            ("any header", None, None),
        ],
    )


# Covers blank first lines, a line with only a control character, and a very wide record.
EDGE_CASE_FILES = [["", "A", "B"], [" ", "", "\x1a", "C" + "|," * 21_000], ["only"], []]


@pytest.mark.parametrize("split_bytes", ["128m", "2000"])
def test_all_readers_treat_only_first_line_as_header(
    spark, lake, tmp_path, split_bytes
):
    (tmp_path / "files").mkdir()
    for index, lines in enumerate(EDGE_CASE_FILES):
        (tmp_path / "files" / str(index)).write_text(
            "".join(f"{line}\n" for line in lines)
        )
    files = TextFiles(str(tmp_path / "files"))
    expected = [("\x1a",), ("A",), ("B",), ("C",)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        unpacked_files = unpack_archive(
            read_lines(spark, files), str(tmp_path / "unpacked")
        )
        assert (
            collect_sorted_rows(read_source(spark, unpacked_files), "customerid")
            == expected
        )
        assert (
            collect_sorted_rows(load_workload(lake, files).read(), "customerid")
            == expected
        )
        streamed_df = SourceIngest(lake).run(read_source_stream(spark, files))
        assert collect_sorted_rows(streamed_df, "customerid") == expected
        assert load_documents(spark, files, lake.collection()) == len(expected)


def test_large_archived_file_is_unpacked_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("churnlake.sources.line_archive._LINES_PER_PART", 4)
    files = unpack_archive(
        make_lines_df(spark, ["header", *"abcdefghij"]), str(tmp_path / "files")
    )
    assert len(get_data_file_mtimes(files.path)) == 3
    assert collect_sorted_rows(read_source(spark, files), "customerid") == [
        (customer_id,) for customer_id in "abcdefghij"
    ]


def test_special_characters_round_trip_through_write_archive_and_unpack(
    spark, tmp_path
):
    rng = random.Random(5)
    records = [
        tuple(
            (
                None
                if (text := "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(5))))
                == "\\N"
                else text
            )
            for _ in SOURCE_COLUMNS
        )
        for _ in range(2000)
    ]
    files = write_source(make_raw_df(spark, records), str(tmp_path / "written"))
    lines_df = read_lines(spark, files)
    assert_rows_equal(read_source(spark, files), records)
    assert_rows_equal(source_records(lines_df).drop(*LINE_KEY_COLUMNS), records)
    assert_rows_equal(
        read_source(spark, unpack_archive(lines_df, str(tmp_path / "unpacked"))),
        records,
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(), min_size=20, max_size=40))
def test_text_round_trips_except_line_breaks_and_null_marker(
    spark, tmp_path_factory, ids
):
    source_dir = str(tmp_path_factory.mktemp("source"))
    files = write_source(
        make_raw_df(spark, [make_customer(text) for text in ids]), source_dir
    )
    normalized_ids = [
        text and text.replace("\r", " ").replace("\n", " ") for text in ids
    ]
    assert_rows_equal(
        read_source(spark, files),
        [make_customer(None if t == "\\N" else t) for t in normalized_ids],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.data": [f"line {n}" * (n % 3) for n in range(1, 400)],
        "b.data": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual_df = read_lines(spark, TextFiles(str(tmp_path)))
    expected = [
        (f"file:{tmp_path / name}", line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(actual_df, expected)


def test_line_with_malformed_quotes_is_one_record_and_is_quarantined(spark, tmp_path):
    malformed_lines = [
        '"open|b',
        '"closed"text|b',
        'in"side|b',
        '"escaped\\"|b',
        '"' + "x|" * 5000,
    ]
    lines_df = make_lines_df(
        spark, [HEADER_LINE, *malformed_lines, "|".join(make_customer("A"))]
    )
    assert (
        read_source(spark, unpack_archive(lines_df, str(tmp_path / "files"))).count()
        == 6
    )
    expected = [
        (1, line_no, "bad_quotes", None, text)
        for line_no, text in enumerate(malformed_lines, 2)
    ]
    assert_rows_equal(find_malformed_lines(lines_df), expected)


def test_header_mapping_handles_reordered_renamed_and_missing_columns(spark):
    lines_df = make_lines_df(
        spark, ['account|"SENIORCITIZEN"|gender|Dependents', 'A|1|"Fe|male"|Yes']
    )
    assert collect_sorted_rows(
        parse_records_by_header(lines_df, {"Account": "customerid"}),
        *SOURCE_COLUMNS[:6],
    ) == [("A", "Fe|male", "1", None, "Yes", None)]


@pytest.mark.parametrize(
    ("header", "line", "expected"),
    [
        ("Branch|account|gender", "Lima|A|Male", (None, "Male", None)),
        (
            HEADER_LINE.replace("Churn", "Branch"),
            "A|Male" + "|" * 19 + "Lima",
            ("A", "Male", None),
        ),
        (" ", "A|Male" + "|" * 19 + "Yes", ("A", "Male", "Yes")),
    ],
)
def test_column_missing_from_header_is_not_filled_from_another_column(
    spark, header, line, expected
):
    records_df = parse_records_by_header(make_lines_df(spark, [header, line]))
    assert collect_sorted_rows(records_df, "customerid", "gender", "churn") == [
        expected
    ]


def test_multiline_export_round_trips(spark, tmp_path):
    gold_df = make_gold_df(
        spark,
        [
            {"customerid": customer_id}
            for customer_id in ("A\nB", "C\rD", 'E"\r\n,F', "G")
        ],
    )
    write_export(gold_df, str(tmp_path))
    for path in (tmp_path, *get_data_file_mtimes(str(tmp_path))):
        assert_rows_equal(read_export(spark, TextFiles(str(path))), gold_df.collect())
    with pytest.raises(LakeError, match="span lines"):
        read_lines(spark, TextFiles(str(tmp_path)))
    assert not write_export(make_gold_df(spark, [{}]), str(tmp_path)).spans_lines(spark)


@pytest.mark.parametrize(("options", "file_count"), [({}, 1), ({"file_count": 3}, 3)])
def test_export_overwrites_previous_export(spark, tmp_path, options, file_count):
    write_export(
        make_gold_df(spark, [{"customerid": "old"}] * 10), str(tmp_path), file_count=5
    )
    gold_df = make_gold_df(spark, [{"customerid": f"{n:03d}"} for n in range(90)])
    files = write_export(gold_df, str(tmp_path), **options)
    headers = [
        path.read_text().splitlines()[0] for path in get_data_file_mtimes(str(tmp_path))
    ]
    assert headers == [",".join(GOLD_COLUMNS)] * file_count
    assert_rows_equal(read_export(spark, files), gold_df.collect())


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(LakeError, match="not from an earlier export"):
        write_export(make_gold_df(spark, [{}]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
