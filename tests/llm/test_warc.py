import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType

from churnlake.llm.warc import archive_pages, build_page_index, read_warc, write_warc
from churnlake.llm.warc_format import (
    CorruptArchiveError,
    gzip_member,
    read_records,
    read_split,
    record_bytes,
)
from churnlake.llm.warc_source import WarcReader
from churnlake.sources.small_tables import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic records, including one whose content block looks like another WARC record.
RANDOM_BYTES = random.Random(0).randbytes(200_000)
BLOCKS = [b"", b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", RANDOM_BYTES]
HEADERS = [
    [("WARC-Type", "warcinfo")],
    [("WARC-Type", "resource"), ("WARC-Target-URI", "http://a.example/")],
    [("WARC-Type", "response"), ("warc-target-uri", "https://b.example/")],
]
RECORDS = list(map(record_bytes, HEADERS, BLOCKS))
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(map(gzip_member, RECORDS)),
}


def reference_index(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        canonical_id = max(
            duplicate_ids, key=lambda other_id: -1 if other_id is None else other_id
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return rows


@pytest.mark.parametrize("name", LAYOUTS)
def test_reads_or_skips_blocks_and_detects_truncation(name):
    def parse_records(data: bytes):
        return read_records(io.BufferedReader(io.BytesIO(data)))

    assert [record.read() for record in parse_records(LAYOUTS[name])] == BLOCKS
    assert len(list(parse_records(LAYOUTS[name]))) == len(BLOCKS)
    with pytest.raises(CorruptArchiveError):
        list(parse_records(LAYOUTS[name][:-100]))


def read_blocks_from_splits(data: bytes, split_offsets) -> list[bytes]:
    splits = zip([0, *split_offsets], [*split_offsets, len(data)])
    return [
        record.read()
        for split in splits
        for record in read_split(io.BytesIO(data), *split)
    ]


@pytest.mark.parametrize("member", [bytes, gzip.compress, gzip_member])
def test_reads_each_record_once_regardless_of_split_boundaries(member):
    blocks = [
        b"",
        b"WARC/1.1\r",
        b"\x1f\x8b\x08" + RANDOM_BYTES[:99],
        b"\r\n\r\n",
        RANDOM_BYTES,
        b"last",
    ]
    data = b"".join(member(record_bytes(HEADERS[1], block)) for block in blocks)
    for offset in range(1, 800):
        assert read_blocks_from_splits(data, [offset]) == blocks
    for split_size in (997, 65_536, 70_001):
        assert (
            read_blocks_from_splits(data, range(split_size, len(data), split_size))
            == blocks
        )
    assert [
        record.read() for record in read_split(io.BytesIO(data), 2_000, len(data))
    ] == [b"last"]


def test_single_member_gzip_file_is_read_by_first_split():
    assert read_blocks_from_splits(LAYOUTS["whole.warc.gz"], [50, 100_000]) == BLOCKS


@pytest.mark.parametrize("member", [bytes, lambda record: gzip.compress(record, 0)])
def test_split_inside_nested_archive_raises_instead_of_adding_records(member):
    nested_archive = member(RECORDS[0]) * 20
    data = member(record_bytes(HEADERS[1], nested_archive))
    assert read_blocks_from_splits(data, []) == [nested_archive]
    with pytest.raises(CorruptArchiveError):
        list(read_split(io.BytesIO(data), 0, len(data) // 2))


def test_large_file_is_split_across_partitions_with_header_filter_pushdown(
    spark, tmp_path
):
    def build_record(n: int) -> bytes:
        headers = [("WARC-Concurrent-To", "<a>"), ("WARC-Concurrent-To", f"<{n}>")]
        return record_bytes(
            [("WARC-IP-Address", f"192.0.2.{n % 2}"), *headers], RANDOM_BYTES[:n]
        )

    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(build_record(n)) for n in range(200))
    )
    columns = [
        "content_length",
        "warc_ip_address",
        "warc_concurrent_to",
        "absent",
        "payload",
    ]
    result_df = read_warc(
        spark, str(tmp_path), columns, "warc_ip_address = '192.0.2.1'", 10_000
    )
    assert collect_sorted_rows(result_df) == [
        (n, "192.0.2.1", f"<a>, <{n}>", None, RANDOM_BYTES[:n])
        for n in range(1, 200, 2)
    ]
    assert len(set(result_df.selectExpr("spark_partition_id()").collect())) > 2
    filters = [
        EqualTo(("warc_ip_address",), "192.0.2.1"),
        EqualTo(("http_headers",), ""),
    ]
    assert (
        WarcReader(str(tmp_path), StructType(), 1, 1).pushFilters(filters)
        == filters[1:]
    )


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["sized.warc.gz"]) == LAYOUTS["plain.warc"]


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    archive_dir.mkdir()
    for name, data in {**LAYOUTS, ".draft.warc": b"?", "notes.txt": b"?"}.items():
        (archive_dir / name).write_bytes(data)
    warc_df = read_warc(
        spark, str(archive_dir), ["record_type", "target_uri", "content_length"]
    )
    reference_df = create_local_dataframe(spark, warc_df.collect(), warc_df.schema)
    for condition in [
        "record_type IN ('resource', 'warcinfo') AND content_length < 100",
        "NOT target_uri LIKE 'https%'",
        "target_uri IS NULL",
        "NOT target_uri <=> 'http://a.example/' AND length(record_type) = 8",
        "target_uri NOT IN ('x', NULL)",
        "true",
    ]:
        pushdown_df = read_warc(spark, str(archive_dir), warc_df.columns, condition)
        expected = collect_sorted_rows(reference_df.filter(condition))
        assert (
            collect_sorted_rows(pushdown_df)
            == collect_sorted_rows(warc_df.filter(condition))
            == expected
        ), condition
    recombined_df = warc_df.filter("content_length = 0").union(
        warc_df.filter("content_length > 0")
    )
    assert collect_sorted_rows(recombined_df.union(warc_df)) == collect_sorted_rows(
        reference_df.union(reference_df)
    )
    assert reference_df.count() == len(LAYOUTS) * len(RECORDS)


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    # The response's compressed payload is deliberately corrupted.
    corrupted_member = bytearray(gzip_member(RECORDS[2]))
    corrupted_member[20_000:-8] = b"\xff" * len(corrupted_member[20_000:-8])
    (tmp_path / "a.warc.gz").write_bytes(corrupted_member + gzip_member(RECORDS[1]))
    condition = "record_type != 'response'"
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), where=condition), "payload"
    ) == [(BLOCKS[1],)]
    warc_df = spark.read.format("warc").load(str(tmp_path))
    assert collect_sorted_rows(warc_df.filter(condition), "payload") == [(BLOCKS[1],)]
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_files_are_rolled_and_packed_into_partitions(spark, tmp_path):
    records_df = spark.range(0, 40, 1, 1).selectExpr(
        "binary(sha2(bin(id), 512)) AS payload"
    )
    write_warc(records_df, str(tmp_path), file_bytes=500)
    files = sorted(map(str, tmp_path.iterdir()))
    partition_splits = [
        partition.value
        for partition in WarcReader(str(tmp_path), StructType(), 2_000, 1).partitions()
    ]
    assert 1 < len(partition_splits) < len(files)
    assert (
        sorted(split.path for splits in partition_splits for split in splits) == files
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), ["payload"])
    ) == collect_sorted_rows(records_df)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_revisit_bytes
):
    # Synthetic pages, including one whose URL attempts header injection.
    htmls = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        BLOCKS[1].decode(),
        "😀" * 500_000,
        *["<hr/>"] * 20,
    ]
    pages = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [
        pages[2],
        pages[3],
        (None, None, "<hr/>"),
        (99, "x\r\nWARC-Type: revisit", "own"),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, pages, PAGE_SCHEMA)
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes)
    rows = build_page_index(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_index(pages, min_revisit_bytes)
    )
    assert all(row.is_intact for row in rows)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(b"<hr/>") == 1


def test_empty_input(spark, tmp_path):
    archive_pages(create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert collect_sorted_rows(build_page_index(spark, str(tmp_path / "new"))) == []
