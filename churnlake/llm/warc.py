"""Write web pages to WARC archives with payload deduplication, and read WARC archives."""

import string
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.evaluation import evaluate_fields_once
from churnlake.llm.columns import text_as_binary
from churnlake.llm.warc_source import (
    COLUMN_TYPES,
    SPLIT_BYTES,
    WarcSource,
    build_schema_ddl,
)
from churnlake.operators.lookup import LookupTable
from churnlake.sources.scratch import materialize
from churnlake.sources.storage import Location

_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Profile URI that the WARC standard defines for identical-payload revisit records.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a WARC file or directory. A corrupt file fails the read with its path in the error.

    In addition to the standard columns, any header field can be selected by replacing `-` with `_`
    in its name; missing fields are null. Predicates in `where` on header columns are pushed down
    and evaluated before a record's block is read. Blocks are only decoded if `payload` or
    `http_headers` is selected.

    Files larger than `split_bytes` are split across tasks, unless compressed as a single gzip
    member. A split boundary inside an archive nested in a record fails the read instead of
    producing spurious records.
    """
    _register(spark)
    records = (
        spark.read.format(WarcSource.name())
        .schema(build_schema_ddl(columns))
        .option("min_partitions", spark.sparkContext.defaultParallelism)
        .option("split_bytes", split_bytes)
        .load(Location(spark, path).qualified())
    )
    # Spark reuses the last filters pushed to a loaded Python data source for all later scans, so
    # block pushdown of any filters the caller adds.
    return records.filter(where).select(evaluate_fields_once(F.struct("*")))


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = 128 << 20
) -> None:
    """Append WARC files to a directory from rows with any of the standard `read_warc` columns."""
    _register(records.sparkSession)
    writer = (
        records.write.format(WarcSource.name())
        .mode("append")
        .option("file_bytes", file_bytes)
    )
    writer.save(Location(records.sparkSession, output_dir).qualified())


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row from `page_id`, `url` and `html`, ignoring other columns.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    ID is written as the response, and the others as revisits that refer to it. Null HTML becomes an
    empty payload. A null URL or ID omits that header, and null IDs sort first. Duplicate rows are
    written once per occurrence.
    """
    payload = text_as_binary("html")
    content_hash = F.sha2(payload, 256)
    record_hash = F.md5(
        F.to_json(F.struct("page_id", "url", content_hash.alias("content")))
    )
    record_urn = F.regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.*)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(content_hash).alias("content"),
        record_urn.alias("record_id"),
    )
    digests = materialize(
        hashed_pages.withColumn("bytes", F.length("payload")).drop("url", "payload")
    )
    originals = materialize(
        digests.filter(F.col("bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("last"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("rows") > 1)
        .select("content", F.col("last.record_id").alias("original"))
    )
    is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    fields = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": F.col("record_id"),
        "date": F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "target_uri": F.col("url"),
        "refers_to": F.when(is_revisit, F.col("original")),
        "profile": F.when(is_revisit, _REVISIT_PROFILE),
        "payload_digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))),
        "content_type": F.lit("application/http; msgtype=response"),
        "other_headers": F.create_map(
            F.lit(_PAGE_ID_HEADER), F.col("page_id").cast("string")
        ),
        "http_headers": F.concat(
            F.lit(_HTTP_HEADERS), F.length("payload").cast("string")
        ),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    joined = LookupTable(originals, ["content"], skewed=digests).join_by_shuffle(
        hashed_pages, "left"
    )
    write_warc(
        joined.select(*(value.alias(name) for name, value in fields.items())),
        output_dir,
    )


def build_page_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Index the archives written by `archive_pages`, resolving each revisit to its response.

    Returns one row per record: `page_id`, `payload_bytes` and `payload_digest` (both computed from
    the stored payload), `record_type`, `refers_to` (the response's page ID, for a revisit), `url`,
    and `is_intact` (whether the header digest matches the payload). The resolved columns are null
    for a revisit whose response is missing.
    """
    header_columns = "record_type record_id refers_to target_uri payload_digest other_headers".split()
    common_columns = [
        F.col("other_headers")[_PAGE_ID_HEADER.lower()]
        .try_cast("bigint")
        .alias("page_id"),
        "record_type",
        F.col("target_uri").alias("url"),
        F.col("payload_digest").alias("stated_digest"),
    ]
    responses = materialize(
        read_warc(
            spark, archive_dir, [*header_columns, "payload"], "record_type = 'response'"
        ).select(
            *common_columns,
            "record_id",
            F.length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
        )
    )
    revisits = materialize(
        read_warc(spark, archive_dir, header_columns, "record_type = 'revisit'").select(
            *common_columns, F.col("refers_to").alias("record_id")
        )
    )
    referenced_responses = materialize(
        responses.select(
            "record_id",
            F.col("page_id").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        )
        .distinct()
        .join(revisits.select("record_id").distinct(), "record_id")
    )
    resolved = LookupTable(referenced_responses, ["record_id"]).join_by_shuffle(
        revisits, "left"
    )
    is_intact = F.col("stated_digest") == F.concat(F.lit("sha1:"), "payload_digest")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        is_intact.alias("is_intact"),
    )


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, the encoding used in WARC headers."""
    digest = F.sha1(data)
    # Every 10 hex digits convert to 8 base32 digits.
    parts = (
        F.lpad(F.conv(digest.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*parts), digits, string.ascii_uppercase + "234567")


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
