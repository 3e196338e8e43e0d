"""Document collections backed by a JSON Lines folder or any store with a Spark connector.

For schemaless access, a collection is exposed as rows of `doc_id` (the store's key) and `doc_json`
(the document without that key).
"""

import logging
import secrets
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.documents import ROW_JSON_OPTIONS, is_json_object, set_fields
from churnlake.functions.evaluation import evaluate_fields_once
from churnlake.sources.json_lines import (
    KEY_FIELD,
    JsonLinesFolder,
    decode_document_line,
    keyless_line,
    object_line,
    encode_document_line,
)

log = logging.getLogger(__name__)


def generate_document_key() -> Column:
    """Generate a unique 24-digit hex key per row. A random prefix avoids collisions across calls."""
    row_id_hex = F.lower(F.hex(F.monotonically_increasing_id()))
    return F.concat(F.lit(secrets.token_hex(4)), F.lpad(row_id_hex, 16, "0"))


class DocumentStore(ABC):
    """A document collection written by export jobs and read by validation checks."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the collection with one new document per row."""

    @abstractmethod
    def upsert(self, rows: DataFrame, columns: Sequence[str]) -> None:
        """Upsert `columns` as fields of the document identified by each row's `doc_id`.

        `doc_json` is the document's current content, or null if none of it needs to be preserved.
        """

    @abstractmethod
    def read(self, schema: StructType) -> DataFrame:
        """Read the documents as typed rows, without the store's key."""

    @abstractmethod
    def documents(self) -> DataFrame:
        """Return the documents as `doc_id` and `doc_json` columns."""

    def count(self) -> int:
        return self.documents().count()

    def audit(self) -> tuple[int, int]:
        """Return the total document count and the number that are not valid JSON objects.

        Jobs never match or update malformed documents, so a warning is logged if there are any.
        """
        malformed_count = F.count_if(~is_json_object(F.col("doc_json")))
        total_count, malformed_count = (
            self.documents().agg(F.count("*"), malformed_count).first()
        )
        if malformed_count:
            log.warning(
                "%d of %d documents cannot be read as objects",
                malformed_count,
                total_count,
            )
        return total_count, malformed_count


class JsonFolderStore(DocumentStore):
    """A collection stored as a JSON Lines folder. An interrupted write leaves it unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lines = JsonLinesFolder(spark, folder)

    def replace(self, rows: DataFrame) -> None:
        documents_df = rows.select(
            F.to_json(F.struct("*"), ROW_JSON_OPTIONS).alias("doc_json")
        )
        encode_line = object_line if KEY_FIELD in rows.columns else keyless_line
        self._lines.replace(
            documents_df.select(
                encode_line(generate_document_key(), documents_df.doc_json)
            )
        )

    def restore(self, documents_df: DataFrame) -> None:
        """Overwrite the collection from a `doc_id`/`doc_json` dump, keeping malformed documents."""
        self._lines.replace(
            documents_df.select(
                encode_document_line(documents_df.doc_id, documents_df.doc_json)
            )
        )

    def upsert(self, rows: DataFrame, columns: Sequence[str]) -> None:
        existing_json = F.col("doc_json")
        updated_json = F.when(
            existing_json.isNull(), F.to_json(F.struct(*columns), ROW_JSON_OPTIONS)
        ).otherwise(set_fields(existing_json, columns))
        updates_df = rows.select("doc_id", updated_json.alias("doc_json"))
        self._lines.append(
            updates_df.select(object_line(updates_df.doc_id, updates_df.doc_json))
        )

    def read(self, schema: StructType) -> DataFrame:
        parsed_document = F.from_json("doc_json", schema, ROW_JSON_OPTIONS)
        return self.documents().select(evaluate_fields_once(parsed_document))

    def documents(self) -> DataFrame:
        return self.documents_with_lines().select("doc_id", "doc_json")

    def documents_with_lines(self) -> DataFrame:
        """Return the same columns as `documents`, plus each document's raw `line`."""
        return self._lines.read().withColumn(
            "doc_json", decode_document_line(F.col("line"))
        )

    def keep_only(self, documents_df: DataFrame) -> None:
        """Retain only the given `documents_with_lines` rows, copying their lines unparsed."""
        self._lines.replace(documents_df.select("line"))


class ConnectorStore(DocumentStore):
    """A collection accessed through a Spark data source, with `settings` passed as its options.

    `upsert` requires a source that treats an appended row as an update to the document with the
    same key. The source applies one schema to all documents, so missing fields are read as null.
    """

    def __init__(self, spark: SparkSession, kind: str, settings: Mapping[str, str]):
        self._spark = spark
        self._kind = kind
        self._settings = settings

    def replace(self, rows: DataFrame) -> None:
        # Generate keys here so a retried task overwrites its earlier writes instead of duplicating.
        self._write(
            rows.withColumn("doc_id", generate_document_key()),
            rows.columns,
            "overwrite",
        )

    def upsert(self, rows: DataFrame, columns: Sequence[str]) -> None:
        self._write(rows, columns, "append")

    def read(self, schema: StructType) -> DataFrame:
        return self._reader().schema(schema).load()

    def documents(self) -> DataFrame:
        stored_df = self._reader().load()
        if KEY_FIELD not in stored_df.columns:
            # The schema cannot be inferred from an empty collection.
            stored_df = self._reader().schema(f"{KEY_FIELD} string").load()
        payload = F.struct(
            *(F.col(f"`{name}`") for name in stored_df.columns if name != KEY_FIELD)
        )
        return stored_df.select(KEY_FIELD, F.to_json(payload, ROW_JSON_OPTIONS)).toDF(
            "doc_id", "doc_json"
        )

    def _key(self, doc_id: Column) -> Column:
        return doc_id

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format(self._kind).options(**self._settings)

    def _write(self, rows: DataFrame, columns: Sequence[str], mode: str) -> None:
        keyed_df = rows.select(self._key(F.col("doc_id")).alias(KEY_FIELD), *columns)
        keyed_df.write.format(self._kind).options(**self._settings).save(mode=mode)


class MongoStore(ConnectorStore):
    """A MongoDB collection, configured with `connection.uri`, `database` and `collection`."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, str]):
        defaults = {"operationType": "update", "convertJson": "objectOrArrayOnly"}
        super().__init__(spark, "mongodb", {**defaults, **settings})

    def _key(self, doc_id: Column) -> Column:
        """Encode the key as an ObjectId to match documents created by other writers."""
        return F.to_json(F.create_map(F.lit("$oid"), doc_id))


def open_store(
    spark: SparkSession, kind: str, settings: Mapping[str, str]
) -> DocumentStore:
    """Open a store by `kind`: 'json' (requires `path`), 'mongodb', or another Spark data source."""
    if kind == "json":
        if "path" not in settings:
            raise ValueError("a json store needs the setting 'path'")
        return JsonFolderStore(spark, settings["path"])
    if kind == "mongodb":
        return MongoStore(spark, settings)
    return ConnectorStore(spark, kind, settings)
