"""Storage formats for the data lake layers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StorageFormat:
    """A Spark data source and its read/write options."""

    source: str
    options: Mapping[str, str]


PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Customer file dialect: pipe-delimited, \N for null, "" for the empty string.
PIPE_DIALECT = {"sep": "|", "nullValue": "\\N", **PRESERVE_WHITESPACE_OPTIONS}
# Line separator for files written by this library; carriage returns in them are treated as data.
LINE_FEED = "\n"

# Without a header line, a file's first value would lose a leading byte order mark.
PIPE_TEXT = StorageFormat(
    "csv", {**PIPE_DIALECT, "lineSep": LINE_FEED, "header": "true"}
)
PARQUET = StorageFormat("parquet", {"compression": "snappy"})

# Spark 4 ships this class, but only the optional spark-avro package registers its short name.
_BUNDLED_AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def avro(spark: SparkSession) -> StorageFormat:
    """Return the Snappy-compressed Avro format, whether or not spark-avro is installed."""
    options = {"compression": "snappy"}
    try:
        spark.read.format("avro").schema("probe string").load([])
    except AnalysisException:
        return StorageFormat(_BUNDLED_AVRO, options)
    return StorageFormat("avro", options)
