"""Convert Avro record schemas (.avsc files) to Spark schemas."""

import json
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from churnlake.sources.storage import Location

_PRIMITIVES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}


def read_record_schema(spark: SparkSession, path: str | None = None) -> StructType:
    """Read a schema from an .avsc file, defaulting to the bundled customer record schema."""
    if path is None:
        schema_json = (
            resources.files(__package__)
            .joinpath("customer_record.avsc")
            .read_text("utf-8")
        )
    else:
        schema_json = Location(spark, path).read_text()
    return parse_record_schema(schema_json)


def parse_record_schema(schema_json: str) -> StructType:
    """Parse an Avro record schema of primitive fields, each optionally in a union with null."""
    avro_schema = json.loads(schema_json)
    if not isinstance(avro_schema, dict) or avro_schema.get("type") != "record":
        raise ValueError("not an Avro record schema")
    return StructType(
        [_parse_field(field["name"], field["type"]) for field in avro_schema["fields"]]
    )


def _parse_field(name: str, avro_type: object) -> StructField:
    union_types = avro_type if isinstance(avro_type, list) else [avro_type]
    non_null_types = [member for member in union_types if member != "null"]
    if (
        len(non_null_types) != 1
        or not isinstance(non_null_types[0], str)
        or non_null_types[0] not in _PRIMITIVES
    ):
        raise ValueError(f"field {name} has the unsupported type {avro_type!r}")
    return StructField(
        name, _PRIMITIVES[non_null_types[0]], nullable="null" in union_types
    )
