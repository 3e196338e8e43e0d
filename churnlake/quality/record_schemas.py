"""Per-field validation of raw rows against proposed Avro record schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.documents import STRICT_JSON_OPTIONS, is_json_object
from churnlake.functions.numbers import to_double, to_int

# The Avro types whose values can fail to parse.
_PARSERS_BY_TYPE = {"int": to_int, "double": to_double}


def extract_schema_fields(schemas_df: DataFrame) -> DataFrame:
    """Return one row per field of each `schema_json`, skipping any that is not a record schema."""
    json_schema = "type string, fields array<struct<name: string, type: string>>"
    avro_schema = F.from_json("schema_json", json_schema, STRICT_JSON_OPTIONS)
    fields_df = schemas_df.filter(
        is_json_object(F.col("schema_json")) & (avro_schema["type"] == "record")
    ).select(
        "schema_id", F.posexplode(avro_schema["fields"]).alias("position", "field")
    )
    declared_type = F.col("field.type")
    union_types = F.transform(
        F.from_json(declared_type, "array<string>"), _parse_avro_type_name
    )
    type_names = F.coalesce(union_types, F.array(_parse_avro_type_name(declared_type)))
    value_types = F.coalesce(
        F.array_remove(F.array_compact(union_types), "null"), type_names
    )
    return fields_df.select(
        "schema_id",
        (F.col("position") + 1).alias("field_no"),
        F.col("field.name").alias("field_name"),
        F.get(value_types, 0).alias("field_type"),
        F.array_contains(type_names, "null").eqNullSafe(True).alias("nullable"),
    )


def _parse_avro_type_name(declared: Column) -> Column:
    """Extract the Avro type name from a plain name or an object with a "type" key."""
    return F.when(
        declared.startswith("{"), F.get_json_object(declared, "$.type")
    ).otherwise(declared)


def count_schema_violations(raw_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Count nullability and type violations per schema and field.

    The rows are scanned once for all schemas, and each column is parsed only as the types that
    the schemas declare for it.
    """
    fields_df = extract_schema_fields(schemas_df)
    column_name = F.lower("field_name")
    column_exists = column_name.isin(raw_df.columns).eqNullSafe(True)
    # The collect below returns at most one row per column and parser.
    typed_fields_df = fields_df.filter(
        column_exists & F.col("field_type").isin(*_PARSERS_BY_TYPE)
    ).select(column_name, "field_type")
    parse_failures = {
        f"{name}:{field_type}": F.col(name).isNotNull()
        & _PARSERS_BY_TYPE[field_type](F.col(name)).isNull()
        for name, field_type in typed_fields_df.distinct().collect()
    }
    counts_df = raw_df.agg(
        F.struct(
            F.count("*").alias("rows"),
            _count_by_condition(
                {name: F.col(name).isNull() for name in raw_df.columns}
            ).alias("nulls"),
            _count_by_condition(parse_failures).alias("unreadable"),
        )
    )
    null_count = F.coalesce(
        F.try_element_at("counts.nulls", column_name), "counts.rows"
    )
    parse_failure_count = F.try_element_at(
        "counts.unreadable", F.concat(column_name, F.lit(":"), "field_type")
    )
    return fields_df.withColumn("counts", counts_df.scalar()).select(
        *fields_df.columns,
        column_exists.alias("column_found"),
        F.when(F.col("nullable"), 0).otherwise(null_count).alias("null_violations"),
        F.coalesce(parse_failure_count, F.lit(0)).alias("type_violations"),
    )


def _count_by_condition(conditions: dict[str, Column]) -> Column:
    """Build a map from each condition name to its matching row count."""
    counts = F.array(*map(F.count_if, conditions.values()))
    return F.map_from_arrays(F.lit(list(conditions)), counts).cast(
        "map<string, bigint>"
    )
