"""Row-level transformations between layers. They need no shuffle and also work on streams."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.numbers import read_as, to_amount_billed, to_double, to_int
from churnlake.functions.text import empty_to_null, to_indicator
from churnlake.schemas import GOLD_COLUMNS

# Maps each numeric column to the function that parses it from a string.
NUMERIC_PARSERS = {
    "seniorcitizen": to_int,
    "tenure": to_int,
    "monthlycharges": to_double,
    "totalcharges": to_amount_billed,
}

# Maps each binary feature to its curated source column and the value encoded as 1.
BINARY_FLAGS = {
    "gender_bin": ("gender", "Female"),
    "partner_bin": ("partner", "Yes"),
    "dependents_bin": ("dependents", "Yes"),
    "label": ("churn", "Yes"),
}


def lowercase_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(*map(str.lower, rows.columns))


def to_landing(rows: DataFrame) -> DataFrame:
    """Lowercase the column names and move `contract`, if present, to the end.

    Partition directories cannot distinguish an empty string from null, so an empty contract
    becomes null.
    """
    rows = lowercase_columns(rows)
    if "contract" not in rows.columns:
        return rows
    data_columns = [name for name in rows.columns if name != "contract"]
    return rows.select(
        *data_columns, empty_to_null(F.col("contract")).alias("contract")
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform string columns to a schema's names, order and types, followed by `contract`.

    Names are matched case-insensitively. Unparseable values and missing columns become null.
    """
    landing_df = select_columns_or_null(
        to_landing(rows), [*map(str.lower, schema.names), "contract"]
    )
    return landing_df.withColumns(
        {
            field.name.lower(): read_as(F.col(field.name.lower()), field.dataType)
            for field in schema
        }
    )


def to_curated(rows: DataFrame, validate: bool = True) -> DataFrame:
    """Parse the four numeric columns and, if `validate`, drop rows that fail a quality rule.

    Columns beyond the 21 of a customer record pass through. Rows are not deduplicated.
    """
    landing_df = to_landing(rows)
    if validate:
        landing_df = landing_df.filter(passes_quality_rules())
    return landing_df.withColumns(
        {name: parse(F.col(name)) for name, parse in NUMERIC_PARSERS.items()}
    )


def passes_quality_rules() -> Column:
    """Return whether a raw row has a customer ID and a tenure that parses to 0 or more."""
    return F.col("customerid").isNotNull() & (to_int(F.col("tenure")) >= 0).eqNullSafe(
        True
    )


def rejection_reason() -> Column:
    """Return the reason a raw row fails `passes_quality_rules`, or null if it passes."""
    tenure_months = to_int(F.col("tenure"))
    return (
        F.when(passes_quality_rules(), None)
        .when(F.col("customerid").isNull(), "null_customerid")
        .when(F.col("tenure").isNull(), "null_tenure")
        .when(tenure_months.isNull(), "unreadable_tenure")
        .otherwise("negative_tenure")
    )


def feature(name: str) -> Column:
    """Return the expression that derives a feature column from a curated row."""
    if name not in BINARY_FLAGS:
        return F.col(name)
    source_column, positive_value = BINARY_FLAGS[name]
    return to_indicator(F.col(source_column), positive_value).alias(name)


def to_gold(curated_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the ten feature columns from curated rows, followed by the columns in `keep`."""
    return curated_df.select(*map(feature, GOLD_COLUMNS), *keep)


def select_columns_or_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns case-insensitively, filling missing ones with string-typed nulls."""
    columns_by_name = {name.lower(): F.col(name) for name in rows.columns}
    null_column = F.lit(None).cast("string")
    return rows.select(
        *(
            columns_by_name.get(name.lower(), null_column).alias(name)
            for name in columns
        )
    )


def has_contract(contracts: Sequence[str | None]) -> Column:
    """Return an exact-match filter on `contract`. It enables partition pruning on layer tables."""
    is_match = F.col("contract").isin(
        [value for value in contracts if value is not None]
    )
    return is_match | F.col("contract").isNull() if None in contracts else is_match


def per_contract(values_by_contract: Mapping[str | None, int]) -> Column:
    """Look up the value mapped to the row's contract."""
    # Stored contracts are never empty, so the empty string is a safe sentinel for a null map key.
    map_keys = F.lit([contract or "" for contract in values_by_contract]).cast(
        "array<string>"
    )
    map_values = F.lit(list(values_by_contract.values())).cast("array<bigint>")
    return F.try_element_at(
        F.map_from_arrays(map_keys, map_values), F.ifnull("contract", F.lit(""))
    )
