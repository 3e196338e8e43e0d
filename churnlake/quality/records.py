"""Record-level quality checks for rejected, duplicate and inconsistent customer rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.errors import validate_row_count
from churnlake.functions.fingerprints import fingerprint
from churnlake.functions.numbers import finite_or_null
from churnlake.functions.text import normalize_text
from churnlake.operators.curation import feature, rejection_reason, to_curated
from churnlake.operators.lookup import LookupTable
from churnlake.plans.lake import Lake
from churnlake.plans.layers import write_curated
from churnlake.schemas import ADD_ON_COLUMNS, SOURCE_COLUMNS
from churnlake.sources.catalog import Table
from churnlake.sources.scratch import materialize

# Unicode hyphens, dashes and the minus sign, which text editors substitute for "-".
DASHES = "".join(map(chr, [*range(0x2010, 0x2016), 0x2212]))


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that fail the quality rules, with a `reason` column."""
    return raw_df.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def curate_with_quarantine(lake: Lake, raw_df: DataFrame) -> Table:
    """Load the curated table, quarantine the rejected rows, and return the quarantine table.

    Raises if the combined row count of the two tables differs from the input row count.
    """
    curated_table = write_curated(lake, to_curated(raw_df))
    quarantine_table = lake.table("curated", "customers_quarantine")
    # Rejected rows are sparse, so rebalance to avoid writing a small file per input split.
    quarantine_table.replace(rejected_rows(raw_df).hint("rebalance"))
    written_df = curated_table.read().select().union(quarantine_table.read().select())
    validate_row_count(
        "the curated and quarantine tables", raw_df.count(), written_df.count()
    )
    return quarantine_table


def find_duplicate_customers(curated_df: DataFrame) -> DataFrame:
    """Find duplicate customer ids, distinguishing exact duplicates from conflicting versions."""
    versions_df = curated_df.groupBy(
        "customerid", "contract", feature("label"), *fingerprint(SOURCE_COLUMNS)
    ).count()
    return (
        versions_df.groupBy("customerid")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.count_distinct(F.struct("contract")).alias("contract_count"),
            (F.min("label") != F.max("label")).alias("label_conflict"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_id_variants(curated_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Find ids that differ from each other only in case, surrounding whitespace or dash character.

    Merges match ids exactly, so an update with a variant id inserts a second customer instead of
    updating the first. `plain_id` is the normalized id shared by an account's variants.
    """
    combined_df = curated_df.select(
        "customerid", F.lit(False).alias("is_update")
    ).unionByName(updates_df.select("customerid", F.lit(True).alias("is_update")))
    counts_df = combined_df.groupBy("customerid").agg(
        F.count_if(~combined_df.is_update).alias("curated_rows"),
        F.count_if(combined_df.is_update).alias("update_rows"),
    )
    normalized_id = normalize_text(F.translate("customerid", DASHES, "-" * len(DASHES)))
    variants_df = materialize(counts_df.select(normalized_id.alias("plain_id"), "*"))
    variant_counts_df = variants_df.groupBy("plain_id").agg(
        F.count("*").alias("spelling_count")
    )
    multi_variant_df = materialize(
        variant_counts_df.filter(F.col("spelling_count") > 1)
    )
    return LookupTable(multi_variant_df, ["plain_id"]).join(variants_df)


def find_consistency_violations(curated_df: DataFrame) -> DataFrame:
    """Return one row per curated row and violated consistency rule."""
    violations = [
        F.when(condition, name) for name, condition in _consistency_rules().items()
    ]
    return curated_df.select(
        "customerid",
        "contract",
        "tenure",
        F.explode(F.array(*violations)).alias("rule_name"),
    ).filter(F.col("rule_name").isNotNull())


def _consistency_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition."""
    tenure = F.col("tenure")
    monthly_charges = finite_or_null(F.col("monthlycharges"))
    total_charges = finite_or_null(F.col("totalcharges"))
    expected_total = tenure * monthly_charges
    is_billed = (tenure > 0) & (monthly_charges > 0) & (total_charges > 0)
    has_add_on = F.lit("Yes").isin(*map(F.col, ADD_ON_COLUMNS))
    return {
        "lines_without_phone": (F.col("phoneservice") == "No")
        & (F.col("multiplelines") == "Yes"),
        "addon_without_internet": (F.col("internetservice") == "No") & has_add_on,
        "negative_charge": (monthly_charges < 0) | (total_charges < 0),
        "unbilled_tenure": (tenure > 0) & (total_charges == 0),
        "total_mismatch": is_billed
        & ((total_charges < expected_total / 2) | (total_charges > expected_total * 2)),
    }
