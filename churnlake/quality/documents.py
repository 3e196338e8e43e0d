"""Quality checks for a document collection, represented as rows of doc_id and doc_json."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.documents import as_string, json_type, members
from churnlake.functions.text import empty_to_null
from churnlake.operators.documents import ID_FIELD, LABEL_FIELD, with_fields


def profile_document_fields(documents_df: DataFrame) -> DataFrame:
    """Return the count and share of documents for each top-level field and JSON type."""
    member = F.col("member")
    return (
        documents_df.select(F.explode_outer(members(F.col("doc_json"))).alias("member"))
        .filter(member.isNotNull())
        .groupBy(
            as_string(member["key"]).alias("field_name"),
            json_type(member["value"]).alias("json_type"),
        )
        .agg(F.count("*").alias("document_count"))
        .withColumn(
            "document_share",
            F.try_divide("document_count", documents_df.agg(F.count("*")).scalar()),
        )
    )


def diff_export_and_documents(
    export_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Return per-customer mismatches between the export and documents, which totals can hide."""
    store_df = with_fields(documents_df, {**ID_FIELD, **LABEL_FIELD})
    customer_id = empty_to_null(F.col("customerid")).alias("customerid")
    # Union both sides and aggregate once to avoid a join.
    combined_df = export_df.select(
        customer_id, "label", F.lit(False).alias("in_store")
    ).unionByName(store_df.select(customer_id, "label", F.lit(True).alias("in_store")))
    in_store = F.col("in_store")
    is_churned = F.col("label") == 1
    counts_df = combined_df.groupBy("customerid").agg(
        F.count_if(~in_store).alias("export_rows"),
        F.count_if(in_store).alias("store_rows"),
        F.count_if(~in_store & is_churned).alias("export_churned"),
        F.count_if(in_store & is_churned).alias("store_churned"),
    )
    status = (
        F.when(F.col("store_rows") == 0, "missing_in_store")
        .when(F.col("export_rows") == 0, "extra_in_store")
        .when(F.col("export_rows") != F.col("store_rows"), "count_differs")
        .when(F.col("export_churned") != F.col("store_churned"), "label_differs")
    )
    return counts_df.select(
        "customerid", status.alias("status"), *counts_df.columns[1:]
    ).filter(F.col("status").isNotNull())
