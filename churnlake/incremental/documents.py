"""Upserts and repairs for a document collection shared with other writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.errors import validate_row_count
from churnlake.functions.documents import as_boolean, as_string
from churnlake.functions.numbers import to_double
from churnlake.operators.documents import ID_FIELD, with_fields
from churnlake.operators.lookup import LookupTable
from churnlake.operators.winners import last_per_key
from churnlake.schemas import GOLD_COLUMNS
from churnlake.sources.document_store import DocumentStore, generate_document_key
from churnlake.sources.scratch import materialize


def upsert_documents(
    store: DocumentStore, records_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Upsert each customer's latest record, by `order`, into all documents with that customer ID.

    Matched documents keep their key and other fields; unmatched records are inserted as new
    documents. Returns the `doc_id` and `outcome` of each document written.
    """
    initial_count, _ = store.audit()
    valid_df = records_df.filter(F.col("customerid").isNotNull())
    latest_df = materialize(
        last_per_key(valid_df, ["customerid"], order).select(*GOLD_COLUMNS)
    )
    existing_df = with_fields(store.documents(), ID_FIELD)

    updated_df = materialize(LookupTable(latest_df, ["customerid"]).join(existing_df))
    unmatched_df = latest_df.join(
        updated_df.select("customerid").distinct(), "customerid", "left_anti"
    )
    # Materialize the generated keys so that the returned keys match the written ones.
    inserted_df = materialize(
        unmatched_df.withColumn("doc_id", generate_document_key())
    )

    upserts_df = updated_df.withColumn("outcome", F.lit("updated")).unionByName(
        inserted_df.withColumn("outcome", F.lit("inserted")), allowMissingColumns=True
    )
    store.upsert(upserts_df, GOLD_COLUMNS)
    validate_row_count(
        "the collection", initial_count + inserted_df.count(), store.count()
    )
    return upserts_df.select("doc_id", "outcome")


def repair_labels(store: DocumentStore) -> DataFrame:
    """Convert labels that other writers stored as true, false, "1" or "0" to numeric 1 and 0.

    A query for numeric 1 misses these documents and undercounts churn. All other data is left
    unchanged. Returns the `doc_id` of each updated document.
    """
    store.audit()
    label_fields = {"text": ("label", as_string), "truth": ("label", as_boolean)}
    numeric_label = F.coalesce(F.col("truth").cast("double"), to_double(F.col("text")))
    repairs_df = materialize(
        with_fields(store.documents(), label_fields)
        .filter(numeric_label.isin(0, 1))
        .select("doc_id", "doc_json", numeric_label.cast("int").alias("label"))
    )
    store.upsert(repairs_df, ["label"])
    return repairs_df.select("doc_id")
