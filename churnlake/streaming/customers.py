"""Streaming jobs that track per-customer state and handle out-of-order updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from churnlake.functions.numbers import finite_or_null
from churnlake.operators.curation import feature, to_curated, to_gold
from churnlake.operators.lookup import LookupTable
from churnlake.operators.winners import first_per_key, latest_updates
from churnlake.schemas import GOLD_SCHEMA, UPDATE_ORDER, UPDATE_SCHEMA
from churnlake.session import get_shuffle_partitions
from churnlake.sources.document_store import DocumentStore, JsonFolderStore
from churnlake.sources.scratch import cached
from churnlake.sources.versions import ClusteredFolder, UpsertFolder, VersionedFolder
from churnlake.streaming.job import StreamJob


class DocumentSync(StreamJob):
    """Upserts one document per customer with the features from the latest valid update."""

    _FIELDS = StructType(
        [*GOLD_SCHEMA, UPDATE_SCHEMA["update_id"], UPDATE_SCHEMA["changed_at"]]
    )

    def __init__(
        self, spark: SparkSession, folder: str, store: DocumentStore | None = None
    ):
        super().__init__(spark, folder)
        self._store = store or JsonFolderStore(spark, self._output("documents"))

    def result(self) -> DataFrame:
        return self._store.read(self._FIELDS)

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Streaming state selects the latest update, so the store only receives idempotent writes.
        latest_df = latest_updates(to_gold(to_curated(stream_df), keep=UPDATE_ORDER))
        return {
            "documents": latest_df.writeStream.outputMode("update").foreachBatch(
                self._upsert
            )
        }

    def _upsert(self, latest_df: DataFrame, _: int) -> None:
        doc_id = F.substring(F.sha2("customerid", 256), 1, 24)
        documents_df = latest_df.withColumns(
            {"doc_id": doc_id, "doc_json": F.lit(None).cast("string")}
        )
        self._store.upsert(documents_df, self._FIELDS.names)


class ChurnAlerts(StreamJob):
    """Maintains one alert for each initially active customer who is reported as churned.

    `curated` returns the curated snapshot from before any updates were merged. It is called only on
    the first run, and the active customers are then stored alongside the checkpoint. If an earlier
    churn event arrives out of order, it updates the existing alert instead of creating a duplicate.
    """

    _ACTIVE = "customerid string, previous_monthlycharges double"
    _ALERTS = (
        "customerid string, update_id bigint, received_at timestamp_ntz, contract string, "
        "monthlycharges double, previous_monthlycharges double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, curated: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self._curated = curated
        self._active = ClusteredFolder(
            spark, self._output("active"), self._ACTIVE, "customerid"
        )
        self._alerts = UpsertFolder(
            spark, self._output("alerts"), self._ALERTS, "customerid"
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        if not self._active.is_written():
            self._active.replace(self._active_customers())
        churn_events_df = to_curated(stream_df).filter(feature("label") == 1)
        first_churn_df = first_per_key(
            churn_events_df.select(
                "customerid", "update_id", "received_at", "contract", "monthlycharges"
            ),
            ["customerid"],
            ["received_at", "update_id"],
        )

        def upsert_alerts(batch_df: DataFrame, _: int) -> None:
            # Spark cannot cache a stateful batch with its sort order; coalesce drops that metadata.
            with cached(
                batch_df.coalesce(get_shuffle_partitions(self.spark))
            ) as churned_df:
                # Broadcast small batches to avoid shuffling the active customers on every trigger.
                active_df = self._active.read_near(churned_df)
                self._alerts.append(
                    LookupTable(churned_df, ["customerid"]).join(active_df)
                )

        return {
            "alerts": first_churn_df.writeStream.outputMode("update").foreachBatch(
                upsert_alerts
            )
        }

    def _active_customers(self) -> DataFrame:
        customers_df = (
            self._curated()
            .groupBy("customerid")
            .agg(
                F.max(feature("label")).alias("label"),
                F.max(finite_or_null(F.col("monthlycharges"))).alias(
                    "previous_monthlycharges"
                ),
            )
        )
        return customers_df.filter(F.col("label") == 0).drop("label")


class ContractKpis(StreamJob):
    """Publishes customer and churn counts per contract, based on each customer's latest update.

    A streaming aggregation cannot retract a customer's earlier contribution, so each batch looks up
    its customers in a changelog and emits +1 for a new state and -1 for the state it replaces. These
    deltas are added to the published counts, which store the batch ID to make retries idempotent.
    """

    _COUNTS = "contract string, customer_count bigint, churned_customers bigint, batch_id bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = _RetractionState(spark, self._output("ledger"))
        self._counts = VersionedFolder(spark, self._output("counts"), self._COUNTS)

    def result(self) -> DataFrame:
        churn_rate = F.col("churned_customers") / F.col("customer_count")
        return self._counts.read().drop("batch_id").withColumn("churn_rate", churn_rate)

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = to_curated(stream_df)
        states_df = valid_df.select(
            "customerid", *UPDATE_ORDER, "contract", feature("label")
        )
        return {"counts": states_df.writeStream.foreachBatch(self._book)}

    def _book(self, states_df: DataFrame, batch_id: int) -> None:
        with cached(latest_updates(states_df)) as latest_df, cached(
            self._ledger.news(latest_df)
        ) as deltas_df:
            # Write the counts first: once the changelog is updated, a retried batch yields no deltas.
            if self._counts.read().filter(F.col("batch_id") == batch_id).isEmpty():
                counts_df = self._counts_after(deltas_df)
                self._counts.replace(
                    counts_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                )
            self._ledger.append(deltas_df)

    def _counts_after(self, deltas_df: DataFrame) -> DataFrame:
        count_deltas_df = deltas_df.select(
            "contract", "sign", F.col("sign") * F.col("label")
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("customer_count", "churned_customers")
        ]
        counts_df = (
            self._counts.read()
            .drop("batch_id")
            .union(count_deltas_df)
            .groupBy("contract")
            .agg(*sum_exprs)
        )
        return counts_df.filter(F.col("customer_count") > 0)


class _RetractionState(ClusteredFolder):
    """Changelog of customer states as +1/-1 deltas. Compaction drops pairs that cancel out."""

    _STATE = (*UPDATE_ORDER, "contract", "label")
    _ENTRIES = (
        "customerid string, changed_at timestamp_ntz, update_id bigint, contract string, "
        "label int, sign int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, self._ENTRIES, "customerid")

    def news(self, latest_df: DataFrame) -> DataFrame:
        """Return deltas for states newer than the stored ones. Expects one row per customer."""
        customer_lookup = LookupTable(latest_df.select("customerid"), ["customerid"])
        stored_df = self._standing(
            customer_lookup.join(self.read_near(latest_df), "left_semi")
        )
        old_df = stored_df.select("customerid", F.struct(*self._STATE).alias("old"))
        new_df = latest_df.select("customerid", F.struct(*self._STATE).alias("new"))
        changes_df = new_df.join(old_df, "customerid", "left").filter(
            F.col("old").isNull() | (F.col("new") > F.col("old"))
        )
        signed_states = F.explode(
            F.create_map(F.lit(1), "new", F.lit(-1), "old")
        ).alias("sign", "state")
        deltas_df = changes_df.select("customerid", signed_states).filter(
            F.col("state").isNotNull()
        )
        return deltas_df.select("customerid", "state.*", "sign")

    def _folded(self) -> DataFrame:
        return self._standing(self.read())

    @staticmethod
    def _standing(deltas_df: DataFrame) -> DataFrame:
        return latest_updates(deltas_df.filter(F.col("sign") == 1))
