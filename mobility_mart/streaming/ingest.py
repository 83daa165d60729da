"""Streaming ingestion of trips, payments and rider changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from mobility_mart.functions.dates import month_label
from mobility_mart.model.facts import build_gold_trips
from mobility_mart.model.typed import apply_extract_schema
from mobility_mart.operators.lookups import filter_by_batch_keys
from mobility_mart.plans.merge import MergedRiders
from mobility_mart.schemas import GOLD_TRIPS, PAYMENTS, TEXT, TRIPS
from mobility_mart.sources.batches import DEFAULT_COMPACTION_RATIO, AppendOnlyTable
from mobility_mart.sources.scratch import ScratchWorkspace
from mobility_mart.streaming.sinks import start_query


class TripIngest:
    """Exactly-once ingestion of trips into bronze and gold tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.bronze = AppendOnlyTable(spark, f"{root}/bronze", TRIPS.bronze_schema)
        self.gold = AppendOnlyTable(spark, f"{root}/gold", GOLD_TRIPS)

    def start(
        self,
        bronze_trips: DataFrame,
        riders: DataFrame,
        as_of: date | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of raw, all-string trips and enrich them with the typed ``riders``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.bronze.append(batch_df, batch_id)
            trips = apply_extract_schema(self.bronze.read([batch_id]), TRIPS)
            self.gold.append(build_gold_trips(trips, riders, as_of), batch_id)

        return start_query(bronze_trips, process_batch, self._root, every)

    def read(self) -> DataFrame:
        """Return the gold trips ingested so far."""
        return self.gold.read()


class PaymentLedger:
    """A payment ledger under ``root`` that deduplicates redelivered payments.

    A duplicate matches an earlier row on all typed columns. Rows with a null ID cannot be
    distinguished from new payments, so they are always kept.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        schema = StructType([*PAYMENTS.schema, StructField("payment_month", TEXT)])
        self._ledger = AppendOnlyTable(
            spark, f"{root}/ledger", schema, ["payment_month"]
        )

    def start(self, payments: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of typed payments."""
        return start_query(payments, self.add_batch, self._root, every)

    def read(self) -> DataFrame:
        """Return the payments ingested so far."""
        return self._ledger.read().select(PAYMENTS.columns)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate and append a batch of typed payments. Idempotent on replay."""
        has_id = F.col("payment_id").isNotNull()
        with ScratchWorkspace(self._spark, "payments") as workspace:
            incoming_df, metrics = workspace.measure(
                batch_df.withColumn("payment_month", month_label("payment_date")),
                months=F.collect_set("payment_month"),
            )
            # A duplicate has the same date as its original, so scan only the months in this batch.
            pruned_df = self._ledger.read().filter(
                F.col("payment_month").isin(metrics.months)
            )
            existing_df = filter_by_batch_keys(pruned_df, incoming_df, "payment_id")
            new_payments = incoming_df.filter(has_id).distinct().subtract(existing_df)
            entries = new_payments.unionByName(incoming_df.filter(~has_id))
            self._ledger.append(entries.hint("rebalance", "payment_month"), batch_id)


class RiderDimension(MergedRiders):
    """A rider dimension under ``root`` that merges account changes regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        super().__init__(spark, f"{root}/riders", fold_share=fold_share)
        self._root = root

    def start(
        self, rider_updates: DataFrame, riders: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of typed changes. The first run seeds the table from ``riders``."""
        if not self.is_created():
            self.create(riders)
        return start_query(
            rider_updates,
            lambda batch_df, _batch_id: self.merge(batch_df),
            self._root,
            every,
        )
