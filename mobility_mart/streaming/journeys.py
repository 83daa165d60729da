"""Incremental sessionization of the trip stream into rider journeys."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from mobility_mart.frames import union_by_name
from mobility_mart.functions.dates import period_label
from mobility_mart.operators.skew import lookup_join
from mobility_mart.riders.journeys import (
    MAX_STOP_MINUTES,
    merge_journeys,
    to_single_leg_journeys,
)
from mobility_mart.schemas import TEXT, build_schema
from mobility_mart.sources.batches import DEFAULT_COMPACTION_RATIO, FoldedTable
from mobility_mart.sources.partitioned import PartitionedTable
from mobility_mart.streaming.sinks import with_persisted_batch, start_query

_SCHEMA = build_schema(
    rider_id=TEXT,
    journey_start=TimestampType(),
    journey_end=TimestampType(),
    n_trips=LongType(),
)


class RiderJourneys:
    """Journeys stored under ``root``, partitioned by the ``period`` in which they end.

    Journeys merge the same way as trips, so individual trips are not stored. Each batch appends
    its own journeys without reading existing ones. They are merged with nearby stored journeys on
    read and during compaction, so a late-arriving leg connects the journeys on either side of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "month",
        max_stop_minutes: int = MAX_STOP_MINUTES,
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        self._root = root
        self._period = period
        self._stop_minutes = max_stop_minutes
        self._base = PartitionedTable(
            spark, f"{root}/journeys", _SCHEMA, f"end_{period}"
        )
        self.table = FoldedTable.around(self._base, fold_share)

    def start(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of typed trips."""
        legs = trips.select("rider_id", "started_at", "ended_at")
        return start_query(
            legs, with_persisted_batch(self.add_batch), self._root, every
        )

    def read(self) -> DataFrame:
        """Return all journeys so far, including those that may still be in progress."""
        return self._merged(self._base.read(), self.table.waiting()).select(
            _SCHEMA.fieldNames()
        )

    def add_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Sessionize a batch of typed trips and append its journeys. Idempotent on replay."""
        journeys = self._join_up(to_single_leg_journeys(trips), trips)
        self.table.batches.append(self._with_period(journeys), batch_id)
        if self.table.is_fold_due():
            self.fold()

    def fold(self) -> None:
        """Compact pending journeys into the affected partitions to speed up reads."""
        pending_df = self.table.waiting()
        affected_partitions = self._base.partitions_of(pending_df)
        # These partitions are rewritten anyway, so search only the others for nearby journeys.
        remaining_df = self._base.read().filter(
            ~F.col(self._base.partition_column).isin(affected_partitions)
        )
        if not remaining_df.isEmpty():
            affected_partitions += self._base.partitions_of(
                self._marked(remaining_df, pending_df).filter("is_near")
            )
        self.table.fold(
            affected_partitions, lambda base_df: self._merged(base_df, pending_df)
        )

    def _merged(self, base_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        # Journeys are already merged within each batch and within the base table.
        is_single_batch = self.table.n_waiting() == 1
        if is_single_batch and base_df.isEmpty():
            return pending_df
        # Drop the period so that both is_near branches need the same columns and reuse one shuffle.
        flagged_df = self._marked(base_df.drop(self._base.partition_column), pending_df)
        candidates_df = union_by_name([flagged_df.filter("is_near"), pending_df])
        merged_df = self._join_up(
            candidates_df,
            union_by_name([base_df, pending_df]),
            is_sparse=is_single_batch,
        )
        return self._with_period(
            union_by_name([flagged_df.filter(~F.col("is_near")), merged_df])
        )

    def _marked(self, base_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        """Set ``is_near`` on journeys within the maximum gap of their rider's pending time range."""
        max_gap = timedelta(minutes=self._stop_minutes)
        start = F.col("journey_start")
        end = F.col("journey_end")
        rider_bounds = pending_df.groupBy("rider_id").agg(
            (F.min(start) - max_gap).alias("earliest"),
            (F.max(end) + max_gap).alias("latest"),
        )
        is_near = ((end >= F.col("earliest")) & (start <= F.col("latest"))).eqNullSafe(
            True
        )
        joined_df = lookup_join(base_df, rider_bounds, ["rider_id"], "left")
        return joined_df.select(*base_df.columns, is_near.alias("is_near"))

    def _join_up(
        self, journeys: DataFrame, size_reference_df: DataFrame, is_sparse: bool = False
    ) -> DataFrame:
        return merge_journeys(
            journeys, ["n_trips"], self._stop_minutes, size_reference_df, is_sparse
        )

    def _with_period(self, journeys: DataFrame) -> DataFrame:
        end_period = period_label("journey_end", self._period)
        return journeys.withColumn(self._base.partition_column, end_period)
