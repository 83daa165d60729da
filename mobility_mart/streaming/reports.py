"""Materialized reports updated incrementally from the trip and payment streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.functions.dates import month_label
from mobility_mart.model.facts import with_duration
from mobility_mart.operators.lookups import filter_by_batch_keys
from mobility_mart.reports import ride_time, rider_months
from mobility_mart.schemas import MONEY_TOTAL, RIDER_MONTH_KEYS, TEXT, build_schema
from mobility_mart.session import shuffle_partitions
from mobility_mart.sources.batches import DEFAULT_COMPACTION_RATIO, AppendOnlyTable
from mobility_mart.sources.partitioned import PartitionedTable
from mobility_mart.streaming.sinks import (
    IncrementalTotals,
    with_persisted_batch,
    start_query,
)

_HOUR = timedelta(minutes=60)
_QUARTER_HOUR = timedelta(minutes=15)


class WeekdayRideTime:
    """The weekday ride-time report.

    Each batch writes the seven running totals to a new directory, isolating reads from writes.
    """

    _SCHEMA = build_schema(
        DayOfWeek=IntegerType(),
        CalendarDay=TEXT,
        number_of_trips=LongType(),
        trip_duration_min=DoubleType(),
    )

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._versions = AppendOnlyTable(spark, f"{root}/report", self._SCHEMA)

    def start(
        self,
        trips: DataFrame,
        riders: DataFrame,
        dates: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of typed trips, using static rider and date dimensions."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_riders = filter_by_batch_keys(riders, batch_df, "rider_id")
            batch_totals = ride_time.aggregate_by_rider(
                with_duration(batch_df), dates, batch_riders, ride_time.WEEKDAY_COLUMNS
            )
            totals = ride_time.roll_up_totals(
                union_by_name([self._latest(), batch_totals]), ride_time.WEEKDAY_COLUMNS
            )
            self._versions.append(totals, batch_id)

        return start_query(trips, process_batch, self._root, every)

    def read(self) -> DataFrame:
        """Return the report as of the latest batch."""
        return ride_time.weekday_report(self._latest()).orderBy("DayOfWeek")

    def _latest(self) -> DataFrame:
        return self._versions.read(self._versions.batch_ids()[-1:])


class StationDemand(IncrementalTotals):
    """Departures per station in one-hour windows that slide every 15 minutes.

    Each batch stores counts per 15-minute tumbling window. On read and during compaction, each
    pending count is added to every sliding window that contains its interval.
    """

    _KEYS = ("start_station_id", "window_start", "window_end")
    _SCHEMA = build_schema(
        start_station_id=TEXT,
        window_start=TimestampType(),
        window_end=TimestampType(),
        departures=LongType(),
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        base_table = PartitionedTable(
            spark, f"{root}/windows", self._SCHEMA, "window_month"
        )
        super().__init__(base_table, self._KEYS, fold_share)
        self._root = root

    def start(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        """Consume a stream of typed trips. Late-arriving trips update the windows they fall in."""
        return start_query(trips, self.add_batch, self._root, every)

    def read(self) -> DataFrame:
        """Return all windows with at least one departure."""
        return self._totals()

    def add_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Count the departures in a batch of typed trips. Idempotent on replay."""
        counts = (
            drop_nulls(trips, "start_station_id", "started_at")
            .groupBy("start_station_id", F.window("started_at", "15 minutes"))
            .agg(F.count("*").alias("departures"))
            .select(
                "start_station_id",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "departures",
                month_label("window.start").alias("window_month"),
            )
        )
        self._add(counts, batch_id)

    def _touched(self, pending_df: DataFrame) -> list[str]:
        start_bounds = F.array(F.col("window_end") - _HOUR, "window_start")
        windows = pending_df.select(F.explode(start_bounds).alias("window_start"))
        return super()._touched(self._with_end_and_month(windows))

    def _add_up(self, base_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        # Repartition before exploding so that no single task aggregates a whole file's windows.
        # Keying by station and day lets adjacent counts pre-aggregate before the next shuffle.
        num_partitions = shuffle_partitions(pending_df.sparkSession)
        repartitioned_df = pending_df.repartition(
            num_partitions, "start_station_id", F.to_date("window_start")
        )
        window_starts = F.sequence(
            F.col("window_end") - _HOUR, "window_start", F.lit(_QUARTER_HOUR)
        )
        windows = repartitioned_df.withColumn("window_start", F.explode(window_starts))
        columns = ["start_station_id", "window_start", "departures"]
        totals = super()._add_up(base_df.select(columns), windows.select(columns))
        return self._with_end_and_month(totals)

    @staticmethod
    def _with_end_and_month(windows: DataFrame) -> DataFrame:
        start = F.col("window_start")
        derived_columns = {
            "window_end": start + _HOUR,
            "window_month": month_label(start),
        }
        return windows.withColumns(derived_columns)


class RiderMonthUnitCost(IncrementalTotals):
    """Cost per trip and per minute by rider-month, from two streams that advance independently.

    Instead of a stream-stream join, each stream increments its own columns of the rider-month row.
    Those columns stay null until that stream delivers data for the row.
    """

    _SCHEMA = build_schema(
        rider_id=TEXT,
        year=IntegerType(),
        month=IntegerType(),
        payment_amount=MONEY_TOTAL,
        n_of_trips=LongType(),
        time_of_trips=DoubleType(),
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        base_table = PartitionedTable(
            spark, f"{root}/rider_months", self._SCHEMA, "period"
        )
        super().__init__(base_table, RIDER_MONTH_KEYS, fold_share)
        self._root = root

    def start(
        self,
        payments: DataFrame,
        trips: DataFrame,
        riders: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume typed payment and trip streams in one query, using a static rider dimension."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add_batch(
                batch_df.filter(~F.col("is_trip")),
                batch_df.filter("is_trip"),
                riders,
                batch_id,
            )

        payment_events = payments.select("rider_id", "payment_date", "payment_amount")
        trip_events = trips.select("rider_id", "trip_id", "started_at", "ended_at")
        events = union_by_name(
            [
                payment_events.withColumn("is_trip", F.lit(False)),
                trip_events.withColumn("is_trip", F.lit(True)),
            ]
        )
        return start_query(
            events, with_persisted_batch(process_batch), self._root, every
        )

    def read(self) -> DataFrame:
        """Return the rider-months that have both a payment and a trip."""
        return rider_months.matched(rider_months.with_unit_costs(self._totals()))

    def add_batch(
        self, payments: DataFrame, trips: DataFrame, riders: DataFrame, batch_id: int
    ) -> None:
        """Add a batch of typed payments and trips to the totals. Idempotent on replay."""
        batch_riders = filter_by_batch_keys(riders, trips, "rider_id")
        batch_totals = rider_months.aggregate_totals(
            payments, with_duration(trips), batch_riders
        )
        period = month_label(F.make_date("year", "month", F.lit(1)))
        self._add(batch_totals.withColumn("period", period), batch_id)
