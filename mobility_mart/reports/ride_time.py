"""Ride-time reports by weekday, hour, week, station, age and membership.

The reports cover trips whose start date is in the date dimension. Each trip is attributed entirely
to its start time and station. Duplicate trips and negative durations are not corrected.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, sort_in_single_partition
from mobility_mart.functions.measures import minutes_to_hours, relation_type
from mobility_mart.functions.numbers import rounded_ratio, percent_of_total
from mobility_mart.model.facts import (
    count_rider_rows,
    join_calendar,
    sum_trip_minutes,
    scale_by_rider_rows,
    sum_trip_counts,
)
from mobility_mart.sources.scratch import materialize

WEEKDAY_COLUMNS = ("DayOfWeek", "CalendarDay")

_MEASURE_COLUMNS = ("number_of_trips", "trip_duration_min")
_GRAINS = (
    WEEKDAY_COLUMNS,
    ("start_hour",),
    ("start_station_id",),
    ("rider_age",),
    ("rider_id",),
)


class RideTimeReports:
    """The five standard ride-time reports over gold trips and the date dimension.

    With ``share_pass``, trips are scanned once and the reports read materialized aggregates.
    Otherwise, each report is an independent lazy plan. Rows are unsorted unless ``ordered`` is set.
    """

    def __init__(
        self,
        trips: DataFrame,
        dates: DataFrame,
        share_pass: bool = False,
        ordered: bool = True,
    ):
        self._trips = _with_start_attributes(trips, dates)
        self._ordered = ordered
        self._shared = None
        if share_pass:
            grouped = self._trips.groupingSets(_GRAINS, *chain(*_GRAINS))
            self._shared = materialize(
                grouped.agg(*_trip_aggregates(trips)), "ride-time"
            )

    def by_weekday(self) -> DataFrame:
        """Return total minutes, trip count and mean minutes by day of the week, Sunday first."""
        return self._sorted(weekday_report(self._totals(*WEEKDAY_COLUMNS)), "DayOfWeek")

    def by_hour(self) -> DataFrame:
        """Return total minutes, trip count and mean minutes by start hour."""
        hourly = self._totals("start_hour").select(
            "start_hour", *_totals_and_mean("Avg_time_spent")
        )
        return self._sorted(hourly, "start_hour")

    def top_start_stations(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` start stations by total minutes, breaking ties by ascending id."""
        station_totals = drop_nulls(
            self._totals("start_station_id"), "start_station_id"
        )
        with_hours = _with_hours(station_totals, places=2)
        return with_hours.orderBy(
            F.desc("trip_duration_min"), "start_station_id"
        ).limit(k)

    def by_age(self) -> DataFrame:
        """Return minutes and hours for each non-null rider age, highest total first."""
        with_hours = _with_hours(
            drop_nulls(self._totals("rider_age"), "rider_age"), places=2
        )
        return self._sorted(with_hours, F.desc("trip_duration_min"), "rider_age")

    def by_membership(self, riders: DataFrame, is_gold: bool = True) -> DataFrame:
        """Return minutes, whole hours and share of those hours for members and casual riders.

        Trips are aggregated to one row per rider before the join to riders. For typed (non-gold)
        trips, the same join also reproduces the load's fan-out from duplicate rider ids.
        """
        fan_out = F.col("rider_rows")
        if not is_gold:
            fan_out *= F.sum("rider_rows").over(Window.partitionBy("rider_id"))
        memberships = count_rider_rows(riders, relation_type().alias("relation_type"))
        membership_totals = (
            self._totals("rider_id")
            .join(memberships.withColumn("copies", fan_out), "rider_id")
            .groupBy("relation_type")
            .agg(
                F.sum(F.col("trip_duration_min") * F.col("copies")).alias(
                    "trip_duration_min"
                )
            )
        )
        with_hours = _with_hours(membership_totals, places=0)
        with_shares = with_hours.withColumn(
            "share_pct", percent_of_total(F.col("trip_duration_hour"))
        )
        return self._sorted(with_shares, F.desc("trip_duration_min"), "relation_type")

    def _totals(self, *keys: str) -> DataFrame:
        """Return trip counts and minutes grouped by ``keys``. Null keys may be omitted."""
        if self._shared is None:
            return self._trips.groupBy(*keys).agg(*_trip_aggregates(self._trips))
        # These keys are null in rows from the other grouping sets.
        return drop_nulls(self._shared, *keys).select(*keys, *_MEASURE_COLUMNS)

    def _sorted(self, df: DataFrame, *sort_keys: Column | str) -> DataFrame:
        return sort_in_single_partition(df, *sort_keys) if self._ordered else df


def by_week(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Return gold trip counts and minutes per ISO week, split into weekdays and weekends.

    Weeks are keyed by their Monday so that a week spanning a year boundary is not split.
    """
    labels = ["IsWeekDay", "WeekOfYearIso"]
    with_calendar = join_calendar(
        trips, "started_at", dates, "DayOfWeekStartMonday", *labels
    )
    monday = F.date_sub("CalendarDate", F.col("DayOfWeekStartMonday") - 1)
    weekly = with_calendar.groupBy(monday.alias("week_start"), *labels).agg(
        *_trip_aggregates(trips)
    )
    return weekly.orderBy("week_start", "IsWeekDay")


def aggregate_by_rider(
    trips: DataFrame, dates: DataFrame, riders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute typed trips' contribution to the gold totals, grouped by rider and ``keys``."""
    totals = (
        _with_start_attributes(trips, dates)
        .groupBy("rider_id", *keys)
        .agg(*_trip_aggregates(trips))
    )
    return scale_by_rider_rows(totals, riders, _MEASURE_COLUMNS)


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up trip counts and minutes to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _MEASURE_COLUMNS]
    )


def weekday_report(totals: DataFrame) -> DataFrame:
    """Build the weekday report's columns from per-weekday totals."""
    return totals.select(
        "DayOfWeek", *_totals_and_mean("trips_avg_time_min"), "CalendarDay"
    )


def _with_start_attributes(trips: DataFrame, dates: DataFrame) -> DataFrame:
    with_calendar = join_calendar(trips, "started_at", dates, *WEEKDAY_COLUMNS)
    return with_calendar.withColumn("start_hour", F.hour("started_at"))


def _trip_aggregates(trips: DataFrame) -> list[Column]:
    return [
        sum_trip_counts(trips).alias("number_of_trips"),
        sum_trip_minutes(trips).alias("trip_duration_min"),
    ]


def _totals_and_mean(mean_alias: str) -> list[Column]:
    # Avoid avg(): a trip with no end time has a null duration but still counts as a trip.
    minutes = F.col("trip_duration_min")
    trip_count = F.col("number_of_trips")
    return [minutes, trip_count, rounded_ratio(minutes, trip_count).alias(mean_alias)]


def _with_hours(totals: DataFrame, places: int) -> DataFrame:
    hours = minutes_to_hours(F.col("trip_duration_min"), places)
    return totals.drop("number_of_trips").withColumn("trip_duration_hour", hours)
