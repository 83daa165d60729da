"""Fleet occupancy: the number of bikes in use over time.

Both jobs aggregate start and end events instead of exploding each trip into hours or days, so a
trip that appears to last for years costs no more to process than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.dates import SECONDS_PER_HOUR
from mobility_mart.operators.intervals import expand_range, sum_boundary_events
from mobility_mart.operators.sliced_window import apply_sliced_window
from mobility_mart.sources.scratch import materialize

_HOURS_PER_SLICE = 24 * 30


def compute_daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached."""
    valid_trips = trips.filter(F.col("ended_at") > F.col("started_at"))
    hourly = (
        sum_boundary_events(valid_trips, [], "started_at", "ended_at")
        .withColumn("hour", _hour_number(F.unix_seconds("instant")))
        .withColumn(
            "rise", F.sum("net").over(Window.partitionBy("hour").orderBy("instant"))
        )
        .groupBy("hour")
        .agg(
            F.sum("net").alias("net"),
            F.min("instant").alias("first_change"),
            F.max("rise").alias("rise"),
            _first_peak_time("rise").alias("instant"),
        )
    )
    hourly = _add_running_occupancy(
        hourly, F.col("net"), next_change=F.col("first_change")
    )
    occupancy = F.col("still_out")
    hourly_peaks = hourly.withColumn(
        "under_way", occupancy - F.col("net") + F.col("rise")
    )

    # Forward-fill the end-of-hour occupancy to every midnight before the next change.
    fill_until = F.col("next_change") - F.expr("INTERVAL 1 MICROSECOND")
    event_day, last_day = (F.unix_date(F.to_date(ts)) for ts in ("instant", fill_until))
    midnight = F.date_from_unix_date("day").cast("timestamp")
    midnight_counts = expand_range(
        hourly.filter(occupancy > 0), event_day + 1, last_day, "day"
    ).select(midnight.alias("instant"), occupancy.alias("under_way"))
    return (
        union_by_name([hourly_peaks.filter(F.col("under_way") > 0), midnight_counts])
        .groupBy(F.to_date("instant").alias("ride_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            _first_peak_time("under_way").alias("peak_at"),
        )
    )


def ride_time_by_clock_hour(trips: DataFrame) -> DataFrame:
    """Return the number of trips overlapping each clock hour and the seconds ridden within it."""
    net_change = F.col("starts") - F.col("ends")
    hourly = _add_running_occupancy(
        _aggregate_boundary_hours(trips), net_change, next_marked=F.col("hour")
    )
    hour = F.col("hour")
    occupancy = F.col("still_out")
    fill_until = F.when(occupancy > 0, F.col("next_marked") - 1).otherwise(hour)
    is_boundary_hour = F.col("covered") == hour
    n_trips = occupancy + F.when(is_boundary_hour, F.col("ends")).otherwise(0)
    unused_seconds = F.when(is_boundary_hour, F.col("unused")).otherwise(0)
    return expand_range(hourly, hour, fill_until, "covered").select(
        F.timestamp_seconds(F.col("covered") * SECONDS_PER_HOUR).alias("hour_start"),
        n_trips.alias("n_trips"),
        (n_trips * SECONDS_PER_HOUR - unused_seconds).alias("ride_seconds"),
    )


def _aggregate_boundary_hours(trips: DataFrame) -> DataFrame:
    """Count trip ``starts`` and ``ends`` per hour.

    ``unused`` sums the seconds of the hour before each start and after each end.
    """
    start = F.unix_seconds("started_at")
    end = F.unix_seconds("ended_at")
    boundary_events = [
        F.struct(
            _hour_number(epoch_seconds).alias("hour"),
            F.lit(is_start).alias("is_start"),
            F.pmod(offset, F.lit(SECONDS_PER_HOUR)).alias("unused"),
        )
        for epoch_seconds, is_start, offset in (
            (start, True, start),
            (end - 1, False, -end),
        )
    ]
    return (
        trips.filter(end > start)
        .select(F.inline(F.array(boundary_events)))
        .groupBy("hour")
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
            F.sum("unused").alias("unused"),
        )
    )


def _add_running_occupancy(
    hourly: DataFrame, net_change: Column, **lead_cols: Column
) -> DataFrame:
    """Add end-of-hour occupancy (``still_out``) and the next row's values of ``lead_cols``.

    Expects one row per ``hour``.
    """
    return apply_sliced_window(
        materialize(hourly, "hours"),
        [],
        ["hour"],
        F.floor(F.col("hour") / _HOURS_PER_SLICE),
        running_total={"still_out": net_change},
        following=lead_cols,
    )


def _first_peak_time(value_col: str) -> Column:
    return F.min_by("instant", F.struct(-F.col(value_col), "instant"))


def _hour_number(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / SECONDS_PER_HOUR)
