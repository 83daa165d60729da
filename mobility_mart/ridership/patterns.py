"""Daily, weekly and monthly ridership patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.functions.dates import DAYS_IN_52_WEEKS, year_and_month
from mobility_mart.functions.measures import CASUAL, MEMBER, trip_seconds
from mobility_mart.model.dimensions import with_relation_type
from mobility_mart.operators.quantiles import exact_percentiles

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def daily_trend(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Count trips for every calendar day, with moving averages and the count 52 weeks earlier.

    The unpartitioned window processes only one row per calendar day.
    """
    daily_counts = trips.groupBy(F.to_date("started_at").alias("ride_date")).count()
    window = Window.orderBy(F.unix_date("ride_date"))

    def moving_average(n_days: int) -> Column:
        return (
            F.avg("n_trips")
            .over(window.rangeBetween(1 - n_days, 0))
            .alias(f"avg_{n_days}_days")
        )

    prior_year_window = window.rangeBetween(-DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS)
    prior_year_trips = (
        F.max("n_trips").over(prior_year_window).alias("trips_year_before")
    )
    return (
        dates.select(F.col("CalendarDate").alias("ride_date"))
        .join(daily_counts, "ride_date", "left")
        .select("ride_date", F.coalesce("count", F.lit(0)).alias("n_trips"))
        .select("*", moving_average(7), moving_average(28), prior_year_trips)
    )


def weekday_hour_grid(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Pivot trip counts by day of week, with one row per membership and start hour (48 rows)."""
    starts = trips.select(
        "rider_id",
        F.hour("started_at").alias("start_hour"),
        F.dayofweek("started_at").alias("day"),
    )
    aggs = [
        F.count_if(F.col("day") == n).alias(day)
        for n, day in enumerate(WEEKDAYS, start=1)
    ]
    counts = (
        with_relation_type(starts, riders)
        .groupBy("relation_type", "start_hour")
        .agg(*aggs)
    )
    grid = trips.sparkSession.range(0, 24, numPartitions=1).select(
        F.explode(F.lit([CASUAL, MEMBER])).alias("relation_type"),
        F.col("id").cast("int").alias("start_hour"),
    )
    return grid.join(counts, grid.columns, "left").fillna(0).orderBy(grid.columns)


def duration_percentiles(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration in seconds by month and membership."""
    durations = trips.select(
        "rider_id", *year_and_month("started_at"), trip_seconds().alias("seconds")
    )
    return exact_percentiles(
        with_relation_type(durations, riders),
        ["year", "month", "relation_type"],
        "seconds",
        {f"p{percentile}_seconds": percentile for percentile in (50, 90, 99)},
    ).withColumnRenamed("n_rows", "n_trips")
