"""Approximate aggregations using bounded-size, mergeable sketches built before the shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.measures import trip_seconds
from mobility_mart.schemas import ROUTE_KEYS

# 2**13 HyperLogLog registers: at most 8 KB per sketch, with a standard error near 1.2 percent.
_RIDER_SKETCH_BITS = 13
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1_000
# Pre-merge per-task route sketches into this many groups so no single task merges them all.
_ROUTE_SKETCH_GROUPS = 256


def estimate_station_riders(trips: DataFrame) -> DataFrame:
    """Count trips and estimate distinct riders per start station and year."""
    return (
        drop_nulls(trips, "start_station_id", "rider_id", "started_at")
        .groupBy("start_station_id", F.year("started_at").alias("year"))
        .agg(
            F.count("*").alias("n_trips"),
            F.hll_sketch_estimate(_rider_sketch()).alias("approx_riders"),
        )
    )


def build_daily_rider_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of ``riders`` per ``ride_date``."""
    return (
        drop_nulls(trips, "rider_id", "started_at")
        .groupBy(F.to_date("started_at").alias("ride_date"))
        .agg(F.count("*").alias("n_trips"), _rider_sketch().alias("riders"))
    )


def estimate_riders_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct riders over an inclusive date range by merging daily sketches."""
    in_range = sketches.filter(F.col("ride_date").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("approx_riders")
    )


def estimate_rolling_riders(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct riders over trailing windows ending on each date that has a sketch."""
    day_offset = F.col("age")

    def estimate_window_riders(days: int) -> Column:
        merged = F.hll_union_agg(F.when(day_offset < days, F.col("riders")))
        return F.hll_sketch_estimate(merged).alias(
            f"riders_{days}_day{'s' if days > 1 else ''}"
        )

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("ride_date", day_offset).alias("ride_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("n_trips"))).alias("n_trips"),
            *map(estimate_window_riders, window_days),
        )
        .filter(F.col("n_trips").isNotNull())
    )


def estimate_duration_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trip duration percentiles, in seconds, per start station."""
    quantiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return (
        drop_nulls(trips, "start_station_id")
        .withColumn("seconds", trip_seconds())
        .groupBy("start_station_id")
        .agg(F.count("seconds").alias("n_trips"), quantiles.alias("quantiles"))
        .filter(F.col("n_trips") > 0)
        .select("start_station_id", "n_trips", *quantile_cols)
    )


def find_frequent_routes(trips: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find all routes that account for at least ``1 / one_in`` of trips.

    Routes just below the threshold may be included, because the frequent-items sketch can
    overcount. The error is less than a third of the threshold.
    """
    max_items = F.lit(12 * one_in)
    # The sketch only accepts scalars; JSON encodes the composite route key without collisions.
    sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.array(ROUTE_KEYS)), max_items
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    top_routes = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    route = F.from_json("item", "array<string>")
    return (
        drop_nulls(trips, *ROUTE_KEYS)
        .withColumn("sketch_group", F.spark_partition_id() % _ROUTE_SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_trips"))
        # Without a grouping key, a task that has no sketch would try to merge anyway, and fail.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("n_trips").alias("total_trips"))
        .select(F.inline(top_routes), "total_trips")
        .filter(F.col("count") * one_in >= F.col("total_trips"))
        .select(
            *[route[i].alias(name) for i, name in enumerate(ROUTE_KEYS)],
            F.col("count").alias("approx_trips"),
            "total_trips",
        )
    )


def _rider_sketch() -> Column:
    # Hash the ids first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("rider_id"), _RIDER_SKETCH_BITS)
