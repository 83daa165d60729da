"""Trip counts, rider counts and ride time by rider segment."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import is_weekend, year_and_month
from mobility_mart.functions.measures import (
    age_on,
    bike_type,
    relation_type,
    trip_minutes,
)
from mobility_mart.functions.numbers import total
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.model.history import build_rider_states, with_relation_type_as_of
from mobility_mart.operators.skew import lookup_join
from mobility_mart.operators.sliced_window import hot_key_slices

SUBTOTAL_LABEL = "all"


def ride_time_cube(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Build a cube over year, day type, membership and bike type, with exact rider counts.

    Trips are pre-aggregated per rider at the finest grain before the grouping sets expand them.
    Each rider has one membership, so subtotals across it are additive, which halves the expansion.
    """
    day_type = F.when(is_weekend("started_at"), "weekend").otherwise("weekday")
    per_rider = (
        drop_nulls(trips, "started_at")
        .groupBy(
            "rider_id",
            F.year("started_at").cast("string").alias("start_year"),
            day_type.alias("day_type"),
            bike_type().alias("bike_type"),
        )
        .agg(F.count("*").alias("n_trips"), total(trip_minutes()).alias("trip_minutes"))
    )
    trip_dims = ["start_year", "day_type", "bike_type"]
    groupings = [
        ["relation_type", *dims]
        for n in range(4)
        for dims in combinations(trip_dims, n)
    ]
    sum_trips, sum_riders, sum_minutes = (
        F.sum(name).alias(name) for name in ("n_trips", "n_riders", "trip_minutes")
    )
    # Each rider has only a few rows per year here, so the join needs no skew handling.
    enriched = per_rider.join(
        build_accounts(riders).select("rider_id", "is_member"), "rider_id", "left"
    )
    return (
        enriched.withColumn("relation_type", relation_type())
        .groupingSets(groupings, "relation_type", *trip_dims)
        .agg(sum_trips, _n_riders(), sum_minutes)
        .fillna(SUBTOTAL_LABEL, trip_dims)
        .withColumn(
            "relation_type", F.explode(F.array("relation_type", F.lit(SUBTOTAL_LABEL)))
        )
        .groupBy("start_year", "day_type", "relation_type", "bike_type")
        .agg(sum_trips, sum_riders, sum_minutes)
    )


def by_age_at_ride(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Aggregate ride time by rider age on the trip date, excluding riders with no birth date."""
    birthdays = drop_nulls(build_accounts(riders), "birthday_date").select(
        "rider_id", "birthday_date"
    )
    return (
        lookup_join(drop_nulls(trips, "started_at"), birthdays, ["rider_id"])
        .groupBy(age_on("started_at").alias("age_at_ride"))
        .agg(
            F.count("*").alias("n_trips"),
            _n_riders(),
            total(trip_minutes()).alias("trip_minutes"),
        )
    )


def by_membership_at_ride(
    trips: DataFrame, riders: DataFrame, rider_updates: DataFrame
) -> DataFrame:
    """Aggregate monthly ride time by the rider's membership as of each trip's start.

    Trips are pre-aggregated by rider and start time, because time slicing cannot split a hot key's
    rows that share a timestamp.
    """
    starts = (
        drop_nulls(trips, "started_at")
        .groupBy("rider_id", "started_at")
        .agg(F.count("*").alias("n_trips"), F.sum(trip_minutes()).alias("minutes"))
    )
    rider_ids = trips.select("rider_id").union(rider_updates.select("rider_id"))
    slices = hot_key_slices(rider_ids, ["rider_id"], "started_at")
    return (
        with_relation_type_as_of(
            starts, "started_at", build_rider_states(riders, rider_updates), slices
        )
        .groupBy(*year_and_month("started_at"), "relation_type")
        .agg(total("n_trips").alias("n_trips"), total("minutes").alias("trip_minutes"))
    )


def _n_riders() -> Column:
    return F.count_distinct("rider_id").alias("n_riders")
