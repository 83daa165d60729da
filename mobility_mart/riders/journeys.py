"""Sessionize trips into journeys: a rider's consecutive trips separated by short stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import MICROS_PER_MINUTE
from mobility_mart.functions.measures import trip_minutes
from mobility_mart.operators.intervals import merge_intervals

MAX_STOP_MINUTES = 30


def build_journeys(trips: DataFrame, stop_minutes: int = MAX_STOP_MINUTES) -> DataFrame:
    """Return one row per journey with its start time, end time, trip count and minutes ridden."""
    return merge_journeys(
        to_single_leg_journeys(trips),
        ["n_trips", "trip_minutes"],
        stop_minutes,
        sized_like=trips,
    )


def to_single_leg_journeys(trips: DataFrame) -> DataFrame:
    """Convert each trip with a rider id and a non-negative duration to a single-leg journey."""
    valid_trips = drop_nulls(trips, "rider_id").filter(
        F.col("ended_at") >= F.col("started_at")
    )
    return valid_trips.select(
        "rider_id",
        F.col("started_at").alias("journey_start"),
        F.col("ended_at").alias("journey_end"),
        F.lit(1).alias("n_trips"),
        trip_minutes().alias("trip_minutes"),
    )


def merge_journeys(
    journeys: DataFrame,
    sum_cols: Sequence[str],
    stop_minutes: int,
    sized_like: DataFrame | None = None,
    is_sparse: bool = False,
) -> DataFrame:
    """Merge a rider's journeys that overlap or are at most ``stop_minutes`` apart.

    ``sized_like`` and ``is_sparse`` describe ``journeys``; see :func:`merge_intervals`.
    """
    intervals = journeys.withColumns(
        {"first": F.unix_micros("journey_start"), "last": F.unix_micros("journey_end")}
    )
    max_gap = stop_minutes * MICROS_PER_MINUTE
    merged = merge_intervals(
        intervals,
        ["rider_id"],
        max_gap,
        sum_cols,
        sized_like=sized_like,
        is_sparse=is_sparse,
    )
    return merged.select(
        "rider_id",
        F.timestamp_micros("first").alias("journey_start"),
        F.timestamp_micros("last").alias("journey_end"),
        *sum_cols,
    )
