"""Approximate aggregation jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.estimates import sampling, sketches
from mobility_mart.model.dataset import Dataset
from mobility_mart.sources.scratch import scratch_folder
from mobility_mart.sources.tables import overwrite_table


def approx_station_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per start station and year."""
    return sketches.estimate_station_riders(Dataset(spark, data_dir).trips)


def approx_rolling_active_riders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sketch per day and use them to estimate daily, weekly and monthly active riders."""
    path = f"{out_dir or scratch_folder(spark, 'estimates')}/daily_riders"
    daily_sketches = sketches.build_daily_rider_sketches(Dataset(spark, data_dir).trips)
    return sketches.estimate_rolling_riders(overwrite_table(daily_sketches, path))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per start station."""
    return sketches.estimate_duration_quantiles(Dataset(spark, data_dir).trips)


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find frequent routes using a sketch instead of an exact count of every route."""
    return sketches.find_frequent_routes(Dataset(spark, data_dir).trips, one_in)


def sampled_ride_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a random trip sample and estimate trip count and median duration per day of week."""
    path = f"{out_dir or scratch_folder(spark, 'estimates')}/sampled_trips"
    sample = sampling.sample_trips(Dataset(spark, data_dir).trips, fraction, seed)
    return sampling.estimate_weekday_stats(overwrite_table(sample, path), fraction)
