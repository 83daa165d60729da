"""Job entry points that run the ridership analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.dataset import Dataset
from mobility_mart.ridership import breakdowns, patterns


def daily_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips, with 7- and 28-day moving averages and the prior-year count."""
    dataset = Dataset(spark, data_dir)
    return patterns.daily_trend(dataset.trips, dataset.dates)


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member and casual trips by day of week and start hour."""
    dataset = Dataset(spark, data_dir)
    return patterns.weekday_hour_grid(dataset.trips, dataset.riders)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles by month and membership."""
    dataset = Dataset(spark, data_dir)
    return patterns.duration_percentiles(dataset.trips, dataset.riders)


def ride_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trips, riders and minutes by year, day type, membership and bike type."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.ride_time_cube(dataset.trips, dataset.riders)


def ride_time_by_age_at_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, riders and minutes by rider age on the trip date."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.by_age_at_ride(dataset.trips, dataset.riders)


def ride_time_by_membership_at_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and minutes by the rider's membership as of each trip's start."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.by_membership_at_ride(
        dataset.trips, dataset.riders, dataset.rider_updates
    )
