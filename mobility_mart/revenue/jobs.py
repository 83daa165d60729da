"""Job entry points that run the revenue analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.dataset import Dataset
from mobility_mart.revenue import attribution, trends


def monthly_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly payers and spend, with month-over-month and year-over-year spend growth."""
    return trends.monthly_growth(Dataset(spark, data_dir).payments)


def rider_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank riders by descending lifetime spend to show revenue concentration."""
    return trends.spend_ranking(Dataset(spark, data_dir).payments)


def rider_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly riders, spend and trips left unmatched by the unit-cost report."""
    dataset = Dataset(spark, data_dir)
    return attribution.monthly_coverage(dataset.trips, dataset.payments)


def member_spend_by_ride_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member spend by ride frequency."""
    dataset = Dataset(spark, data_dir)
    return attribution.member_spend_by_frequency(
        dataset.trips, dataset.payments, dataset.riders
    )


def spend_by_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each station based on the trips that start there."""
    dataset = Dataset(spark, data_dir)
    return attribution.spend_by_start_station(dataset.trips, dataset.payments)
