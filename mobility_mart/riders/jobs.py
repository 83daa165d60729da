"""Job entry points that run the rider analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.dataset import Dataset
from mobility_mart.riders import commutes, households, journeys, lifetime, retention


def rider_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rider's lifetime trips, minutes, spend and most frequent start station."""
    dataset = Dataset(spark, data_dir)
    return lifetime.lifetime_summary(dataset.riders, dataset.trips, dataset.payments)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each sign-up month cohort."""
    dataset = Dataset(spark, data_dir)
    return retention.cohort_retention(dataset.riders, dataset.trips, dataset.payments)


def monthly_account_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of open accounts and the churn rate for each month."""
    dataset = Dataset(spark, data_dir)
    return retention.monthly_churn(dataset.riders, dataset.dates)


def membership_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly sign-ups, conversions, erasures and reactivations from the change feed."""
    dataset = Dataset(spark, data_dir)
    return retention.membership_transitions(dataset.riders, dataset.rider_updates)


def regular_commutes(
    spark: SparkSession, data_dir: str, min_days: int = 2
) -> DataFrame:
    """Find the station pairs between which each rider makes regular weekday round trips."""
    return commutes.regular_commutes(Dataset(spark, data_dir).trips, min_days)


def payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rider's streaks of consecutive paid months and the gaps between them."""
    return retention.payment_streaks(Dataset(spark, data_dir).payments)


def rider_journeys(
    spark: SparkSession, data_dir: str, stop_minutes: int = journeys.MAX_STOP_MINUTES
) -> DataFrame:
    """Sessionize each rider's trips into journeys, allowing gaps of up to ``stop_minutes``."""
    return journeys.build_journeys(Dataset(spark, data_dir).trips, stop_minutes)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into people and households by matching name, address and birth date."""
    return households.linked_accounts(Dataset(spark, data_dir).riders)
