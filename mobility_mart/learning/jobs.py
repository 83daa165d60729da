"""ML jobs that run on a directory of raw tables. Predictions include actuals for backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.learning import closure, demand, destination, member_trips, segments
from mobility_mart.learning.trip_duration import predict_durations
from mobility_mart.model.dataset import Dataset
from mobility_mart.settings import FORECAST_START, REPORTING_DATE, TRAINING_CUTOFF


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each trip's duration from its route, bike type and start time."""
    data = Dataset(spark, data_dir)
    return predict_durations(data.trips, data.stations, cutoff)


def classify_member_trips(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score trips by membership probability to identify casual riders who might subscribe."""
    data = Dataset(spark, data_dir)
    return member_trips.score_trips(data.trips, data.riders, cutoff)


def forecast_station_demand(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Forecast daily departures per station for ``days`` days starting at ``first_day``."""
    return demand.forecast_departures(Dataset(spark, data_dir).trips, first_day, days)


def predict_account_closure(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each open account's probability of closing in the next six months."""
    data = Dataset(spark, data_dir)
    return closure.score_accounts(data.riders, data.trips, data.payments, cutoff)


def predict_destination(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the top three end stations to recommend at the start of each trip."""
    return destination.predict_destinations(Dataset(spark, data_dir).trips, cutoff)


def cluster_stations(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster stations by hourly usage profile, such as commuter or leisure."""
    return segments.cluster_stations(Dataset(spark, data_dir).trips, k)


def segment_riders(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE, k: int = 5
) -> DataFrame:
    """Segment riders by frequency, weekend usage, recency and spend."""
    data = Dataset(spark, data_dir)
    return segments.segment_riders(data.trips, data.payments, as_of, k)
