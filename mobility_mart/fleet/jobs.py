"""Fleet analytics jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.fleet import occupancy, operations, routes, stations
from mobility_mart.model.dataset import Dataset


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with trip count, mean duration and distance."""
    data = Dataset(spark, data_dir)
    return routes.route_matrix(data.trips, data.stations)


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with unusually long durations for their route, e.g. after a failed docking."""
    return routes.find_duration_outliers(Dataset(spark, data_dir).trips)


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrivals, departures and net flow per station for rebalancing planning."""
    return stations.compute_hourly_flow(Dataset(spark, data_dir).trips)


def station_stock_needs(
    spark: SparkSession, data_dir: str, percent: int = 95
) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to meet a service level."""
    return operations.compute_stock_needs(Dataset(spark, data_dir).trips, percent)


def station_quiet_spells(
    spark: SparkSession, data_dir: str, false_alarms: float = 0.05
) -> DataFrame:
    """Find statistically significant station inactivity, such as outages, closures or data loss."""
    return operations.find_inactive_periods(
        Dataset(spark, data_dir).trips, false_alarms
    )


def top_stations_per_month(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each month's top start stations by ride time, with their previous month's rank."""
    return stations.get_monthly_top_stations(Dataset(spark, data_dir).trips, k)


def nearby_station_demand(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5
) -> DataFrame:
    """Compare each station's departures with those of other stations within a radius."""
    data = Dataset(spark, data_dir)
    return stations.compute_nearby_demand(data.trips, data.stations, radius_km)


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of bikes in use for fleet sizing."""
    return occupancy.compute_daily_peaks(Dataset(spark, data_dir).trips)


def ride_time_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate ride time across the clock hours a trip spans, rather than to its start hour."""
    return occupancy.ride_time_by_clock_hour(Dataset(spark, data_dir).trips)
