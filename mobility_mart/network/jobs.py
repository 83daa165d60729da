"""Jobs that run station graph analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.dataset import Dataset
from mobility_mart.network import station_graph


def station_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute station PageRank to estimate where bikes would accumulate without rebalancing."""
    return station_graph.station_rank(Dataset(spark, data_dir).trips, damping)


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas that can be rebalanced mostly independently."""
    return station_graph.find_service_areas(Dataset(spark, data_dir).trips)


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest station to each reachable station."""
    return station_graph.compute_travel_times(Dataset(spark, data_dir).trips)
