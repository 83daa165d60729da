"""Traffic metrics and duration outliers per route (a directed pair of station ids)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.measures import trip_minutes, trip_seconds
from mobility_mart.model.dimensions import with_route_details
from mobility_mart.operators.quantiles import exact_percentiles
from mobility_mart.operators.skew import lookup_join
from mobility_mart.schemas import ROUTE_KEYS
from mobility_mart.sources.scratch import materialize


def route_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the trip count, mean minutes, station names and distance for each observed route."""
    routes = (
        drop_nulls(trips, *ROUTE_KEYS)
        .groupBy(ROUTE_KEYS)
        .agg(F.count("*").alias("n_trips"), F.avg(trip_minutes()).alias("avg_minutes"))
    )
    return with_route_details(routes, stations, skewed_like=trips).select(
        *ROUTE_KEYS, "start_name", "end_name", "n_trips", "avg_minutes", "distance_km"
    )


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Add ``trip_seconds`` and keep trips with both station ids and a positive duration."""
    with_duration = drop_nulls(trips, *ROUTE_KEYS).withColumn(
        "trip_seconds", trip_seconds()
    )
    return with_duration.filter(F.col("trip_seconds") > 0)


def find_duration_outliers(trips: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return trips whose duration exceeds ``Q3 + iqr_multiplier * IQR`` for their route."""
    valid_trips = filter_valid_trips(trips)
    percentiles = {"q1_seconds": 25, "q3_seconds": 75}
    quartiles = exact_percentiles(valid_trips, ROUTE_KEYS, "trip_seconds", percentiles)
    # With fewer than four trips the third quartile is the longest trip, so none can exceed it.
    baselines = materialize(quartiles.filter(F.col("n_rows") >= 4), "quartiles")
    q1, q3 = F.col("q1_seconds"), F.col("q3_seconds")
    return (
        lookup_join(valid_trips, baselines, ROUTE_KEYS)
        .filter(F.col("trip_seconds") > q3 + iqr_multiplier * (q3 - q1))
        .select("trip_id", *ROUTE_KEYS, "trip_seconds", q1, q3)
    )
