"""Lifetime trip and payment metrics per rider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.functions.measures import relation_type, trip_minutes
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.operators.ranking import most_frequent


def lifetime_summary(
    riders: DataFrame, trips: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize lifetime trips, minutes, spend and most frequent start station.

    The result has one row per known rider, including riders with no activity.
    """
    rider_station_stats = trips.groupBy("rider_id", "start_station_id").agg(
        F.count("*").alias("n_trips"),
        F.sum(trip_minutes()).alias("trip_minutes"),
        F.min("started_at").alias("first_ride_at"),
        F.max("started_at").alias("last_ride_at"),
    )
    trip_stats = rider_station_stats.groupBy("rider_id").agg(
        F.sum("n_trips").alias("n_trips"),
        F.sum("trip_minutes").alias("trip_minutes"),
        F.min("first_ride_at").alias("first_ride_at"),
        F.max("last_ride_at").alias("last_ride_at"),
        most_frequent("start_station_id", "n_trips").alias("usual_station_id"),
    )
    payment_stats = payments.groupBy("rider_id").agg(
        F.count("*").alias("n_payments"), F.sum("payment_amount").alias("spend")
    )
    return (
        build_accounts(riders)
        .select("rider_id", relation_type().alias("relation_type"))
        .join(trip_stats, "rider_id", "left")
        .join(payment_stats, "rider_id", "left")
        .fillna(0, ["n_trips", "trip_minutes", "n_payments", "spend"])
    )
