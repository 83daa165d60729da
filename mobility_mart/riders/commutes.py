"""Detect regular commutes from trip history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import is_weekend

_NOON_HOUR = 12


def regular_commutes(trips: DataFrame, min_days: int = 2) -> DataFrame:
    """Find each rider's home and work stations with round trips on at least ``min_days`` weekdays.

    Outbound trips start before noon and return trips at or after noon. Swapping the stations of
    return trips gives both directions the same grouping key, which avoids a self-join.
    """
    start = F.col("start_station_id")
    end = F.col("end_station_id")
    is_outbound = F.hour("started_at") < _NOON_HOUR
    return (
        drop_nulls(trips, "rider_id")
        .filter((start != end) & ~is_weekend("started_at"))
        .groupBy(
            "rider_id",
            F.when(is_outbound, start).otherwise(end).alias("home_station_id"),
            F.when(is_outbound, end).otherwise(start).alias("work_station_id"),
            F.to_date("started_at").alias("day"),
        )
        .agg((F.bool_or(is_outbound) & F.bool_or(~is_outbound)).alias("rode_both_ways"))
        .filter("rode_both_ways")
        .groupBy("rider_id", "home_station_id", "work_station_id")
        .agg(
            F.count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("n_days") >= min_days)
    )
