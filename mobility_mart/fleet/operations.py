"""Station inventory requirements and inactivity detection for fleet operations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.fleet.stations import build_dock_events
from mobility_mart.frames import drop_nulls
from mobility_mart.operators.quantiles import exact_percentiles
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import materialize


def compute_stock_needs(trips: DataFrame, percent: int = 95) -> DataFrame:
    """Compute the midnight stock that covers every trip on ``percent``% of a station's active days.

    Each day requires bikes equal to its maximum deficit and free docks equal to its maximum
    surplus. Events with the same timestamp are netted. Running totals are computed per hour and
    then offset by the hour's opening balance, so a busy station cannot overload a single task.
    """
    hour_window = Window.partitionBy("station_id", "hour").orderBy("instant")
    day_window = Window.partitionBy("station_id", "day").orderBy("hour")
    opening_balance = F.col("carried")
    metrics = {
        "bikes_needed": -F.min(opening_balance + F.col("low")),
        "free_docks_needed": F.max(opening_balance + F.col("high")),
    }
    daily_needs = (
        build_dock_events(trips)
        .groupBy("station_id", "instant")
        .agg(F.sum(F.when(F.col("is_arrival"), 1).otherwise(-1)).alias("net"))
        .withColumn("hour", F.date_trunc("hour", "instant"))
        .withColumn("rise", F.sum("net").over(hour_window))
        .groupBy("station_id", "hour")
        .agg(
            F.sum("net").alias("net"),
            F.min("rise").alias("low"),
            F.max("rise").alias("high"),
        )
        .withColumn("day", F.to_date("hour"))
        .withColumn("carried", F.sum("net").over(day_window) - F.col("net"))
        .groupBy("station_id", "day")
        .agg(
            *[
                F.greatest(expr, F.lit(0)).alias(metric)
                for metric, expr in metrics.items()
            ]
        )
        .unpivot("station_id", list(metrics), "need", "amount")
    )

    def pivot_metric(metric: str) -> Column:
        return F.max(F.when(F.col("need") == metric, F.col("enough"))).alias(metric)

    return (
        exact_percentiles(
            daily_needs, ["station_id", "need"], "amount", {"enough": percent}
        )
        .groupBy("station_id", F.col("n_rows").alias("active_days"))
        .agg(*map(pivot_metric, metrics))
    )


def find_inactive_periods(trips: DataFrame, false_alarms: float = 0.05) -> DataFrame:
    """Find statistically significant runs of days with no departures from a station.

    Expected trips are the station's share of all departures since its first active day, multiplied
    by network departures during the gap. This controls for seasonality and weather. ``resumed_on``
    is null if the station is still inactive. The window functions run on daily aggregates.

    Under a Poisson model, the probability of zero trips when x are expected is exp(-x). The gap
    after every active day is tested, so a Bonferroni correction limits the expected number of
    false positives across all tests to ``false_alarms``.
    """
    station_daily = materialize(
        drop_nulls(trips, "start_station_id", "started_at")
        .groupBy("start_station_id", F.to_date("started_at").alias("day"))
        .agg(F.count("*").alias("departures")),
        "daily-departures",
    )
    min_expected_trips = math.log(max(1, station_daily.count()) / false_alarms)
    day_desc_window = Window.orderBy(F.desc("day"))
    network_daily = (
        station_daily.groupBy("day")
        .agg(F.sum("departures").alias("that_day"))
        .withColumn("from_then", F.sum("that_day").over(day_desc_window))
    )

    station_window = Window.partitionBy("start_station_id")
    lead_window = station_window.orderBy("day")
    network_trips_in_gap = (
        F.col("from_then")
        - F.col("that_day")
        - F.lead("from_then", 1, 0).over(lead_window)
    )
    share = F.sum("departures").over(station_window) / F.max("from_then").over(
        station_window
    )
    return (
        lookup_join(station_daily, network_daily, ["day"])
        .select(
            "start_station_id",
            F.date_add("day", 1).alias("quiet_from"),
            F.lead("day").over(lead_window).alias("resumed_on"),
            (share * network_trips_in_gap).alias("expected_trips"),
        )
        .filter(F.col("expected_trips") >= min_expected_trips)
    )
