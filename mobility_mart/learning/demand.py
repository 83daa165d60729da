"""Forecast daily departures per station.

Each forecast is the expected network-wide trip count for that day of the week multiplied by the
station's share. Both are computed from aggregates, so no per-station model is needed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import DAYS_IN_52_WEEKS, is_weekend
from mobility_mart.functions.numbers import ratio, total
from mobility_mart.sources.scratch import materialize

_RECENT_WEEKS = 8
_SHARE_HALF_LIFE_DAYS = 56
# Recent trip count at which a station's weekend share and the network prior have equal weight.
_DAY_TYPE_PRIOR_TRIPS = 50
# Daily network trip count at which last year's seasonal change is shrunk by half.
_SEASON_PRIOR_DAILY_TRIPS = 5


def forecast_departures(trips: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` of departures from ``first_day`` using only earlier trips, with actuals."""
    daily = materialize(
        drop_nulls(trips, "start_station_id", "started_at")
        .groupBy("start_station_id", F.to_date("started_at").alias("ride_date"))
        .agg(F.count("*").alias("actual_trips")),
        "daily-departures",
    )
    history = daily.withColumn("age", F.datediff(F.lit(first_day), "ride_date")).filter(
        "age > 0"
    )
    decayed = F.col("actual_trips") * F.pow(0.5, F.col("age") / _SHARE_HALF_LIFE_DAYS)
    weekend = is_weekend("ride_date")
    aggs = [
        total(decayed).alias("all_days"),
        total(F.when(weekend, decayed)).alias("weekends"),
    ]
    network = history.agg(*aggs, _weekday_levels(days).alias("levels")).first()

    level = F.element_at(F.lit(network.levels), F.dayofweek("ride_date"))
    horizon = F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1))
    actuals = daily.filter(F.col("ride_date") >= first_day)
    return (
        history.groupBy("start_station_id")
        .agg(*aggs)
        .withColumn("ride_date", F.explode(horizon))
        .join(actuals, ["start_station_id", "ride_date"], "left")
        .select(
            "start_station_id",
            "ride_date",
            F.zeroifnull("actual_trips").alias("actual_trips"),
            F.greatest(level * _station_share(network), F.lit(0.0)).alias(
                "forecast_trips"
            ),
        )
    )


def _station_share(network: Row) -> Column:
    """Return a station's share of network trips for the date's day type (weekend or weekday)."""
    prior_share = network.weekends / network.all_days if network.all_days else 0.0
    trips = F.col("all_days")
    prior_trips = _DAY_TYPE_PRIOR_TRIPS
    weekend_trips = (
        trips * (F.col("weekends") + prior_trips * prior_share) / (trips + prior_trips)
    )
    weekend_share = ratio(weekend_trips, F.lit(network.weekends))
    weekday_share = ratio(
        trips - weekend_trips, F.lit(network.all_days - network.weekends)
    )
    return F.when(is_weekend("ride_date"), weekend_share).otherwise(weekday_share)


def _weekday_levels(days: int) -> Column:
    """Aggregate recent mean network trips by day of week, scaled by last year's seasonality."""
    age = F.col("age")
    trips = F.col("actual_trips")
    recent_days = 7 * _RECENT_WEEKS

    def smoothed_mean(min_age: int, max_age: int) -> Column:
        mean = total(F.when(age.between(min_age, max_age), trips)) / (
            max_age - min_age + 1
        )
        return F.nullifzero(mean) + _SEASON_PRIOR_DAILY_TRIPS

    after = smoothed_mean(max(1, DAYS_IN_52_WEEKS - days + 1), DAYS_IN_52_WEEKS)
    before = smoothed_mean(DAYS_IN_52_WEEKS + 1, DAYS_IN_52_WEEKS + recent_days)
    # A service launch during last year's baseline window would inflate the seasonal factor.
    first_week = smoothed_mean(
        DAYS_IN_52_WEEKS + recent_days - 6, DAYS_IN_52_WEEKS + recent_days
    )
    seasonal_factor = F.coalesce(
        F.when(first_week.isNotNull(), after / before), F.lit(1.0)
    )
    recent_weekday = F.when(age <= recent_days, F.dayofweek("ride_date"))
    recent_trips = [total(F.when(recent_weekday == day, trips)) for day in range(1, 8)]
    return F.array([seasonal_factor * count / _RECENT_WEEKS for count in recent_trips])
