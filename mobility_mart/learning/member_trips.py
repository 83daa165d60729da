"""Predict whether a trip was taken by a member, using only behavioural features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.functions.dates import is_weekend
from mobility_mart.functions.measures import BIKE_TYPES, bike_type, trip_seconds
from mobility_mart.learning.linear import fit_logistic_regression, indicator, one_hot
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.operators.skew import lookup_join

_REG_PARAM = 0.01
# Durations are bucketed by log2(seconds), from about a minute to over two hours.
_DURATION_BUCKETS = range(6, 14)
# Start hours for night, morning rush, midday, evening rush and evening.
_DAY_PARTS = (0, 6, 10, 16, 19)


def score_trips(trips: DataFrame, riders: DataFrame, cutoff: date) -> DataFrame:
    """Return ``is_member`` and ``member_score`` for known riders' trips on or after ``cutoff``.

    All attributes are bucketed, so the training data aggregates to a count table of bounded size.
    The regression iterates over that table instead of individual trips.
    """
    attributes = _bucket_attributes()
    membership = build_accounts(riders).select("rider_id", "is_member")
    labelled_trips = lookup_join(trips, membership, ["rider_id"]).withColumns(
        attributes
    )
    is_train = F.col("started_at") < F.lit(cutoff)
    counts = labelled_trips.filter(is_train).groupBy("is_member", *attributes).count()
    score = fit_logistic_regression(
        counts, _build_features(), F.col("is_member"), F.col("count"), _REG_PARAM
    )
    return labelled_trips.filter(~is_train).select(
        "trip_id", "rider_id", "started_at", "is_member", score.alias("member_score")
    )


def _bucket_attributes() -> dict[str, Column]:
    min_seconds = F.lit(2 ** _DURATION_BUCKETS[0])
    max_seconds = F.lit(2 ** _DURATION_BUCKETS[-1])
    seconds = trip_seconds()
    hour = F.hour("started_at")
    duration_bucket = F.floor(
        F.log2(F.least(max_seconds, F.greatest(min_seconds, seconds)))
    )
    return {
        "length_band": F.when(seconds > 0, duration_bucket),
        "day_part": F.greatest(*[F.when(hour >= start, start) for start in _DAY_PARTS]),
        "on_weekend": is_weekend("started_at"),
        "bike_type": bike_type(),
        "is_round_trip": F.col("start_station_id") == F.col("end_station_id"),
    }


def _build_features() -> list[Column]:
    on_weekend = F.col("on_weekend")
    day_part = F.col("day_part")
    return [
        *one_hot(F.when(on_weekend, day_part), _DAY_PARTS),
        *one_hot(F.when(~on_weekend, day_part), _DAY_PARTS),
        *one_hot(F.col("length_band"), _DURATION_BUCKETS),
        *one_hot(F.col("bike_type"), BIKE_TYPES),
        indicator(F.col("is_round_trip")),
        indicator(F.isnull("is_round_trip")),
    ]
