"""Predict trip duration from route, bike type and start time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.functions.dates import is_weekend
from mobility_mart.functions.measures import BIKE_TYPES, bike_type, trip_seconds
from mobility_mart.learning.linear import fit_linear_regression, indicator, one_hot
from mobility_mart.model.dimensions import with_route_details
from mobility_mart.operators.skew import lookup_join
from mobility_mart.schemas import ROUTE_KEYS
from mobility_mart.sources.scratch import materialize

# Trip count at which a route's history and the global model have equal weight.
_ROUTE_PRIOR_TRIPS = 10
_REG_PARAM = 1e-3
_HOURS_PER_DAY_PART = 3
# Clamp predictions to between one second and about a year to guard against outlier features.
_LOG_SECONDS_RANGE = (0.0, 17.0)


def predict_durations(trips: DataFrame, stations: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted seconds for positive-duration trips on or after ``cutoff``.

    Log duration is regressed on distance, bike type and time of week. Each route's mean residual,
    shrunk toward zero, is then added to account for detours and incorrect station coordinates.
    Both are fitted on materialized aggregates by route and attributes, not on individual trips.
    """
    attributes = {
        "bike_type": bike_type(),
        "on_weekend": is_weekend("started_at"),
        "day_part": F.floor(F.hour("started_at") / _HOURS_PER_DAY_PART),
    }
    enriched = trips.withColumns({"actual_seconds": trip_seconds(), **attributes})
    enriched = enriched.filter(F.col("actual_seconds") > 0)
    is_train = F.col("started_at") < F.lit(cutoff)
    train_df = (
        enriched.filter(is_train)
        .groupBy(*ROUTE_KEYS, *attributes)
        .agg(
            F.count("*").alias("n_trips"),
            F.avg(F.log("actual_seconds")).alias("log_seconds"),
        )
    )
    train_df = with_route_details(materialize(train_df, "duration-cells"), stations)
    n_trips = F.col("n_trips")
    log_seconds = F.col("log_seconds")

    baseline = fit_linear_regression(
        train_df, _build_features(), log_seconds, n_trips, _REG_PARAM
    )
    offset = F.sum(n_trips * (log_seconds - baseline)) / (
        F.sum(n_trips) + _ROUTE_PRIOR_TRIPS
    )
    offsets = materialize(
        train_df.groupBy(ROUTE_KEYS).agg(offset.alias("offset")), "route-offsets"
    )

    low, high = map(F.lit, _LOG_SECONDS_RANGE)
    predicted = F.exp(F.greatest(low, F.least(high, baseline + F.zeroifnull("offset"))))
    test_df = with_route_details(enriched.filter(~is_train), stations)
    return lookup_join(test_df, offsets, ROUTE_KEYS, "left", skewed_like=trips).select(
        "trip_id", "started_at", "actual_seconds", predicted.alias("predicted_seconds")
    )


def _build_features() -> list[Column]:
    km = F.col("distance_km")
    is_round_trip = F.col("start_station_id") == F.col("end_station_id")
    # Linear spline in log distance with knots at these distances. Null distances contribute zero.
    spline_terms = [
        F.log(F.greatest(km / knot, F.lit(1.0))) for knot in (0.1, 0.5, 2.0, 10.0)
    ]
    return [
        *spline_terms,
        indicator(is_round_trip),
        indicator(km.isNull() & ~is_round_trip.eqNullSafe(True)),
        indicator(F.col("on_weekend")),
        *one_hot(F.col("day_part"), range(24 // _HOURS_PER_DAY_PART)),
        *one_hot(F.col("bike_type"), BIKE_TYPES),
    ]
