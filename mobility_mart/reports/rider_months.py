"""Spend, usage and unit cost per rider and month, not limited to the date dimension's range.

``trips`` holds gold trips or, if ``riders`` is given, typed trips with a duration column. Typed
trips are aggregated first, and the sums are then multiplied by the number of matching rider rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.functions.dates import year_and_month
from mobility_mart.functions.numbers import rounded_ratio, total
from mobility_mart.model.facts import (
    counted_minutes,
    counted_trips,
    sum_trip_minutes,
    scale_by_rider_rows,
    sum_trip_counts,
)
from mobility_mart.schemas import RIDER_MONTH_KEYS

_USAGE_COLUMNS = ("n_of_trips", "time_of_trips")


def spend(payments: DataFrame) -> DataFrame:
    """Sum payments per rider and month, with a label such as 90520217 for rider 905 in July 2021.

    The label is for display only. It is not unique across rider-months, so it is never a join key.
    """
    return (
        drop_nulls(payments, "rider_id", "payment_date")
        .groupBy("rider_id", *year_and_month("payment_date"))
        .agg(total("payment_amount").cast("double").alias("payment_amount"))
        .withColumn("paymentsbymonth_id", F.concat_ws("", *RIDER_MONTH_KEYS))
    )


def aggregate_usage(trips: DataFrame, riders: DataFrame | None = None) -> DataFrame:
    """Return trip counts and minutes per rider and start month."""
    totals = (
        drop_nulls(trips, "rider_id", "started_at")
        .groupBy("rider_id", *year_and_month("started_at"))
        .agg(
            sum_trip_counts(trips).alias("n_of_trips"),
            sum_trip_minutes(trips).alias("time_of_trips"),
        )
    )
    return (
        totals
        if riders is None
        else scale_by_rider_rows(totals, riders, _USAGE_COLUMNS)
    )


def compute_unit_cost(
    payments: DataFrame,
    trips: DataFrame,
    riders: DataFrame | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Compute cost per trip and per minute for each rider-month with both a payment and a trip."""
    costs = matched(with_unit_costs(aggregate_totals(payments, trips, riders)))
    return costs.orderBy(*RIDER_MONTH_KEYS) if ordered else costs


def aggregate_totals(
    payments: DataFrame, trips: DataFrame, riders: DataFrame | None = None
) -> DataFrame:
    """Return exact spend, gold trip count and minutes per rider-month; null where a fact is absent.

    The facts are unioned and aggregated in one shuffle, which avoids a join and hot-key skew.
    """
    payment_measures = drop_nulls(payments, "rider_id", "payment_date").select(
        "rider_id",
        *year_and_month("payment_date"),
        F.zeroifnull("payment_amount").alias("payment_amount"),
    )
    trip_measures = drop_nulls(trips, "rider_id", "started_at").select(
        "rider_id",
        *year_and_month("started_at"),
        counted_trips(trips).alias("n_of_trips"),
        counted_minutes(trips).alias("time_of_trips"),
    )
    sums = [F.sum(name).alias(name) for name in ("payment_amount", *_USAGE_COLUMNS)]
    totals = (
        union_by_name([payment_measures, trip_measures])
        .groupBy(RIDER_MONTH_KEYS)
        .agg(*sums)
    )
    return (
        totals
        if riders is None
        else scale_by_rider_rows(totals, riders, _USAGE_COLUMNS, "left")
    )


def matched(rider_months: DataFrame) -> DataFrame:
    """Filter to rider-months with both payments and trips, and cast spend to double."""
    matched_months = drop_nulls(rider_months, "payment_amount", "n_of_trips")
    return matched_months.withColumn(
        "payment_amount", F.col("payment_amount").cast("double")
    )


def with_unit_costs(rider_months: DataFrame) -> DataFrame:
    """Add unit cost columns to rider-month totals. A cost is null where its divisor is 0."""
    amount = F.col("payment_amount")
    return rider_months.withColumns(
        {
            "money_per_trip": rounded_ratio(amount, F.col("n_of_trips")),
            "money_per_minute": rounded_ratio(amount, F.col("time_of_trips")),
        }
    )
