"""Anomaly checks for activity outside account periods, double charges and overlapping trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.operators.intervals import (
    merge_intervals,
    sum_boundary_events,
    to_boundary_events,
)
from mobility_mart.operators.skew import is_hot_key, lookup_join
from mobility_mart.operators.sliced_window import apply_sliced_window, time_slices
from mobility_mart.schemas import MONEY_TOTAL
from mobility_mart.sources.scratch import materialize

# Sentinel beyond any valid epoch day, for accounts with no start or end date.
_UNBOUNDED_DAYS = 1 << 32


def activity_outside_account(
    trips: DataFrame, payments: DataFrame, riders: DataFrame
) -> DataFrame:
    """Return known riders' trips and payments dated outside all of their account periods."""
    activity = union_by_name(
        drop_nulls(fact_df, time_column).select(
            F.lit(fact_name).alias("fact"),
            F.col(id_column).alias("record_id"),
            "rider_id",
            F.to_date(time_column).alias("activity_date"),
        )
        for fact_df, fact_name, id_column, time_column in (
            (trips, "trips", "trip_id", "started_at"),
            (payments, "payments", "payment_id", "payment_date"),
        )
    )
    day = F.unix_date("activity_date")
    is_covered = F.exists(
        "periods", lambda period: day.between(period["first"], period["last"])
    )
    joined = lookup_join(
        activity, _merge_account_periods(riders), ["rider_id"], sized_like=riders
    )
    return joined.filter(~is_covered).select(activity.columns)


def _merge_account_periods(riders: DataFrame) -> DataFrame:
    """Collect each rider's disjoint account ``periods``, so duplicates cannot grow the array."""
    intervals = drop_nulls(riders, "rider_id").select(
        "rider_id",
        F.coalesce(F.unix_date("account_start_date"), F.lit(-_UNBOUNDED_DAYS)).alias(
            "first"
        ),
        F.coalesce(F.unix_date("account_end_date"), F.lit(_UNBOUNDED_DAYS)).alias(
            "last"
        ),
    )
    is_empty = F.col("last") < F.col("first")
    merged = merge_intervals(intervals.filter(~is_empty), ["rider_id"], max_gap=1)
    periods = merged.select("rider_id", F.struct("first", "last").alias("period"))
    # An interval that ends before it starts covers no days, but its rider still counts as known.
    with_empty = union_by_name([periods, intervals.filter(is_empty).select("rider_id")])
    return with_empty.groupBy("rider_id").agg(F.collect_list("period").alias("periods"))


def find_double_charges(payments: DataFrame) -> DataFrame:
    """Return (rider, date, amount) charges with multiple payment ids, and the excess charged."""
    charge_keys = ["rider_id", "payment_date", "payment_amount"]
    excess = F.col("payment_amount") * (F.col("n_charges") - 1)
    return (
        drop_nulls(payments, "payment_id", *charge_keys)
        .filter(F.col("payment_amount") > 0)
        .select("payment_id", *charge_keys)
        .distinct()
        .groupBy(charge_keys)
        .agg(
            F.count("*").alias("n_charges"),
            F.min("payment_id").alias("first_payment_id"),
        )
        .filter(F.col("n_charges") > 1)
        .withColumn("excess_amount", excess.cast(MONEY_TOTAL))
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that started while the same account had ``n_open`` other trips in progress.

    The count is a running total over start and end events, which avoids a self-join.
    """
    valid_trips = drop_nulls(trips, "rider_id").filter(
        F.col("ended_at") > F.col("started_at")
    )
    intervals = valid_trips.select("trip_id", "rider_id", "started_at", "ended_at")
    is_hot = is_hot_key(trips, ["rider_id"])
    return _find_overlaps_per_rider(intervals.filter(~is_hot)).union(
        _find_overlaps_in_slices(intervals.filter(is_hot))
    )


def _find_overlaps_per_rider(trips: DataFrame) -> DataFrame:
    """Find overlaps for non-hot keys, using one shuffle for deduplication and the running total."""
    open_count = F.sum("step").over(Window.partitionBy("rider_id").orderBy("instant"))
    return (
        to_boundary_events(
            trips.repartition("rider_id").distinct(), "started_at", "ended_at"
        )
        .withColumn("n_open", open_count - 1)
        .filter((F.col("step") > 0) & (F.col("n_open") > 0))
        .select(*trips.columns, "n_open")
    )


def _find_overlaps_in_slices(trips: DataFrame) -> DataFrame:
    """Find overlaps for hot keys (shared accounts) in time slices, with one row per timestamp."""
    distinct_trips = materialize(trips.distinct(), "shared-rides")
    open_counts = apply_sliced_window(
        sum_boundary_events(distinct_trips, ["rider_id"], "started_at", "ended_at"),
        ["rider_id"],
        ["instant"],
        time_slices("instant"),
        running_total={"under_way": F.col("net")},
    )
    overlaps = open_counts.filter(F.col("under_way") > 1).select(
        "rider_id",
        F.col("instant").alias("started_at"),
        (F.col("under_way") - 1).alias("n_open"),
    )
    joined = lookup_join(
        distinct_trips, overlaps, ["rider_id", "started_at"], sized_like=distinct_trips
    )
    return joined.select(*trips.columns, "n_open")
