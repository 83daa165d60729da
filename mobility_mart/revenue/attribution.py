"""Attribute riders' monthly spend to their trips in the same month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import month_start, year_and_month
from mobility_mart.functions.numbers import ratio, total, integer_divide
from mobility_mart.model.activity import compute_monthly_activity
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.schemas import MONEY_TOTAL


def monthly_coverage(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Count monthly riders who only paid, only rode or both, and sum unmatched spend and trips."""
    has_trips = F.col("n_trips") > 0
    has_payments = F.col("n_payments") > 0
    return (
        compute_monthly_activity(trips, payments)
        .groupBy(year_and_month("month_start"))
        .agg(
            F.count_if(has_trips & has_payments).alias("n_both"),
            F.count_if(~has_trips).alias("n_paid_only"),
            F.count_if(~has_payments).alias("n_rode_only"),
            total(F.when(~has_trips, F.col("spend")))
            .cast(MONEY_TOTAL)
            .alias("idle_spend"),
            total(F.when(~has_payments, F.col("n_trips"))).alias("unpaid_trips"),
        )
    )


def member_spend_by_frequency(
    trips: DataFrame, payments: DataFrame, riders: DataFrame
) -> DataFrame:
    """Aggregate member spend by average trips per active month, rounded down.

    An active month has at least one trip or payment.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n_trips", "spend")]
    members = build_accounts(riders).filter("is_member").select("rider_id")
    return (
        compute_monthly_activity(trips, payments)
        .groupBy("rider_id")
        .agg(F.count("*").alias("n_months"), *sum_exprs)
        .join(members, "rider_id")
        .groupBy(
            integer_divide(F.col("n_trips"), F.col("n_months")).alias("trips_per_month")
        )
        .agg(
            F.count("*").alias("n_members"),
            *sum_exprs,
            F.sum("n_months").alias("n_months")
        )
        .select(
            "trips_per_month",
            "n_members",
            "n_trips",
            F.col("spend").cast(MONEY_TOTAL),
            ratio(F.col("spend"), F.col("n_months")).alias("spend_per_member_month"),
        )
    )


def spend_by_start_station(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each rider-month's spend evenly across its trips, then sum by start station.

    Trips are pre-aggregated to one row per rider, month and station before the window and join.
    """
    rider_month_keys = ["rider_id", "month_start"]
    spend = payments.groupBy(
        "rider_id", month_start("payment_date").alias("month_start")
    ).agg(F.sum("payment_amount").alias("spend"))
    trip_share = F.col("n_trips") / F.sum("n_trips").over(
        Window.partitionBy(rider_month_keys)
    )
    return (
        drop_nulls(trips, "rider_id", "started_at", "start_station_id")
        .groupBy(
            "rider_id",
            month_start("started_at").alias("month_start"),
            "start_station_id",
        )
        .agg(F.count("*").alias("n_trips"))
        .withColumn("share", trip_share)
        .join(spend, rider_month_keys, "left")
        .groupBy("start_station_id")
        .agg(
            F.sum("n_trips").alias("n_trips"),
            total(F.col("share") * F.col("spend")).alias("credited_spend"),
        )
    )
