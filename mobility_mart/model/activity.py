"""Trip and payment activity aggregated to the shared rider-month grain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.functions.dates import month_start
from mobility_mart.functions.numbers import total


def compute_monthly_activity(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Return ``n_trips``, ``n_payments`` and ``spend`` per rider and ``month_start`` with activity.

    Unioning the facts needs one shuffle and no outer join, and partial aggregation reduces hot
    rider keys before the shuffle.
    """
    trip_events = trips.select(
        "rider_id",
        month_start("started_at").alias("month_start"),
        F.lit(True).alias("is_trip"),
    )
    payment_events = payments.select(
        "rider_id",
        month_start("payment_date").alias("month_start"),
        F.lit(False).alias("is_trip"),
        "payment_amount",
    )
    return (
        drop_nulls(
            union_by_name([trip_events, payment_events]), "rider_id", "month_start"
        )
        .groupBy("rider_id", "month_start")
        .agg(
            F.count_if("is_trip").alias("n_trips"),
            F.count_if(~F.col("is_trip")).alias("n_payments"),
            total("payment_amount").alias("spend"),
        )
    )
