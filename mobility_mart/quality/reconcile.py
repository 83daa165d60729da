"""Reconciliation of raw totals against report totals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.measures import trip_minutes
from mobility_mart.functions.numbers import total
from mobility_mart.schemas import MONEY_TOTAL
from mobility_mart.settings import CALENDAR_BEGIN, CALENDAR_END


def reconcile(
    trips: DataFrame,
    payments: DataFrame,
    riders: DataFrame,
    begin: date = CALENDAR_BEGIN,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Total each fact's rows and minutes or amount by ``outcome`` (reported or exclusion reason).

    ``n_joined`` and ``total_joined`` include the fan-out from duplicate rider ids, as reports do.
    Each fact table is pre-aggregated to at most three rows per rider, so the join has no hot keys.
    """

    def aggregate_by_rider(
        df: DataFrame, fact_name: str, day: Column, measure: Column
    ) -> DataFrame:
        outcome = (
            F.when(day.isNull(), "no_date")
            .when(day.between(begin, end), "reported")
            .otherwise("outside_calendar")
        )
        return df.groupBy(
            F.lit(fact_name).alias("fact"), "rider_id", outcome.alias("by_date")
        ).agg(
            F.count("*").alias("n_rows"),
            total(measure).cast(MONEY_TOTAL).alias("total"),
        )

    rider_totals = union_by_name(
        [
            aggregate_by_rider(
                trips, "trips", F.to_date("started_at"), trip_minutes().cast("long")
            ),
            aggregate_by_rider(
                payments, "payments", F.col("payment_date"), F.col("payment_amount")
            ),
        ]
    )
    rider_row_counts = riders.groupBy("rider_id").agg(F.count("*").alias("copies"))
    fan_out = F.col("copies")
    outcome = F.when(fan_out.isNull(), "unknown_rider").otherwise(F.col("by_date"))
    return (
        rider_totals.join(rider_row_counts, "rider_id", "left")
        .groupBy("fact", outcome.alias("outcome"))
        .agg(
            total("n_rows").alias("n_rows"),
            total("total").cast(MONEY_TOTAL).alias("total"),
            total(F.col("n_rows") * fan_out).alias("n_joined"),
            total(F.col("total") * fan_out).cast(MONEY_TOTAL).alias("total_joined"),
        )
    )
