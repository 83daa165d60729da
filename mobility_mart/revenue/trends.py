"""Monthly revenue growth and rider spend rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import month_start
from mobility_mart.functions.numbers import ratio, total, integer_divide
from mobility_mart.operators.ranking import rank_globally
from mobility_mart.sources.scratch import materialize


def monthly_growth(payments: DataFrame) -> DataFrame:
    """Compute spend, payers and spend growth for every month from the first payment to the last.

    The unpartitioned windows process only one row per month.
    """
    monthly_totals = (
        drop_nulls(payments, "payment_date")
        .groupBy(month_start("payment_date").alias("paid_month"))
        .agg(
            total("payment_amount").alias("spend"),
            F.count_distinct("rider_id").alias("n_payers"),
        )
    )
    # Fill gaps: each month with payments also generates rows for the missing months after it.
    gap_end = F.add_months(F.lead("paid_month").over(Window.orderBy("paid_month")), -1)
    months = F.sequence(
        "paid_month", F.coalesce("until", "paid_month"), F.expr("INTERVAL 1 MONTH")
    )

    def zero_fill_gaps(col_name: str) -> Column:
        has_payments = F.col("month_start") == F.col("paid_month")
        return F.when(has_payments, F.col(col_name)).otherwise(0).alias(col_name)

    def compute_growth(lag_months: int) -> Column:
        prior_spend = F.lag("spend", lag_months).over(Window.orderBy("month_start"))
        return ratio(F.col("spend") - prior_spend, prior_spend)

    return (
        monthly_totals.withColumn("until", gap_end)
        .withColumn("month_start", F.explode(months))
        .select("month_start", zero_fill_gaps("spend"), zero_fill_gaps("n_payers"))
        .withColumns(
            {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
        )
    )


def spend_ranking(payments: DataFrame) -> DataFrame:
    """Rank all paying riders by lifetime spend, with their decile and cumulative revenue share."""
    spend = F.col("spend")
    rider_spend = materialize(
        drop_nulls(payments, "rider_id")
        .groupBy("rider_id")
        .agg(total("payment_amount").alias("spend")),
        "lifetime-spend",
    )
    n_riders, total_revenue = rider_spend.agg(F.count("*"), total(spend)).first()
    ranked = rank_globally(
        rider_spend.withColumn("most_first", -spend),
        ["most_first", "rider_id"],
        {"so_far": spend},
    )
    decile = integer_divide(10 * (F.col("place") - 1), F.lit(n_riders)) + 1
    return ranked.select(
        "rider_id",
        spend,
        "place",
        decile.cast("int").alias("decile"),
        ratio(F.col("so_far"), F.lit(total_revenue)).alias("running_share"),
    )
