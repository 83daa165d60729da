"""Rider retention: cohorts, churn, membership transitions and payment streaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.functions.dates import (
    month_start,
    calendar_months_between,
    year_and_month,
)
from mobility_mart.functions.numbers import ratio, total
from mobility_mart.model.activity import compute_monthly_activity
from mobility_mart.model.dimensions import build_accounts
from mobility_mart.model.history import (
    relation_type_from_state,
    build_rider_states,
    detect_state_changes,
)
from mobility_mart.operators.sliced_window import hot_key_slices


def cohort_retention(
    riders: DataFrame, trips: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the share of each monthly cohort with a trip or payment, by months since sign-up."""
    cohorts = drop_nulls(build_accounts(riders), "opened_on").select(
        "rider_id", month_start("opened_on").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        compute_monthly_activity(trips, payments)
        .join(cohorts, "rider_id")
        .filter(F.col("month_start") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("month_start", "cohort_month").alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def monthly_churn(riders: DataFrame, dates: DataFrame) -> DataFrame:
    """Count accounts open at the start of each calendar month, and those opened and closed in it.

    ``churn_rate`` is the share of accounts open at the start of the month that close during it, so
    it excludes accounts opened and closed in the same month. The unpartitioned window processes
    only one row per month.
    """
    opened = F.col("opened_on")
    closed = F.col("closed_on")
    account_counts = (
        build_accounts(riders)
        .filter(opened <= F.coalesce(closed, opened))
        .groupBy(
            month_start(opened).alias("opened_on"),
            month_start(closed).alias("closed_on"),
        )
        .count()
    )
    n_accounts = F.col("count")
    events = union_by_name(
        [
            dates.select(
                month_start("CalendarDate").alias("month_start"), "CalendarDate"
            ),
            account_counts.select(
                opened.alias("month_start"), n_accounts.alias("n_opened")
            ),
            drop_nulls(account_counts, "closed_on").select(
                closed.alias("month_start"),
                n_accounts.alias("n_closed"),
                F.when(opened < closed, n_accounts).alias("n_churned"),
            ),
        ]
    )
    monthly = events.groupBy("month_start").agg(
        F.count("CalendarDate").alias("calendar_days"),
        *[total(name).alias(name) for name in ("n_opened", "n_closed", "n_churned")],
    )
    net_adds = F.col("n_opened") - F.col("n_closed")
    return (
        monthly.withColumn(
            "n_open", F.sum(net_adds).over(Window.orderBy("month_start")) - net_adds
        )
        .filter(F.col("calendar_days") > 0)
        .withColumn("churn_rate", ratio(F.col("n_churned"), F.col("n_open")))
        .select("month_start", "n_open", "n_opened", "n_closed", "churn_rate")
    )


def membership_transitions(riders: DataFrame, rider_updates: DataFrame) -> DataFrame:
    """Count monthly transitions between ``Member``, ``Casual`` and ``Erased``, and from ``New``.

    ``New`` distinguishes a sign-up from the reactivation of an erased account. Erasing an unknown
    id does not count as a transition.
    """

    def get_status(state_col: str) -> Column:
        erased_label = F.when(F.col(f"{state_col}.is_erased"), "Erased")
        return F.coalesce(f"{state_col}.relation_type", erased_label, F.lit("New"))

    slices = hot_key_slices(rider_updates, ["rider_id"], "valid_from")
    changes = drop_nulls(
        detect_state_changes(build_rider_states(riders, rider_updates), slices),
        "valid_from",
    )
    old_status = get_status("before")
    new_status = get_status("state")
    return (
        changes.filter(
            relation_type_from_state("before") != relation_type_from_state("state")
        )
        .groupBy(
            *year_and_month("valid_from"),
            old_status.alias("was"),
            new_status.alias("became"),
        )
        .agg(
            F.count("*").alias("n_changes"),
            F.count_distinct("rider_id").alias("n_riders"),
        )
    )


def payment_streaks(payments: DataFrame) -> DataFrame:
    """Find each rider's streaks of consecutive months with a charge, and the gap before each.

    The window processes only one row per rider and month.
    """
    rider_window = Window.partitionBy("rider_id").orderBy("month_start")
    gap_months = (
        calendar_months_between("month_start", F.lag("month_start").over(rider_window))
        - 1
    )
    return (
        drop_nulls(payments, "rider_id", "payment_date")
        .filter(F.col("payment_amount") > 0)
        .select("rider_id", month_start("payment_date").alias("month_start"))
        .distinct()
        .withColumn("unpaid", gap_months)
        .withColumn("lapse", F.nullifzero("unpaid"))
        .withColumn("streak", F.count("lapse").over(rider_window))
        .groupBy("rider_id", "streak")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.max("lapse").alias("gap_months"),
        )
        .drop("streak")
    )
