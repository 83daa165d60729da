"""Spend reports by month, quarter, year and age at sign-up.

The reports cover known riders' payments, including refunds, dated within the date dimension.
Amounts are summed as exact decimals before casting to double, so no total depends on partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, sort_in_single_partition
from mobility_mart.functions.dates import year_and_month
from mobility_mart.functions.measures import age_at_account_start
from mobility_mart.functions.numbers import total
from mobility_mart.model.facts import join_calendar, weight_by_rider_rows
from mobility_mart.schemas import PAYMENTS
from mobility_mart.sources.scratch import materialize

_AGE_COLUMN = "age_at_account_start"


class SpendReports:
    """The four spend reports over typed payments, the date dimension and typed riders.

    With ``share_pass``, payments are joined to riders once and the reports read materialized totals
    per day and age. Otherwise, each report is an independent lazy plan. Rows are unsorted unless
    ``ordered`` is set.
    """

    def __init__(
        self,
        payments: DataFrame,
        dates: DataFrame,
        riders: DataFrame,
        share_pass: bool = False,
        ordered: bool = True,
    ):
        self._payments = payments
        self._dates = dates
        self._riders = riders
        self._ordered = ordered
        self._daily = None
        if share_pass:
            grouped = self._spend(by_age=True).groupBy("payment_date", _AGE_COLUMN)
            self._daily = materialize(
                grouped.agg(F.sum("spend").alias("spend")), "daily-spend"
            )

    def by_month(self) -> DataFrame:
        """Return spend by month of the year, across all years."""
        return self._by_period("MonthOfYear", "CalendarMonth")

    def by_quarter(self) -> DataFrame:
        """Return spend by quarter of the year, across all years."""
        return self._by_period("QuarterOfYear")

    def by_year(self) -> DataFrame:
        """Return spend by calendar year."""
        return self._by_period("CalendarYear")

    def by_signup_age(self) -> DataFrame:
        """Return spend by rider age at sign-up, rounded to whole units, highest total first."""
        with_calendar = join_calendar(
            self._spend(by_age=True), "payment_date", self._dates
        )
        totals = (
            drop_nulls(with_calendar, _AGE_COLUMN)
            .groupBy(_AGE_COLUMN)
            .agg(total("spend").alias("spend"))
        )
        rounded_spend = F.bround("spend").cast("double").alias("payment_amount")
        return self._sorted(totals, F.desc("spend"), _AGE_COLUMN).select(
            _AGE_COLUMN, rounded_spend
        )

    def _by_period(self, period: str, *labels: str) -> DataFrame:
        totals = (
            join_calendar(
                self._spend(by_age=False), "payment_date", self._dates, period, *labels
            )
            .groupBy(period, *labels)
            .agg(total("spend").cast("double").alias("payment_amount"))
        )
        return self._sorted(totals.select(period, "payment_amount", *labels), period)

    def _sorted(self, df: DataFrame, *sort_keys: Column | str) -> DataFrame:
        return sort_in_single_partition(df, *sort_keys) if self._ordered else df

    def _spend(self, by_age: bool) -> DataFrame:
        if self._daily is not None:
            return self._daily
        rider_attributes = [age_at_account_start().alias(_AGE_COLUMN)] if by_age else []
        weighted = weight_by_rider_rows(self._payments, self._riders, *rider_attributes)
        return weighted.withColumn("spend", F.col("payment_amount") * F.col("copies"))


def earliest_payments(payments: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest payments in a deterministic order, numbered in ``position``."""
    sort_keys = ("payment_date", "payment_id", "rider_id", "payment_amount")
    sort_order = [F.asc_nulls_last(key) for key in sort_keys]
    position = F.row_number().over(Window.orderBy(*sort_order))
    return (
        payments.orderBy(*sort_order)
        .limit(n)
        .select(
            position.alias("position"),
            *PAYMENTS.columns,
            *year_and_month("payment_date")
        )
    )
