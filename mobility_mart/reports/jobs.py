"""Report jobs that run on a directory of raw tables."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from mobility_mart.model import facts
from mobility_mart.model.dataset import Dataset
from mobility_mart.plans.warehouse import Warehouse
from mobility_mart.reports import adhoc, ride_time, rider_months, spend, suite
from mobility_mart.settings import REPORTING_DATE
from mobility_mart.sources.scratch import scratch_folder


def ride_time_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean trip minutes by day of the week."""
    return _ride_time_reports(spark, data_dir).by_weekday()


def ride_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean trip minutes by start hour."""
    return _ride_time_reports(spark, data_dir).by_hour()


def weekly_ride_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and minutes per ISO week, split into weekdays and weekends."""
    data = Dataset(spark, data_dir)
    return ride_time.by_week(
        facts.build_weighted_trips(data.trips, data.riders), data.dates
    )


def top_start_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` start stations by total trip minutes."""
    return _ride_time_reports(spark, data_dir).top_start_stations(k)


def ride_time_by_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return total trip minutes and hours by rider age."""
    return _ride_time_reports(spark, data_dir, facts.rider_age(as_of)).by_age()


def ride_time_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split of ride time between members and casual riders."""
    data = Dataset(spark, data_dir)
    reports = ride_time.RideTimeReports(facts.with_duration(data.trips), data.dates)
    return reports.by_membership(data.riders, is_gold=False)


def spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by month of the year, across all years."""
    return _spend_reports(spark, data_dir).by_month()


def spend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by quarter of the year, across all years."""
    return _spend_reports(spark, data_dir).by_quarter()


def spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by calendar year."""
    return _spend_reports(spark, data_dir).by_year()


def spend_by_signup_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by rider age at sign-up."""
    return _spend_reports(spark, data_dir).by_signup_age()


def rider_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per rider and month."""
    return rider_months.spend(Dataset(spark, data_dir).payments)


def rider_month_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and minutes per rider and month."""
    data = Dataset(spark, data_dir)
    return rider_months.aggregate_usage(facts.with_duration(data.trips), data.riders)


def rider_month_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost per trip and per minute for each rider and month."""
    data = Dataset(spark, data_dir)
    return rider_months.compute_unit_cost(
        data.payments, facts.with_duration(data.trips), data.riders
    )


def trip_star(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Join trips to the date and rider dimensions for analysis in other tools."""
    data = Dataset(spark, data_dir)
    return facts.trip_star(data.trips, data.dates, data.riders, as_of)


def payment_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to the date and rider dimensions for analysis in other tools."""
    data = Dataset(spark, data_dir)
    return facts.payment_star(data.payments, data.dates, data.riders)


def preview_earliest_payments(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the ``n`` earliest payments as a preview of the table."""
    return spend.earliest_payments(Dataset(spark, data_dir).payments, n)


def fiscal_spend_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per fiscal month and fiscal year to date using Spark SQL."""
    data = Dataset(spark, data_dir)
    views = {"fact_payments": data.payments, "calendar_days": data.dates}
    return adhoc.run_query(spark, adhoc.FISCAL_SPEND_SQL, **views)


def run_all_reports(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Register gold tables in a dedicated database and return every report's headline metrics."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(
        spark, scratch_folder(spark, "reports"), f"reports_{uuid.uuid4().hex}"
    )
    warehouse.store_gold(
        riders=data.riders,
        payments=data.payments,
        trips=facts.build_gold_trips(data.trips, data.riders, as_of),
        dates=data.dates,
    )
    return suite.union_headline_metrics(
        suite.standard_reports(spark, warehouse.database, ordered=False)
    )


def _ride_time_reports(
    spark: SparkSession, data_dir: str, *rider_attributes: Column
) -> ride_time.RideTimeReports:
    data = Dataset(spark, data_dir)
    trips = facts.build_weighted_trips(data.trips, data.riders, *rider_attributes)
    return ride_time.RideTimeReports(trips, data.dates)


def _spend_reports(spark: SparkSession, data_dir: str) -> spend.SpendReports:
    data = Dataset(spark, data_dir)
    return spend.SpendReports(data.payments, data.dates, data.riders)
