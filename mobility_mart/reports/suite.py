"""All ten standard reports from the warehouse's catalog tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.reports.ride_time import RideTimeReports
from mobility_mart.reports.rider_months import compute_unit_cost
from mobility_mart.reports.spend import SpendReports
from mobility_mart.schemas import RIDER_MONTH_KEYS
from mobility_mart.session import run_concurrently, use_utc
from mobility_mart.sources.tables import catalog_name, overwrite_table


@dataclass(frozen=True)
class Report:
    """A report's lazily evaluated DataFrame, key columns and headline metric column."""

    rows: DataFrame
    key: list[str]
    headline: str


def standard_reports(
    spark: SparkSession, database: str | None = None, ordered: bool = True
) -> dict[str, Report]:
    """Build the ten reports, keyed by name, from the catalog tables of a loaded warehouse.

    Each fact table is scanned once for all of its small reports and once for the unit-cost report.
    """
    use_utc(spark)
    trips, payments, riders, dates = (
        spark.table(catalog_name(f"dim_{table}", database))
        for table in ("trips", "payments", "riders", "dates")
    )
    options = {"share_pass": True, "ordered": ordered}
    rides, spend = run_concurrently(
        spark,
        [
            partial(RideTimeReports, trips, dates, **options),
            partial(SpendReports, payments, dates, riders, **options),
        ],
    )
    return {
        "ride_time_by_weekday": Report(
            rides.by_weekday(), ["DayOfWeek"], "trips_avg_time_min"
        ),
        "ride_time_by_hour": Report(rides.by_hour(), ["start_hour"], "Avg_time_spent"),
        "top_start_stations": Report(
            rides.top_start_stations(), ["start_station_id"], "trip_duration_hour"
        ),
        "ride_time_by_age": Report(rides.by_age(), ["rider_age"], "trip_duration_hour"),
        "ride_time_by_membership": Report(
            rides.by_membership(riders), ["relation_type"], "share_pct"
        ),
        "spend_by_month": Report(spend.by_month(), ["MonthOfYear"], "payment_amount"),
        "spend_by_quarter": Report(
            spend.by_quarter(), ["QuarterOfYear"], "payment_amount"
        ),
        "spend_by_year": Report(spend.by_year(), ["CalendarYear"], "payment_amount"),
        "spend_by_signup_age": Report(
            spend.by_signup_age(), ["age_at_account_start"], "payment_amount"
        ),
        "rider_month_unit_cost": Report(
            compute_unit_cost(payments, trips, ordered=ordered),
            RIDER_MONTH_KEYS,
            "money_per_minute",
        ),
    }


def write_reports(
    spark: SparkSession, reports: Mapping[str, Report], out_dir: str
) -> None:
    """Write each report to ``<out_dir>/<name>``, preserving row order across part files."""
    run_concurrently(
        spark,
        [
            partial(overwrite_table, report.rows, f"{out_dir}/{name}")
            for name, report in reports.items()
        ],
    )


def union_headline_metrics(reports: Mapping[str, Report]) -> DataFrame:
    """Union all reports into long format (``report``, ``group_key``, ``value``) for dashboards.

    The result is unordered, so the input reports do not need to be sorted.
    """
    return union_by_name(
        report.rows.select(
            F.lit(name).alias("report"),
            F.concat_ws("|", *report.key).alias("group_key"),
            F.col(report.headline).alias("value"),
        )
        for name, report in reports.items()
    )
