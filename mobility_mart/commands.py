"""Scheduler entry points for daily warehouse tasks, parameterized by plain paths and dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.plans.load import WarehouseLoad
from mobility_mart.plans.publish import Releases
from mobility_mart.plans.warehouse import Warehouse
from mobility_mart.reports.adhoc import run_query
from mobility_mart.reports.suite import standard_reports, write_reports
from mobility_mart.settings import CALENDAR_BEGIN, CALENDAR_END
from mobility_mart.sources.csv import CsvDialect
from mobility_mart.sources.tables import DEFAULT_FORMAT


def load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    database: str | None = None,
    table_format: str = DEFAULT_FORMAT,
    as_of: date | None = None,
    calendar_begin: date = CALENDAR_BEGIN,
    calendar_end: date = CALENDAR_END,
    separator: str = ",",
    multiline: bool = False,
    load_id: str | None = None,
) -> None:
    """Replace the warehouse by a delivery of four CSV extracts.

    Give the id of a load that stopped to resume it; the log shows each load's id.
    """
    overrides = {
        name: value for name, value in (("as_of", as_of), ("load_id", load_id)) if value
    }
    WarehouseLoad(
        Warehouse(spark, warehouse_dir, database, table_format),
        source_dir,
        calendar_begin=calendar_begin,
        calendar_end=calendar_end,
        dialect=CsvDialect(separator, multiline),
        **overrides,
    ).run()


def report(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str,
    database: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Write the ten standard reports from a loaded warehouse, one table per report."""
    # Re-register the tables because an in-memory catalog does not persist between runs.
    Warehouse(spark, warehouse_dir, database, table_format).register()
    write_reports(spark, standard_reports(spark, database), out_dir)


def publish(
    spark: SparkSession,
    warehouse_dir: str,
    releases_dir: str,
    database: str = "published",
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Publish the gold tables as a release that isolates readers from in-progress loads."""
    gold_tables = Warehouse(
        spark, warehouse_dir, table_format=table_format
    ).gold_by_name()
    Releases(spark, releases_dir, database).publish(gold_tables)


def sql(
    spark: SparkSession,
    warehouse_dir: str,
    question: str,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Run a SQL query against dim_riders, dim_payments, dim_stations, dim_trips and dim_dates."""
    gold_tables = Warehouse(
        spark, warehouse_dir, table_format=table_format
    ).gold_by_name()
    return run_query(spark, question, **gold_tables)
