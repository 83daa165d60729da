"""Table build and maintenance jobs that read from a directory of raw tables.

Each job writes its tables under ``out_dir`` (a new scratch directory by default) and returns the
result read back from storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model import history
from mobility_mart.model.calendar import covering_calendar
from mobility_mart.model.dataset import Dataset
from mobility_mart.model.facts import build_gold_trips
from mobility_mart.operators.changes import split_change_log
from mobility_mart.plans.merge import MergedTrips
from mobility_mart.plans.orphans import OrphanTrips, late_riders, filter_trips_by_riders
from mobility_mart.plans.trip_table import MonthlyTrips
from mobility_mart.plans.usage_summary import UsageSummary
from mobility_mart.plans.warehouse import GOLD, Warehouse
from mobility_mart.schemas import TRIPS
from mobility_mart.session import run_concurrently
from mobility_mart.settings import REPORTING_DATE
from mobility_mart.sources.scratch import materialize, scratch_folder


def build_riders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the typed rider dimension."""
    return _create_warehouse(spark, out_dir).overwrite(
        GOLD, "riders", Dataset(spark, data_dir).riders
    )


def build_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the typed payment fact table."""
    return _create_warehouse(spark, out_dir).overwrite(
        GOLD, "payments", Dataset(spark, data_dir).payments
    )


def build_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the typed station dimension."""
    return _create_warehouse(spark, out_dir).overwrite(
        GOLD, "stations", Dataset(spark, data_dir).stations
    )


def build_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the typed trip fact table for known riders, with duration in minutes and rider age."""
    dataset = Dataset(spark, data_dir)
    trips_df = build_gold_trips(dataset.trips, dataset.riders, as_of)
    return _create_warehouse(spark, out_dir).overwrite(GOLD, "trips", trips_df)


def build_covering_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a date dimension covering every year with a trip or payment."""
    dataset = Dataset(spark, data_dir)
    dates_df = covering_calendar(dataset.trips, dataset.payments)
    return _create_warehouse(spark, out_dir).overwrite(GOLD, "dates", dates_df)


def rider_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each rider's membership and address."""
    dataset = Dataset(spark, data_dir)
    history_df = history.rider_history(dataset.riders, dataset.rider_updates)
    return _create_warehouse(spark, out_dir).overwrite(
        GOLD, "rider_history", history_df
    )


def merge_trip_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving, corrected and voided trips into the trip table and return the result."""
    dataset = Dataset(spark, data_dir)
    table = MergedTrips(
        spark, _create_warehouse(spark, out_dir).path(GOLD, "merged_trips")
    )
    table.create(dataset.trips)
    table.merge(dataset.trip_updates)
    return table.read()


def refresh_rider_month_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Refresh the rider-month summary incrementally, applying the trip change log in batches."""
    dataset = Dataset(spark, data_dir)
    summary = UsageSummary(
        spark, f"{_create_warehouse(spark, out_dir).root}/rider_month_usage"
    )
    summary.create(dataset.trips)
    for batch_df in split_change_log(dataset.trip_updates, batches):
        summary.apply(batch_df)
    return summary.read()


def reload_trip_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = "2021-07",
) -> DataFrame:
    """Reload one month's partition from ``extract_lines`` and return totals for every month."""
    dataset = Dataset(spark, data_dir)
    table = MonthlyTrips(
        spark, _create_warehouse(spark, out_dir).path(GOLD, "monthly_trips")
    )
    table.create(dataset.trips)
    table.reload_month(dataset.delivered(TRIPS), month)
    return table.summarize()


def recover_orphan_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Backfill gold with trips whose rider arrived late in the change feed, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark, out_dir)
    trips_df = dataset.trips
    riders_df = dataset.riders
    orphan_table = OrphanTrips(spark, warehouse.path(GOLD, "waiting_trips"))
    run_concurrently(
        spark,
        [
            lambda: warehouse.overwrite(
                GOLD, "trips", build_gold_trips(trips_df, riders_df, as_of)
            ),
            lambda: orphan_table.create(trips_df, riders_df),
        ],
    )
    late_riders_df = materialize(
        late_riders(riders_df, dataset.rider_updates), "late-riders"
    )
    orphan_table.release(late_riders_df, warehouse, as_of)
    return filter_trips_by_riders(warehouse.read(GOLD, "trips"), late_riders_df)


def _create_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, out_dir or scratch_folder(spark, "warehouse"))
