"""Streaming jobs that process files from landing directories.

Each job stores its tables and checkpoint under ``root`` and resumes from there. If ``every`` is a
trigger interval such as ``"5 minutes"``, the job runs until stopped; otherwise it processes the
available files and returns. ``data_dir`` is the directory of raw tables that riders are read from.
"""

from datetime import date

from pyspark.sql import SparkSession

from mobility_mart.model.dataset import Dataset
from mobility_mart.schemas import PAYMENTS, RIDERS, TRIPS
from mobility_mart.streaming.ingest import PaymentLedger, RiderDimension, TripIngest
from mobility_mart.streaming.journeys import RiderJourneys
from mobility_mart.streaming.reports import (
    RiderMonthUnitCost,
    StationDemand,
    WeekdayRideTime,
)
from mobility_mart.streaming.sources import stream_bronze, stream_changes, stream_typed


def trips_to_gold(
    spark: SparkSession,
    trips_dir: str,
    data_dir: str,
    root: str,
    as_of: date | None = None,
    every: str | None = None,
) -> None:
    """Ingest incoming trip files into the bronze and gold tables."""
    trips = stream_bronze(spark, trips_dir, TRIPS)
    riders = Dataset(spark, data_dir).riders
    TripIngest(spark, root).start(trips, riders, as_of, every).awaitTermination()


def distinct_payments(
    spark: SparkSession, payments_dir: str, root: str, every: str | None = None
) -> None:
    """Deduplicate incoming payments and append them to the ledger."""
    payments = stream_typed(spark, payments_dir, PAYMENTS)
    PaymentLedger(spark, root).start(payments, every).awaitTermination()


def rider_upserts(
    spark: SparkSession,
    updates_dir: str,
    data_dir: str,
    root: str,
    every: str | None = None,
) -> None:
    """Merge incoming account changes into the rider dimension, creating it on the first run."""
    updates = stream_changes(spark, updates_dir, RIDERS)
    riders = Dataset(spark, data_dir).riders
    RiderDimension(spark, root).start(updates, riders, every).awaitTermination()


def ride_time_by_weekday(
    spark: SparkSession,
    trips_dir: str,
    data_dir: str,
    root: str,
    every: str | None = None,
) -> None:
    """Incrementally update the weekday ride-time report."""
    dataset = Dataset(spark, data_dir)
    trips = stream_typed(spark, trips_dir, TRIPS)
    report = WeekdayRideTime(spark, root)
    report.start(trips, dataset.riders, dataset.dates, every).awaitTermination()


def station_demand(
    spark: SparkSession, trips_dir: str, root: str, every: str | None = None
) -> None:
    """Incrementally update departures per station in sliding one-hour windows."""
    trips = stream_typed(spark, trips_dir, TRIPS)
    StationDemand(spark, root).start(trips, every).awaitTermination()


def rider_journeys(
    spark: SparkSession,
    trips_dir: str,
    root: str,
    period: str = "month",
    every: str | None = None,
) -> None:
    """Incrementally sessionize trips into rider journeys."""
    trips = stream_typed(spark, trips_dir, TRIPS)
    RiderJourneys(spark, root, period).start(trips, every).awaitTermination()


def rider_month_unit_cost(
    spark: SparkSession,
    payments_dir: str,
    trips_dir: str,
    data_dir: str,
    root: str,
    every: str | None = None,
) -> None:
    """Incrementally update each rider's monthly cost per trip and per minute."""
    payments = stream_typed(spark, payments_dir, PAYMENTS)
    trips = stream_typed(spark, trips_dir, TRIPS)
    riders = Dataset(spark, data_dir).riders
    RiderMonthUnitCost(spark, root).start(
        payments, trips, riders, every
    ).awaitTermination()
