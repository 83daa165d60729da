"""Test that streams update on every micro-batch, handle late data and replay idempotently."""

import math
import os
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mobility_mart.model.calendar import build_calendar
from mobility_mart.schemas import PAYMENTS, RIDERS, TRIPS, Extract
from mobility_mart.streaming.ingest import PaymentLedger, RiderDimension, TripIngest
from mobility_mart.streaming.journeys import RiderJourneys
from mobility_mart.streaming.reports import (
    RiderMonthUnitCost,
    StationDemand,
    WeekdayRideTime,
)
from mobility_mart.streaming.sources import stream_bronze, stream_changes, stream_typed
from tests.compare import assert_same_rows, data_file_mtimes, collect_rows
from tests.failures import crash_before_commit, crash_while_copying
from tests.tables import SCHEMAS, make_change, csv_line, payment, trip, typed

# Immediate compaction with a crash after or during it, and deferred compaction.
CRASH_AND_COMPACTION_CASES = [
    (crash_before_commit, 0),
    (crash_while_copying, 0),
    (crash_before_commit, math.inf),
]


class LandingFolder:
    """Landing directory that serves as the streaming file source for an extract."""

    def __init__(self, spark, parent: Path, extract: Extract):
        self._extract, self._numbers = extract, count()
        self._folder = parent / f"new-{extract.name}"
        self._folder.mkdir()
        self.source = (spark, str(self._folder), extract)

    def receive(self, *rows: dict, written_at: datetime | None = None) -> None:
        """Write rows to a new file atomically, so a running query never reads a partial file."""
        staging_file = self._folder.parent / "upload"
        if "update_id" in rows[0]:
            pq.write_table(
                pa.Table.from_pylist(list(rows), SCHEMAS["rider_updates"]), staging_file
            )
        else:
            staging_file.write_text(
                "\n".join(csv_line(row, self._extract) for row in rows)
            )
        if written_at:
            os.utime(staging_file, (written_at.timestamp(), written_at.timestamp()))
        staging_file.rename(self._folder / str(next(self._numbers)))


@pytest.fixture
def trips(spark, tmp_path):
    return LandingFolder(spark, tmp_path, TRIPS)


@pytest.fixture
def payments(spark, tmp_path):
    return LandingFolder(spark, tmp_path, PAYMENTS)


@pytest.fixture
def riders(spark):
    return typed(spark, RIDERS, [{"rider_id": rider_id} for rider_id in "122"])


def process_available_input(start_query, crash=None) -> None:
    """Process all available input. If `crash` is given, fail once with it and then restart."""
    if crash:
        with crash(), pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_trips_are_written_to_bronze_and_gold_exactly_once(
    spark, tmp_path, trips, riders
):
    ingest = TripIngest(spark, str(tmp_path))

    def start_query():
        return ingest.start(stream_bronze(*trips.source), riders)

    assert ingest.read().isEmpty()
    trips.receive(trip("a", " 2021-07-01 "), trip("lost", "2021-07-01", rider="9"))
    process_available_input(start_query)
    trips.receive(trip("a", " 2021-07-01 "), trip("b", "2010-01-01", rider="2"))
    process_available_input(start_query, crash_before_commit)
    assert sorted(collect_rows(ingest.read(), "trip_id")) == [
        ("a",),
        ("a",),
        ("b",),
        ("b",),
    ]
    raw_start_times = [" 2021-07-01 ", " 2021-07-01 ", "2010-01-01", "2021-07-01"]
    assert (
        sorted(text for (text,) in collect_rows(ingest.bronze.read(), "_c2"))
        == raw_start_times
    )


def test_weekday_report_updates_after_each_batch(
    spark, tmp_path, trips, riders, no_broadcast
):
    report = WeekdayRideTime(spark, str(tmp_path))

    def start_query():
        return report.start(stream_typed(*trips.source), riders, build_calendar(spark))

    trips.receive(trip("a", "2021-07-04 08:00", "2021-07-04 08:10"))
    process_available_input(start_query)
    assert collect_rows(report.read()) == [(1, 10.0, 1, 10.0, "Sunday")]
    trips.receive(
        trip("b", "2020-07-05 08:00", "2020-07-05 08:05", "2"), trip("c", "2010-01-01")
    )
    mtimes_before = data_file_mtimes(tmp_path / "report")
    process_available_input(start_query, crash_before_commit)
    assert collect_rows(report.read()) == [(1, 20.0, 3, 6.67, "Sunday")]
    assert mtimes_before.items() < data_file_mtimes(tmp_path / "report").items()


@pytest.mark.parametrize("crash, fold_share", CRASH_AND_COMPACTION_CASES)
def test_late_trips_update_existing_windows(spark, tmp_path, trips, crash, fold_share):
    demand = StationDemand(spark, str(tmp_path), fold_share)

    def start_query():
        return demand.start(stream_typed(*trips.source))

    trips.receive(trip("a", "2021-07-01 00:00"), trip("b", "2021-12-24 12:00"))
    process_available_input(start_query)
    demand.fold()
    december_mtimes = data_file_mtimes(tmp_path / "windows" / "window_month=2021-12")
    trips.receive(trip("late", "2021-07-01 00:29:59.9"))
    process_available_input(start_query, crash)
    counts = collect_rows(demand.read().orderBy("window_start"), "departures")
    assert [n for (n,) in counts] == [1, 2, 2, 2, 1, 1, 1, 1, 1]
    assert (
        data_file_mtimes(tmp_path / "windows" / "window_month=2021-12")
        == december_mtimes
    )


def test_running_query_processes_new_files(spark, tmp_path, trips):
    demand = StationDemand(spark, str(tmp_path))
    query = demand.start(stream_typed(*trips.source), every="100 milliseconds")
    try:
        for expected in (1, 2):
            trips.receive(trip("a", "2021-07-01 12:00"))
            query.processAllAvailable()
            assert collect_rows(demand.read(), "departures") == [(expected,)] * 4
    finally:
        query.stop()


def test_file_with_old_mtime_is_ingested(spark, tmp_path, payments):
    ledger = PaymentLedger(spark, str(tmp_path))
    query = ledger.start(stream_typed(*payments.source), every="100 milliseconds")
    try:
        payments.receive(payment("new", "2021-07-01", "1"))
        query.processAllAvailable()
        payments.receive(
            payment("old", "2021-07-01", "1"), written_at=datetime(2021, 7, 1)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(ledger.read(), "payment_id")) == [("new",), ("old",)]


def test_ledger_deduplicates_payments(spark, tmp_path, payments):
    ledger = PaymentLedger(spark, str(tmp_path))

    def start_query():
        return ledger.start(stream_typed(*payments.source))

    null_date_row = payment("2", None, None, None)
    null_id_row = payment(None, "2021-07-01", "1")
    payments.receive(
        payment("1", "2013-02-01", "9.75"), null_date_row, null_date_row, null_id_row
    )
    process_available_input(start_query)
    reformatted_row = payment("1", "2013-2-1", "9.750")
    new_amount_row = payment("1", "2013-2-1", "5")
    payments.receive(reformatted_row, new_amount_row, null_date_row, null_id_row)
    process_available_input(start_query, crash_before_commit)
    expected = [("1",), ("1",), ("2",), (None,), (None,)]
    assert_same_rows(collect_rows(ledger.read(), "payment_id"), expected)


@pytest.mark.parametrize("period", ["month", "day"])
@pytest.mark.parametrize("crash, fold_share", CRASH_AND_COMPACTION_CASES)
def test_late_trip_merges_two_journeys(
    spark, tmp_path, trips, crash, fold_share, period
):
    journeys = RiderJourneys(spark, str(tmp_path), period, fold_share=fold_share)

    def start_query():
        return journeys.start(stream_typed(*trips.source))

    trips.receive(
        trip("a", "2021-06-30 23:00", "2021-06-30 23:40"),
        trip("c", "2021-07-01 00:50", "2021-07-01 01:00"),
    )
    process_available_input(start_query)
    assert collect_rows(journeys.read(), "n_trips") == [(1,), (1,)]
    journeys.fold()
    trips.receive(trip("b", "2021-07-01 00:10", "2021-07-01 00:20"))
    process_available_input(start_query, crash)
    merged_journey = ("1", datetime(2021, 6, 30, 23), datetime(2021, 7, 1, 1), 3)
    assert collect_rows(journeys.read()) == [merged_journey]


def test_unit_cost_requires_rows_from_both_streams(
    spark, tmp_path, payments, trips, riders
):
    report = RiderMonthUnitCost(spark, str(tmp_path))

    def start_query():
        return report.start(
            stream_typed(*payments.source), stream_typed(*trips.source), riders
        )

    trips.receive(trip("a", "2021-07-04 08:00", "2021-07-04 08:10"))
    process_available_input(start_query)
    assert report.read().isEmpty()
    payments.receive(
        payment("1", "2021-07-01", "9.00"), payment("2", "2021-08-01", "9.00")
    )
    process_available_input(start_query, crash_before_commit)
    assert collect_rows(report.read()) == [("1", 2021, 7, 9.0, 1, 10.0, 9.0, 0.9)]


def test_stale_update_does_not_override_newer_update_or_delete(spark, tmp_path, riders):
    dimension = RiderDimension(spark, str(tmp_path))
    updates = LandingFolder(spark, tmp_path, RIDERS)

    def start_query():
        return dimension.start(stream_changes(*updates.source), riders)

    updates.receive(
        make_change(1, "2021-07-02", {"rider_id": "1"}, is_deleted=True),
        make_change(2, "2021-07-02", {"rider_id": "2"}),
    )
    process_available_input(start_query)
    updates.receive(
        *[make_change(10 + n, "2021-07-01", {"rider_id": str(n)}) for n in (1, 2, 3)]
    )
    process_available_input(start_query, crash_before_commit)
    assert sorted(collect_rows(dimension.read(), "rider_id", "update_id")) == [
        ("2", 2),
        ("3", 13),
    ]
