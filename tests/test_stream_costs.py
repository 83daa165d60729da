"""Test streaming read, shuffle and write volumes, and the handling of edge-case rows."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mobility_mart.riders.journeys import build_journeys
from mobility_mart.schemas import PAYMENTS, RIDERS, TRIPS
from mobility_mart.sources.partitioned import PartitionedTable
from mobility_mart.streaming.journeys import RiderJourneys
from mobility_mart.streaming.reports import RiderMonthUnitCost, StationDemand
from mobility_mart.streaming.sources import stream_typed
from tests.compare import assert_same_rows, collect_rows
from tests.costs import measured_work
from tests.tables import payment, trip, typed
from tests.test_streaming import LandingFolder

N_ROWS = 1_000
HOUR = timedelta(minutes=60)
QUARTER_HOUR = timedelta(minutes=15)


def make_departure(started_at: str | None, station_id: str | None = "S") -> dict:
    return trip("a", started_at) | {"start_station_id": station_id}


def test_rewrite_scans_existing_and_staged_rows_once(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), spark.range(0).schema, "part")
    table.create(spark.range(N_ROWS).withColumn("part", F.col("id") % 2))
    with measured_work(spark) as metrics:
        table.rewrite(["0", "1"], lambda df: df.withColumn("part", F.lit("1")))
    assert collect_rows(table.read().groupBy("part").count()) == [("1", N_ROWS)]
    table.rewrite(["1"], lambda df: df.filter(F.lit(False)))
    assert table.read().isEmpty()
    assert metrics.read == 2 * N_ROWS


def test_departure_batch_is_written_once_not_per_window(spark, tmp_path):
    demand = StationDemand(spark, str(tmp_path), math.inf)
    hourly_departures_df = spark.range(N_ROWS).select(
        F.lit("S").alias("start_station_id"),
        F.timestamp_seconds(F.col("id") * 3_600).alias("started_at"),
    )
    with measured_work(spark) as metrics:
        demand.add_batch(hourly_departures_df, 0)
    demand.fold()
    assert demand.table.base.read().count() == 4 * N_ROWS
    assert metrics.shuffled == metrics.written == N_ROWS


@pytest.mark.parametrize("fold_share", [0, math.inf])
def test_edge_case_departures_are_counted_in_four_sliding_windows(
    spark, tmp_path, fold_share
):
    start_times = [
        "2022-01-01 00:00",
        "2021-07-01 00:44:59.999999",
        "1969-12-31 23:59:59.5",
    ]
    valid_rows = [
        make_departure(ts, station) for ts in start_times for station in ("S", "S", "")
    ]
    invalid_rows = [
        make_departure(None),
        make_departure("soon"),
        make_departure(start_times[0], None),
    ]
    demand = StationDemand(spark, str(tmp_path), fold_share)
    for batch_id, rows in enumerate(
        [invalid_rows, valid_rows + invalid_rows, valid_rows]
    ):
        demand.add_batch(typed(spark, TRIPS, rows), batch_id)

    expected = Counter()
    for row in valid_rows * 2:
        ts = datetime.fromisoformat(row["started_at"])
        for n in range(4):
            window_start = ts - (ts - datetime.min) % QUARTER_HOUR - n * QUARTER_HOUR
            expected[row["start_station_id"], window_start, window_start + HOUR] += 1
    assert_same_rows(
        collect_rows(demand.read()), [(*window, n) for window, n in expected.items()]
    )


def test_pending_full_window_count_does_not_affect_overlapping_windows(spark, tmp_path):
    demand = StationDemand(spark, str(tmp_path), math.inf)
    noon = datetime(2021, 7, 1, 12)
    full_window_rows = [("S", noon, noon + HOUR, 5, "2021-07")]
    demand.table.batches.append(
        spark.createDataFrame(full_window_rows, demand.table.base.schema), 0
    )
    demand.add_batch(typed(spark, TRIPS, [make_departure("2021-07-01 12:20")]), 1)
    counts = collect_rows(demand.read().orderBy("window_start"), "departures")
    assert [n for (n,) in counts] == [1, 1, 6, 1]


def one_trip_per_rider(day: str) -> list[dict]:
    return [trip(str(n), f"{day} 08:00", f"{day} 08:10", str(n)) for n in range(N_ROWS)]


def test_journeys_scan_incoming_trips_once(spark, tmp_path):
    journeys = RiderJourneys(spark, str(tmp_path), fold_share=math.inf)
    trips = LandingFolder(spark, tmp_path, TRIPS)
    trips.receive(*one_trip_per_rider("2021-07-01"))
    with measured_work(spark) as metrics:
        journeys.start(stream_typed(*trips.source)).awaitTermination()
    assert metrics.written == N_ROWS <= metrics.read < 1.1 * N_ROWS


def test_compaction_does_not_reaggregate_merged_journeys(spark, tmp_path, no_broadcast):
    journeys = RiderJourneys(spark, str(tmp_path), fold_share=math.inf)
    shuffle_ratios = []
    for batch_id in range(2):
        event_time = F.timestamp_seconds(F.col("id") * 3_600 + batch_id)
        trip_columns = {
            "rider_id": F.lit("1"),
            "started_at": event_time,
            "ended_at": event_time,
        }
        journeys.add_batch(spark.range(N_ROWS).withColumns(trip_columns), batch_id)
        with measured_work(spark) as metrics:
            journeys.fold()
        shuffle_ratios.append(round(metrics.shuffled / N_ROWS))
    assert collect_rows(journeys.read().groupBy("n_trips").count()) == [(2, N_ROWS)]
    # Both compactions repartition their output. The second also shuffles to join the existing
    # rows and merge them with the new ones.
    assert shuffle_ratios == [1, 4]


@pytest.mark.parametrize("fold_share", [0, math.inf])
def test_streaming_journeys_match_batch_on_edge_cases(
    spark, tmp_path, no_broadcast, fold_share
):
    june_trip = trip("a", "2021-06-30 23:00", "2021-06-30 23:40")
    invalid_rows = [
        june_trip | {"rider_id": None},
        june_trip | {"ended_at": "2021-06-01"},
        trip("b", "soon"),
    ]
    batches = [
        invalid_rows,
        [
            june_trip,
            june_trip,
            june_trip | {"rider_id": "2"},
            trip(None, "2021-07-09", "2021-07-09"),
        ],
        [trip("a", "2021-07-01 00:10", "2021-07-01 00:20"), *invalid_rows],
    ]
    journeys = RiderJourneys(spark, str(tmp_path), fold_share=fold_share)
    trips = LandingFolder(spark, tmp_path, TRIPS)
    for rows in batches:
        trips.receive(*rows)
        journeys.start(stream_typed(*trips.source)).awaitTermination()
    expected_df = build_journeys(
        typed(spark, TRIPS, [row for rows in batches for row in rows])
    )
    streamed_rows = collect_rows(journeys.read())
    assert_same_rows(streamed_rows, collect_rows(expected_df.drop("trip_minutes")))
    assert sorted(n_trips for *_, n_trips in streamed_rows) == [1, 1, 3]


def test_unit_cost_scans_each_stream_once_and_handles_edge_cases(spark, tmp_path):
    report = RiderMonthUnitCost(spark, str(tmp_path), math.inf)
    riders = typed(
        spark, RIDERS, [{"rider_id": rider_id} for rider_id in ("1", "2", "2", None)]
    )
    payments = LandingFolder(spark, tmp_path, PAYMENTS)
    trips = LandingFolder(spark, tmp_path, TRIPS)
    payment_row = payment("p", "2021-07-01", "2")
    trip_row = trip("a", "2021-07-04", "2021-07-04 00:10")
    for landing, row, null_fields in (
        (payments, payment_row, {"payment_amount": None}),
        (trips, trip_row, {"trip_id": None}),
    ):
        bad_date_row = row | {"payment_date": "soon", "started_at": "soon"}
        unmatched_rows = [row | {"rider_id": rider_id} for rider_id in (None, "9")]
        landing.receive(
            *[row] * N_ROWS,
            row | null_fields | {"rider_id": "2"},
            bad_date_row,
            *unmatched_rows,
        )
    streams = stream_typed(*payments.source), stream_typed(*trips.source)
    with measured_work(spark) as metrics:
        report.start(*streams, riders).awaitTermination()
    assert sorted(collect_rows(report.read())) == [
        ("1", 2021, 7, 2.0 * N_ROWS, N_ROWS, 10.0 * N_ROWS, 2.0, 0.2),
        ("2", 2021, 7, 0.0, 0, 20.0, None, 0.0),
    ]
    assert 2 * N_ROWS <= metrics.read < 2.2 * N_ROWS
