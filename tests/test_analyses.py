"""Test analyses on small synthetic inputs with hand-computed expected results."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from mobility_mart.fleet.operations import find_inactive_periods, compute_stock_needs
from mobility_mart.jobs import get_all_jobs
from mobility_mart.model.calendar import covering_calendar
from mobility_mart.model.dataset import Dataset
from mobility_mart.riders.commutes import regular_commutes
from mobility_mart.riders.retention import membership_transitions
from mobility_mart.schemas import PAYMENTS, RIDERS, TRIPS
from mobility_mart.streaming.ingest import PaymentLedger
from mobility_mart.streaming.reports import RiderMonthUnitCost
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_change, csv_line, payment, trip, typed, write_tables

JOBS = get_all_jobs()


def test_stock_needs_include_bikes_returned_within_same_hour(spark):
    trips = [
        trip("round", "2021-07-01 08:05", "2021-07-01 08:50", route=("A", "A"))
    ] * 10
    # B has three arrivals at 09:00 followed by five departures, a shortfall of two bikes.
    trips += [trip("in", "2021-07-01 08:59", "2021-07-01 09:00", route=(None, "B"))] * 3
    trips += [trip("out", "2021-07-01 10:10", "2021-07-01 10:20", route=("B", "B"))] * 5
    stock_needs = compute_stock_needs(typed(spark, TRIPS, trips))
    assert_same_rows(collect_rows(stock_needs), [("A", 1, 10, 0), ("B", 1, 2, 3)])


def test_stock_needs_use_95th_percentile_not_maximum(spark):
    days = [f"2021-07-{day:02d} 08:00" for day in range(1, 21)]
    trips = [
        trip("t", start, route=("A", None))
        for start in [*days, days[1], *[days[0]] * 30]
    ]
    assert collect_rows(compute_stock_needs(typed(spark, TRIPS, trips))) == [
        ("A", 20, 2, 0)
    ]


def test_detects_outage_and_ignores_random_gaps(spark):
    rng = random.Random(0)
    first_day = date(2021, 1, 1)
    departures = [(rng.randrange(200), rng.randrange(365)) for _ in range(70_000)]
    trips = [
        trip("t", str(first_day + timedelta(day)), route=(f"s{station}", None))
        for station, day in [*departures, (7, 99), (7, 130)]
        if not (station == 7 and 100 <= day < 130)
    ]
    periods = find_inactive_periods(typed(spark, TRIPS, trips)).drop("expected_trips")
    assert collect_rows(periods) == [
        ("s7", first_day + timedelta(100), first_day + timedelta(130))
    ]


def test_transitions_distinguish_signups_from_reactivations(spark):
    def make_update(update_id, rider_id, is_member):
        row = {"rider_id": rider_id, "is_member": is_member}
        return make_change(
            update_id, f"2021-07-{update_id:02d}", row, is_deleted=is_member is None
        )

    riders = typed(spark, RIDERS, [{"rider_id": "old", "is_member": "false"}])
    updates = [
        make_update(1, "old", "true"),
        make_update(2, "old", None),
        make_update(3, "old", "true"),
    ]
    updates += [
        make_update(4, "new", "true"),
        make_update(5, "new", "true"),
        make_update(6, "unknown", None),
    ]
    transitions = membership_transitions(riders, typed(spark, RIDERS, updates))
    expected = [
        ("Casual", "Member"),
        ("Member", "Erased"),
        ("Erased", "Member"),
        ("New", "Member"),
    ]
    assert_same_rows(
        collect_rows(transitions),
        [(2021, 7, *transition, 1, 1) for transition in expected],
    )


def test_commute_requires_round_trips_on_multiple_weekdays(spark):
    def make_trip_pair(rider, day, return_station="home"):
        return [
            trip("out", f"2021-07-{day} 08:00", rider=rider, route=("home", "work")),
            trip(
                "back",
                f"2021-07-{day} 17:00",
                rider=rider,
                route=("work", return_station),
            ),
        ]

    # The 17th and 18th are a weekend.
    trips = [
        *make_trip_pair("1", 12),
        *make_trip_pair("1", 12),
        *make_trip_pair("1", 14),
        *make_trip_pair("1", 17),
    ]
    trips += [
        *make_trip_pair("2", 12),
        *make_trip_pair("2", 13, return_station="pub"),
        *make_trip_pair("2", 18),
    ]
    commute = ("1", "home", "work", 2, date(2021, 7, 12), date(2021, 7, 14))
    assert collect_rows(regular_commutes(typed(spark, TRIPS, trips))) == [commute]


def test_calendar_covers_full_years_present_in_fact_tables(spark):
    trips = typed(spark, TRIPS, [trip("a", "2020-12-31 23:59"), trip("b", None)])
    payments = typed(
        spark, PAYMENTS, [payment("1", "2013-06-01", "1"), payment("2", "2020", "1")]
    )
    by_year = covering_calendar(trips, payments).groupBy("CalendarYear")
    date_ranges = by_year.agg(F.count("*"), F.min("dateInt"), F.max("dateInt"))
    expected = [(2013, 365, 20130101, 20131231), (2020, 366, 20200101, 20201231)]
    assert_same_rows(collect_rows(date_ranges), expected)


def test_out_of_range_dates_are_invalid_in_batch_and_streaming(spark, tmp_path):
    raw_dates = [
        "1234567",
        "44197",
        "10000-01-01",
        "-2021-07-01",
        "0000-07-01",
        " 2021-07-01",
    ]
    payments = [payment(str(n), text, "9") for n, text in enumerate(raw_dates)]
    lines = [
        {
            "line_id": n,
            "file_name": "payments.csv",
            "line_text": csv_line(row, PAYMENTS),
        }
        for n, row in enumerate(payments)
    ]
    folder = write_tables(
        tmp_path,
        payments=payments,
        trips=[
            trip("t", text, "2021-07-01 00:10", route=(None, None))
            for text in raw_dates
        ],
        riders=[{"rider_id": "1"}],
        extract_lines=lines,
    )

    def run_job(name):
        return JOBS[name](spark, folder)

    assert collect_rows(run_job("monthly_spend_growth"), "month_start") == [
        (date(2021, 7, 1),)
    ]
    assert run_job("build_covering_calendar").count() == 365
    parse_failures = collect_rows(
        run_job("profile_extracts"), "column_name", "n_unreadable"
    )
    assert {name: n for name, n in parse_failures if n} == {
        "payment_date": 5,
        "started_at": 5,
    }
    assert collect_rows(run_job("quarantine_trips"), "reason") == [("bad_start",)] * 5
    assert (
        collect_rows(run_job("validate_extract_lines"), "bad_column")
        == [("payment_date",)] * 5
    )

    data = Dataset(spark, folder)
    ledger = PaymentLedger(spark, f"{folder}/a")
    costs = RiderMonthUnitCost(spark, f"{folder}/b")
    ledger.add_batch(data.payments, 0)
    costs.add_batch(data.payments, data.trips, data.riders, 0)
    assert ledger.read().count() == len(raw_dates)
    assert collect_rows(costs.read()) == [("1", 2021, 7, 9.0, 1, 10.0, 9.0, 0.9)]
