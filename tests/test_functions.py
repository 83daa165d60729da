"""Tests for type casting, rounding and the calendar, compared with plain Python and NumPy."""

import calendar
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from mobility_mart.functions.dates import fiscal_month, fiscal_year
from mobility_mart.functions.geo import great_circle_km
from mobility_mart.functions.measures import trip_minutes
from mobility_mart.functions.numbers import round_half_even, percent_of_total
from mobility_mart.model.calendar import build_calendar
from mobility_mart.model.facts import build_gold_trips
from mobility_mart.model.typed import apply_extract_schema
from mobility_mart.schemas import PAYMENTS, RIDERS, STATIONS, TRIPS
from tests.compare import collect_rows
from tests.tables import trip, typed

# The unparseable strings are synthetic test values.
PARSING_CASES = {
    (RIDERS, "birthday_date"): {
        " 2021-2-7\t": date(2021, 2, 7),
        "2021-02-07Tanything": date(2021, 2, 7),
        "2021": date(2021, 1, 1),
        "2021-02-30": None,
        "02/07/2021": None,
    },
    (RIDERS, "is_member"): {
        " Y ": True,
        "1": True,
        "NO": False,
        "f": False,
        "member": None,
    },
    (TRIPS, "started_at"): {
        "2021-02-07": datetime(2021, 2, 7),
        "2021-02-07T08:05": datetime(2021, 2, 7, 8, 5),
        "2021-02-07 08:05:09.1234567-03:00": datetime(2021, 2, 7, 11, 5, 9, 123456),
        "2021-02-07 24:00:00": None,
        "NULL": None,
    },
    (PAYMENTS, "payment_amount"): {
        "9.755": Decimal("9.76"),
        "-9.755": Decimal("-9.76"),
        " 1e2 ": Decimal(100),
        "$9.75": None,
        "99999999999999.99": None,
    },
    (STATIONS, "station_lat"): {" 41.875 ": 41.875, "430": 430.0, "43,62": None},
}


@pytest.mark.parametrize(
    ("extract", "column"), PARSING_CASES, ids=[name for _, name in PARSING_CASES]
)
def test_casts_valid_strings_and_nulls_invalid_ones(spark, extract, column):
    cases = PARSING_CASES[extract, column]
    df = typed(spark, extract, [{column: text} for text in cases])
    assert collect_rows(df, column) == [(value,) for value in cases.values()]


def test_rejects_wrong_column_count(spark):
    with pytest.raises(ValueError, match="needs 4 columns, but has 1"):
        apply_extract_schema(spark.range(1), PAYMENTS)


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Chicago"})
    trips = typed(spark, TRIPS, [trip("t", "1970-01-01 01:00:00")])
    assert trips.select(F.unix_seconds("started_at"), F.hour("started_at")).first() == (
        3600,
        1,
    )


def test_rider_age_uses_current_date_by_default(spark):
    birthday = str(date.today() - timedelta(400))
    riders = typed(spark, RIDERS, [{"rider_id": "1", "birthday_date": birthday}])
    trips = typed(spark, TRIPS, [trip("t", "2021-01-01")])
    assert collect_rows(build_gold_trips(trips, riders), "rider_age") == [(1,)]


def test_trip_minutes_rounds_half_away_from_zero(spark):
    trips = spark.range(-4000, 4000).withColumns(
        {
            "started_at": F.timestamp_seconds(F.lit(0.9)),
            "ended_at": F.timestamp_seconds("id"),
        }
    )
    assert trips.filter(trip_minutes() != F.round(F.col("id") / 60)).isEmpty()


@pytest.mark.parametrize("places", [0, 2])
def test_report_rounding_matches_numpy(spark, places):
    df = spark.range(-20_000, 20_000).select((F.col("id") / 1000).alias("value"))
    inputs, rounded = np.array(
        df.select("*", round_half_even(df.value, places)).collect()
    ).T
    assert np.array_equal(rounded, np.round(inputs, places))
    assert not np.signbit(rounded[rounded == 0]).any()


def test_percent_of_total_is_null_when_total_is_zero(spark):
    assert (
        collect_rows(spark.range(-1, 2).select(percent_of_total(F.col("id"))))
        == [(None,)] * 3
    )


def test_calendar_matches_python(spark):
    def build_expected_row(day: date) -> tuple:
        fiscal_fields = []
        for first_month in (10, 7):
            fiscal_fields += [
                day.year + (day.month >= first_month),
                (day.month - first_month) % 12 + 1,
            ]
        return (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            calendar.month_name[day.month],
            day.month,
            calendar.day_name[day.weekday()],
            day.isoweekday() % 7 + 1,
            day.isoweekday(),
            "NY"[day.weekday() < 5],
            day.day,
            "NY"[(day + timedelta(1)).day == 1],
            day.timetuple().tm_yday,
            day.isocalendar().week,
            (day.month + 2) // 3,
            *fiscal_fields,
        )

    expected = [
        build_expected_row(date(2013, 2, 1) + timedelta(days)) for days in range(3288)
    ]
    assert collect_rows(build_calendar(spark)) == expected


def test_calendar_rejects_end_date_before_start_date(spark):
    with pytest.raises(ValueError, match="before it begins"):
        build_calendar(spark, date(2021, 1, 2), date(2021, 1, 1))


def test_fiscal_year_starting_in_january_matches_calendar_year(spark):
    day = F.lit(date(2021, 12, 31))
    assert spark.range(1).select(fiscal_year(day, 1), fiscal_month(day, 1)).first() == (
        2021,
        12,
    )


def test_great_circle_km_handles_identical_antipodal_and_null_points(spark):
    pairs = [
        ((10.0, 20.0), (10.0, 20.0)),
        ((10.0, 20.0), (-10.0, -160.0)),
        ((10.0, 20.0), None),
    ]
    point_type = "struct<lat: double, long: double>"
    df = spark.createDataFrame(pairs, f"one {point_type}, other {point_type}")
    distances = collect_rows(df.select(great_circle_km(df.one, df.other)))
    assert distances == [(0.0,), (pytest.approx(math.pi * 6371),), (None,)]
