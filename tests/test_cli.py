"""End-to-end CLI tests, from loading source files to running reports, jobs and streams."""

import shutil

import pytest

from mobility_mart.cli import main
from mobility_mart.streaming.ingest import PaymentLedger, RiderDimension, TripIngest
from mobility_mart.streaming.journeys import RiderJourneys
from mobility_mart.streaming.reports import (
    RiderMonthUnitCost,
    StationDemand,
    WeekdayRideTime,
)
from tests.compare import collect_rows
from tests.delivery import write_delivery
from tests.tables import make_change, write_tables


def run(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with a loaded warehouse and a streaming input directory per fact file."""
    folder = tmp_path_factory.mktemp("cli")
    source = write_delivery(folder / "delivery")
    run(
        "load",
        source,
        folder / "warehouse",
        "--database",
        "cli",
        "--as-of",
        "2022-03-01",
    )
    for extract in ("trips", "payments"):
        (folder / extract).mkdir()
        shutil.copy(f"{source}/{extract}.csv", folder / extract)
    return folder


def test_report(spark, home, tmp_path):
    run("report", home / "warehouse", tmp_path, "--database", "cli")
    assert len(list(tmp_path.iterdir())) == 10
    assert collect_rows(spark.read.parquet(f"{tmp_path}/spend_by_year")) == [
        (2021, 37.5),
        (2022, 9.0),
    ]


def test_publish(spark, home, tmp_path):
    run("publish", home / "warehouse", tmp_path, "--database", "cli_published")
    assert spark.table("cli_published.dim_dates").count() == 3288


def test_sql(home, capsys):
    run("sql", home / "warehouse", "SELECT max(rider_age) AS oldest FROM dim_trips")
    assert "|42 " in capsys.readouterr().out


def test_job_with_parameter(spark, home, tmp_path):
    bronze_dir = home / "warehouse" / "bronze"
    output_dir = tmp_path / "result"
    run("job", "top_start_stations", bronze_dir, "--k", 1, "--save-to", output_dir)
    assert collect_rows(spark.read.parquet(str(output_dir))) == [("S1", 154.0, 2.57)]


@pytest.mark.parametrize(
    ("name", "inputs", "table", "n_rows"),
    [
        ("trips_to_gold", ["trips", "warehouse/bronze"], TripIngest, 8),
        ("distinct_payments", ["payments"], PaymentLedger, 8),
        ("ride_time_by_weekday", ["trips", "warehouse/bronze"], WeekdayRideTime, 4),
        ("station_demand", ["trips"], StationDemand, 27),
        ("rider_journeys", ["trips"], RiderJourneys, 7),
        (
            "rider_month_unit_cost",
            ["payments", "trips", "warehouse/bronze"],
            RiderMonthUnitCost,
            5,
        ),
    ],
)
def test_stream(spark, home, tmp_path, name, inputs, table, n_rows):
    run("stream", name, *[home / folder for folder in inputs], tmp_path)
    assert table(spark, str(tmp_path)).read().count() == n_rows


def test_rerun_preserves_upserted_riders(spark, home, tmp_path):
    write_tables(
        tmp_path, rider_updates=[make_change(7, "2022-01-01", {"rider_id": "1"})]
    )
    (tmp_path / "updates").mkdir()
    shutil.copy(tmp_path / "rider_updates.parquet", tmp_path / "updates")
    for _ in range(2):
        run(
            "stream",
            "rider_upserts",
            tmp_path / "updates",
            home / "warehouse/bronze",
            tmp_path,
        )
    assert ("1", 7) in collect_rows(
        RiderDimension(spark, str(tmp_path)).read(), "rider_id", "update_id"
    )
