"""Test the warehouse end to end: CSV loads, reruns, restarts, reports and atomic publishing."""

import threading
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mobility_mart.plans.load import WarehouseLoad
from mobility_mart.plans.publish import Releases
from mobility_mart.plans.warehouse import BRONZE, GOLD, GOLD_TABLES, Warehouse
from mobility_mart.reports import jobs, suite
from mobility_mart.sources.csv import CsvDialect
from mobility_mart.sources.tables import CatalogConflict
from tests.compare import assert_same_rows, data_file_mtimes, collect_rows
from tests.delivery import write_delivery

AS_OF = date(2022, 3, 1)

REPORTS = {
    "ride_time_by_weekday": [
        (1, 33, 3, 11.0, "Sunday"),
        (2, 150, 2, 75.0, "Monday"),
        (3, 45, 1, 45.0, "Tuesday"),
        (7, 0, 1, 0.0, "Saturday"),
    ],
    "ride_time_by_hour": [
        (8, 154, 3, 51.33),
        (9, -1, 1, -1.0),
        (12, 0, 1, 0.0),
        (17, 45, 1, 45.0),
        (23, 30, 1, 30.0),
    ],
    "top_start_stations": [("S1", 154, 2.57), ("S2", 29, 0.48)],
    "ride_time_by_age": [(22, 150, 2.5), (31, 33, 0.55), (42, 0, 0.0)],
    "ride_time_by_membership": [("Casual", 150, 2, 66.67), ("Member", 78, 1, 33.33)],
    "spend_by_month": [(1, 9.0, "January"), (2, 28.5, "February"), (7, 9.0, "July")],
    "spend_by_quarter": [(1, 37.5), (3, 9.0)],
    "spend_by_year": [(2021, 37.5), (2022, 9.0)],
    "spend_by_signup_age": [(30, 18), (18, 10), (32, 9)],
    "rider_month_unit_cost": [
        ("1", 2021, 2, 9.0, 3, 33, 3.0, 0.27),
        ("1", 2022, 3, 9.0, 1, 10, 9.0, 0.9),
        ("2", 2021, 2, 10.5, 2, 150, 5.25, 0.07),
        ("3", 2021, 7, 9.0, 1, 0, 9.0, None),
        ("4", 2022, 2, 9.0, 1, 45, 9.0, 0.2),
    ],
}
GOLD_TRIPS = [
    ("t1", 3.0, 31),
    ("t2", 30.0, 31),
    ("t3", 151.0, 22),
    ("t4", -1.0, 22),
    ("t5", 0.0, 42),
    ("t6", 45.0, None),
    ("t7", 10.0, 31),
    ("t9", None, 31),
]


def new_load(spark, base_dir: Path, **options) -> WarehouseLoad:
    # The path includes a space to verify that table locations are compared correctly.
    warehouse = Warehouse(
        spark, str(base_dir / "the warehouse"), base_dir.name, **options
    )
    return WarehouseLoad(warehouse, write_delivery(base_dir / "delivery"), AS_OF)


def catalog_trips(warehouse: Warehouse) -> list[tuple]:
    trips_df = warehouse.spark.table(warehouse.catalog_name("trips"))
    return sorted(collect_rows(trips_df, "trip_id", "trip_duration_min", "rider_age"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    load = new_load(spark, tmp_path_factory.mktemp("loaded"))
    load.run()
    return load.warehouse


@pytest.fixture(scope="module")
def reports(spark, loaded):
    return suite.standard_reports(spark, loaded.database)


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows_in_order(reports, name):
    assert collect_rows(reports[name].rows) == REPORTS[name]


@pytest.mark.parametrize("name", REPORTS)
def test_report_jobs_run_on_bronze_layer(spark, loaded, name):
    assert (
        collect_rows(getattr(jobs, name)(spark, f"{loaded.root}/{BRONZE}"))
        == REPORTS[name]
    )


def test_describe_catalog_returns_column_metadata(loaded):
    column_metadata = collect_rows(loaded.describe_catalog())
    assert len(column_metadata) == 43
    assert (
        "dim_payments",
        "payment_amount",
        3,
        "decimal(12,2)",
        8,
        8,
    ) in column_metadata
    assert ("dim_trips", "rider_age", 9, "int", 8, 7) in column_metadata


def test_new_load_overwrites_existing_data(spark, tmp_path):
    first_load = new_load(spark, tmp_path)
    first_load.run()
    assert catalog_trips(first_load.warehouse) == GOLD_TRIPS
    new_source_dir = write_delivery(
        tmp_path / "second", trips="n1,,2021-01-01,2021-01-02,,,2\n", payments=""
    )
    WarehouseLoad(first_load.warehouse, new_source_dir, AS_OF).run()
    assert catalog_trips(first_load.warehouse) == [("n1", 1440.0, 22)]
    assert spark.table(first_load.warehouse.catalog_name("payments")).isEmpty()


def test_resumed_load_rebuilds_stale_and_partial_tables(spark, tmp_path, monkeypatch):
    load = new_load(spark, tmp_path)
    WarehouseLoad(
        load.warehouse, write_delivery(tmp_path / "older", trips=""), AS_OF
    ).run()
    original_overwrite = Warehouse.overwrite

    def interrupt_gold_trips_write(warehouse, layer, table, df):
        if (layer, table) != (GOLD, "trips"):
            return original_overwrite(warehouse, layer, table, df)
        original_overwrite(warehouse, layer, table, df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "overwrite", interrupt_gold_trips_write)
        load.run()
    bronze_mtimes = data_file_mtimes(f"{load.warehouse.root}/{BRONZE}")

    WarehouseLoad(load.warehouse, load.source_dir, AS_OF, load_id=load.load_id).run()
    assert catalog_trips(load.warehouse) == GOLD_TRIPS
    assert data_file_mtimes(f"{load.warehouse.root}/{BRONZE}") == bronze_mtimes
    assert all(
        spark.catalog.tableExists(load.warehouse.catalog_name(t)) for t in GOLD_TABLES
    )


def test_changed_parameters_trigger_reload(spark, tmp_path):
    load = new_load(spark, tmp_path)
    load.run()
    replace(load, as_of=date(2032, 3, 1)).run()
    assert catalog_trips(load.warehouse)[0] == ("t1", 3.0, 41)


def test_table_location_conflict_raises_before_any_write(spark, loaded, tmp_path):
    conflicting_warehouse = Warehouse(spark, str(tmp_path / "rival"), loaded.database)
    with pytest.raises(CatalogConflict):
        WarehouseLoad(
            conflicting_warehouse, write_delivery(tmp_path / "delivery")
        ).run()
    assert not Path(conflicting_warehouse.root).exists()


def test_invalid_load_leaves_warehouse_unchanged(loaded, tmp_path):
    mtimes_before = data_file_mtimes(loaded.root)
    with pytest.raises(FileNotFoundError, match="riders.csv"):
        WarehouseLoad(loaded, str(tmp_path)).run()
    with pytest.raises(ValueError, match="before it begins"):
        WarehouseLoad(
            loaded, write_delivery(tmp_path), calendar_end=date(2000, 1, 1)
        ).run()
    assert data_file_mtimes(loaded.root) == mtimes_before


def test_load_supports_orc_format(spark, tmp_path):
    load = new_load(spark, tmp_path, table_format="orc")
    load.run()
    assert catalog_trips(load.warehouse) == GOLD_TRIPS


def test_bronze_preserves_raw_text(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        '" a ","say \\"hi\\", now",,""',
        "",
        "   ",
        "short",
        "1,2,3,4,5",
        "# 1, 2 ,3,4",
    ]
    load = new_load(spark, tmp_path)
    write_delivery(Path(load.source_dir), stations="\n".join(lines))
    load.land_bronze(["stations"])
    expected = [
        (" a ", 'say "hi", now', None, None),
        ("short", None, None, None),
        ("1", "2", "3", "4"),
        ("# 1", " 2 ", "3", "4"),
    ]
    assert_same_rows(collect_rows(load.warehouse.read(BRONZE, "stations")), expected)


def test_load_supports_custom_csv_dialect(spark, tmp_path):
    load = replace(new_load(spark, tmp_path), dialect=CsvDialect(";", multiline=True))
    write_delivery(Path(load.source_dir), stations='S1;"two\nlines";1,5;2\n')
    load.land_bronze(["stations"])
    assert collect_rows(load.warehouse.read(BRONZE, "stations")) == [
        ("S1", "two\nlines", "1,5", "2")
    ]


def version(spark, version_number: int) -> dict:
    df = spark.range(0, 1_000, numPartitions=4).withColumn(
        "version", F.lit(version_number)
    )
    return {"one": df, "other": df}


def count_by_version(df) -> list[tuple]:
    return collect_rows(df.groupBy("version").count())


def test_publish_is_atomic_for_concurrent_readers(spark, tmp_path):
    releases = Releases(spark, str(tmp_path), tmp_path.name)
    releases.publish(version(spark, 1))
    first_release_df = spark.table(f"{releases.database}.one")

    def publish_later_versions():
        for version_number in (2, 3, 4):
            releases.publish(version(spark, version_number))

    publisher = threading.Thread(target=publish_later_versions)
    publisher.start()
    while publisher.is_alive():
        ((_, n_rows),) = count_by_version(spark.table(f"{releases.database}.one"))
        assert n_rows == 1_000
    assert count_by_version(first_release_df) == [(1, 1_000)]
    assert count_by_version(spark.newSession().table(f"{releases.database}.other")) == [
        (4, 1_000)
    ]


def test_failed_publish_keeps_active_release_and_rollback_succeeds(spark, tmp_path):
    releases = Releases(spark, str(tmp_path), tmp_path.name)
    first_release = releases.publish(version(spark, 1))
    failing_df = spark.range(9).select(
        F.raise_error("made to fail").cast("int").alias("version")
    )
    with pytest.raises(PySparkException):
        releases.publish(version(spark, 2) | {"other": failing_df})
    assert count_by_version(spark.table(f"{releases.database}.one")) == [(1, 1_000)]
    with pytest.raises(ValueError, match="incomplete"):
        releases.activate(first_release + 1)

    latest_release = releases.publish(version(spark, 3))
    assert releases.complete() == [first_release, latest_release]
    assert count_by_version(releases.open(latest_release)["other"]) == [(3, 1_000)]
    assert releases.expired(keep=1) == [f"{tmp_path}/000001", f"{tmp_path}/000002"]
    releases.activate(first_release)
    assert count_by_version(spark.table(f"{releases.database}.one")) == [(1, 1_000)]
    assert releases.expired(keep=1) == [f"{tmp_path}/000002"] and not releases.expired(
        keep=2
    )


def test_publish_rejects_name_conflict_with_loaded_table(spark, loaded, tmp_path):
    with pytest.raises(CatalogConflict):
        Releases(spark, str(tmp_path), loaded.database).publish(
            {"dim_trips": spark.range(1)}
        )
