"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from mobility_mart.jobs import get_all_jobs
from mobility_mart.model.calendar import build_calendar
from mobility_mart.model.dataset import Dataset
from mobility_mart.model.facts import build_weighted_trips
from mobility_mart.operators.skew import partitions_per_key
from mobility_mart.reports import ride_time
from mobility_mart.schemas import RIDERS, TRIPS
from tests.compare import get_physical_plan, collect_rows
from tests.costs import measured_work
from tests.tables import trip, typed

JOBS = get_all_jobs()


@pytest.fixture
def run(spark, folders):
    return lambda name: JOBS[name](spark, folders["sf0.001"])


def test_reports_prune_unused_columns(run, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(run("spend_by_year"))
    )
    assert sorted(schema.replace(":string", "") for schema in schemas) == [
        "payment_date,payment_amount,rider_id",
        "rider_id",
    ]


def test_small_dimensions_are_broadcast_and_trips_are_not_shuffled(run):
    plan = get_physical_plan(run("ride_time_by_weekday"))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["ride_time_by_weekday", "trip_star", "route_matrix"])
def test_only_calendar_is_broadcast_above_threshold(run, no_broadcast, name):
    plan = get_physical_plan(run(name))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {"CalendarDate"}
    assert "_salt" in plan


@pytest.mark.parametrize(
    "name",
    [
        "ride_time_by_membership",
        "rider_month_usage",
        "rider_month_unit_cost",
        "ride_time_cube",
    ],
)
def test_trips_are_aggregated_before_rider_join(spark, run, no_broadcast, name):
    with measured_work(spark) as planning_metrics:
        lines = get_physical_plan(run(name)).splitlines()
    assert planning_metrics.read == 0
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan" in line and "started_at" in line
    )
    first_shuffle_index = max(i for i in range(scan_index) if "Exchange" in lines[i])
    assert "partial_sum" in lines[first_shuffle_index + 1]


def test_trip_star_shuffles_trips_once(spark, folders, no_broadcast):
    n_trips = Dataset(spark, folders["sf0.01"]).trips.count()
    with measured_work(spark) as metrics:
        JOBS["trip_star"](spark, folders["sf0.01"]).write.save(
            format="noop", mode="overwrite"
        )
    assert 0.9 * n_trips < metrics.shuffled < 1.2 * n_trips


def test_hot_key_detection_is_cached_per_table(spark, folders):
    partitions_per_key(Dataset(spark, folders["sf0.001"]).trips, ["rider_id"])
    trips = Dataset(spark, folders["sf0.001"]).trips.withColumn("more", F.lit(1))
    with measured_work(spark) as metrics:
        partitions_per_key(trips, ["rider_id"])
    assert metrics.read == 0


def test_all_reports_share_one_trip_scan_without_sorting(run, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_physical_plan(run("run_all_reports"))
    assert plan.count("gold/trips.parquet") == 1 and "Sort [" not in plan


@pytest.mark.parametrize("name", ["top_start_stations", "preview_earliest_payments"])
def test_top_n_queries_avoid_global_sort(run, name):
    plan = get_physical_plan(run(name))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["duration_percentiles", "ride_time_cube", "rider_lifetime_summary", "orphan_keys"],
)
def test_trips_are_scanned_once(run, configure, name):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )
    assert get_physical_plan(run(name)).count("trips.parquet") == 1


def test_many_to_many_join_counts_duplicates_without_row_explosion(spark):
    def repeat_rows(df, times):
        return df.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop(
            "n"
        )

    trips = repeat_rows(
        typed(spark, TRIPS, [trip("t", "2021-07-01 08:00", "2021-07-01 08:01")]), 60_000
    )
    riders = repeat_rows(typed(spark, RIDERS, [{"rider_id": "1"}]), 100_000)
    reports = ride_time.RideTimeReports(
        build_weighted_trips(trips, riders), build_calendar(spark)
    )
    assert collect_rows(reports.by_membership(riders)) == [
        ("Casual", 6e14, 1e13, 100.0)
    ]
