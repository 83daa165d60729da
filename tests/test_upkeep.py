"""Test table maintenance: late and replayed changes, crash recovery and partition isolation."""

import math
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mobility_mart.model.facts import build_gold_trips
from mobility_mart.plans.merge import MergedRiders, MergedTrips
from mobility_mart.plans.orphans import OrphanTrips
from mobility_mart.plans.trip_table import MonthlyTrips
from mobility_mart.plans.usage_summary import UsageSummary
from mobility_mart.plans.warehouse import Warehouse
from mobility_mart.quality import jobs as audits
from mobility_mart.schemas import EXTRACTS, RIDERS, TRIPS
from mobility_mart.sources.batches import FoldedTable
from mobility_mart.sources.partitioned import PartitionedTable
from mobility_mart.sources.scratch import (
    ScratchWorkspace,
    materialize,
    remove_scratch,
    scratch_folder,
)
from tests.compare import assert_same_rows, data_file_mtimes, collect_rows
from tests.failures import crash_while_copying
from tests.tables import make_change, trip, typed

TRIPS_IN_THREE_MONTHS = [
    trip("a", "2021-06-01 08:00", "2021-06-01 08:10"),
    trip("a", "2021-06-01 08:00", "2021-06-01 08:20"),
    trip("b", "2021-07-01 08:00", "2021-07-01 08:05", rider="2"),
    trip("c", "2021-08-01 08:00", "2021-08-01 08:01", rider="3"),
    trip(None, "unreadable"),
]
NEWER_CHANGES = [
    make_change(
        2, "2021-09-02", trip("a", "2021-09-01 08:00", "2021-09-01 08:07", rider="2")
    ),
    make_change(4, "2021-09-02", trip("b", None), is_deleted=True),
]
OLDER_CHANGES = [
    make_change(9, "2021-09-01", trip("a", "2021-05-01 08:00")),
    make_change(3, "2021-09-02", trip("b", "2021-07-02 08:00")),
    make_change(8, "2021-09-03", trip(None, "2021-07-02 08:00")),
]


@pytest.fixture
def trips(spark):
    return typed(spark, TRIPS, TRIPS_IN_THREE_MONTHS)


@pytest.mark.parametrize("fold_share", [0, math.inf])
def test_merge_handles_crash_replay_and_late_changes(
    spark, trips, tmp_path, fold_share
):
    table = MergedTrips(spark, str(tmp_path), fold_share=fold_share)
    newer_changes_df = typed(spark, TRIPS, NEWER_CHANGES)
    table.create(trips)
    august_mtimes = data_file_mtimes(tmp_path / "start_month=2021-08")
    with crash_while_copying(), pytest.raises(InterruptedError):
        MergedTrips(spark, str(tmp_path), fold_share=0).merge(newer_changes_df)
    expected = [("a", "2", 2), ("c", "3", None), (None, "1", None)]
    # Readers see the complete merge even before the table is recovered.
    assert_same_rows(
        collect_rows(table.read(), "trip_id", "rider_id", "update_id"), expected
    )
    for changes_df in (
        newer_changes_df,
        typed(spark, TRIPS, OLDER_CHANGES),
        newer_changes_df,
    ):
        table.merge(changes_df)
        assert_same_rows(
            collect_rows(table.read(), "trip_id", "rider_id", "update_id"), expected
        )
    assert data_file_mtimes(tmp_path / "start_month=2021-08") == august_mtimes


def test_compacting_one_rider_update_rewrites_one_bucket(spark, tmp_path):
    table = MergedRiders(spark, str(tmp_path))
    update_df = typed(
        spark,
        RIDERS,
        [make_change(1, "2021-07-01", {"rider_id": "7", "last_name": "N"})],
    )
    with pytest.raises(FileNotFoundError):
        table.merge(update_df)
    table.create(typed(spark, RIDERS, [{"rider_id": str(n)} for n in range(100)]))
    mtimes_before = data_file_mtimes(tmp_path)
    table.merge(update_df)
    assert mtimes_before.items() < data_file_mtimes(tmp_path).items()
    table.fold()
    assert (
        len(mtimes_before.keys() - data_file_mtimes(tmp_path).keys())
        == 1
        < len(mtimes_before)
    )
    assert_same_rows(collect_rows(table.read(), "last_name"), [("N",)] + [(None,)] * 99)


@pytest.mark.parametrize("fold_share", [0, math.inf])
def test_usage_summary_handles_crash_replay_and_late_changes(
    spark, trips, tmp_path, fold_share
):
    summary = UsageSummary(spark, str(tmp_path), fold_share)
    newer_changes_df = typed(spark, TRIPS, NEWER_CHANGES)
    summary.create(trips)
    assert ("1", 2021, 6, 2, 30.0) in collect_rows(summary.read())
    august_mtimes = data_file_mtimes(tmp_path / "summary" / "start_month=2021-08")
    with crash_while_copying(), pytest.raises(InterruptedError):
        UsageSummary(spark, str(tmp_path), fold_share=0).apply(newer_changes_df)
    n_deltas = summary.differences.read().count()
    for changes_df in (
        newer_changes_df,
        typed(spark, TRIPS, OLDER_CHANGES),
        newer_changes_df,
    ):
        summary.apply(changes_df)
        assert_same_rows(
            collect_rows(summary.read()),
            [("2", 2021, 9, 1, 7.0), ("3", 2021, 8, 1, 1.0)],
        )
    assert (
        data_file_mtimes(tmp_path / "summary" / "start_month=2021-08") == august_mtimes
    )
    assert summary.differences.read().count() == n_deltas


def test_batch_is_pending_after_commit_until_compacted(spark, tmp_path):
    base = PartitionedTable(spark, str(tmp_path), spark.range(0).schema, "part")
    table = FoldedTable.around(base, 1)
    batch_df = spark.range(1).withColumn("part", F.lit("a"))
    for batch_id in (0, 0, 1):
        table.batches.append(batch_df, batch_id)
    # Simulate an uncommitted batch left by an interrupted writer.
    batch_df.write.parquet(table.batches.folder(2))
    assert (
        table.waiting().count() == 2
        and table.is_fold_due()
        and not table.spent_folders()
    )

    table.fold(["a"], lambda df: df.union(table.waiting()))
    assert table.waiting().isEmpty() and table.spent_folders() == [
        table.batches.folder(0)
    ]
    table.batches.append(batch_df)
    assert (base.read().count(), table.waiting().count()) == (2, 1)


def test_reload_month_overwrites_only_target_partition(spark, trips, tmp_path):
    table = MonthlyTrips(spark, str(tmp_path))
    table.create(trips)
    june_mtimes = data_file_mtimes(tmp_path / "start_month=2021-06")
    source_df = typed(
        spark, TRIPS, [trip("x", "2021-07-31 23:59"), trip("y", "2021-06-30")]
    )
    for month in ("2021-07", "2021-07", "2021-08"):
        table.reload_month(source_df, month)
    expected = [("a", "2021-06"), ("a", "2021-06"), ("x", "2021-07"), (None, "unknown")]
    assert_same_rows(collect_rows(table.read(), "trip_id", "start_month"), expected)
    assert data_file_mtimes(tmp_path / "start_month=2021-06") == june_mtimes
    with pytest.raises(ValueError, match="written like"):
        table.reload_month(source_df, "2021-7")


def test_rewrite_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), spark.range(0).schema, "part")
    table.create(spark.range(2).withColumn("part", F.col("id")))
    with pytest.raises(ValueError, match="does not name"):
        table.rewrite(["0"], lambda df: df.withColumn("part", F.lit("1")))
    table.recover()
    assert_same_rows(collect_rows(table.read()), [(0, "0"), (1, "1")])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_resolved_orphans_are_added_to_gold_table_exactly_once(
    spark, trips, tmp_path, table_format
):
    known_riders_df, late_riders_df = (
        typed(spark, RIDERS, [{"rider_id": rider_id}]) for rider_id in "21"
    )
    warehouse = Warehouse(spark, str(tmp_path), f"orphans_{table_format}", table_format)
    warehouse.store_gold(trips=build_gold_trips(trips, known_riders_df))
    orphans = OrphanTrips(spark, str(tmp_path / "waiting"))
    orphans.create(trips, known_riders_df)
    assert spark.table(warehouse.catalog_name("trips")).count() == 1
    with crash_while_copying(before_staging=True), pytest.raises(InterruptedError):
        orphans.release(late_riders_df, warehouse, date(2022, 3, 1))
    for _ in range(2):
        orphans.release(late_riders_df, warehouse, date(2022, 3, 2))
        gold_trip_ids = collect_rows(
            spark.table(warehouse.catalog_name("trips")), "trip_id"
        )
        assert_same_rows(gold_trip_ids, [("a",), ("a",), ("b",), (None,)])
        assert collect_rows(orphans.read(), "trip_id") == [("c",)]


def test_every_line_is_accepted_or_quarantined(spark, folders, tmp_path):
    output_dfs = [
        audits.validate_extract_lines(spark, folders["awkward"], str(tmp_path))
    ]
    for extract in EXTRACTS:
        output_dfs.append(
            spark.read.parquet(f"{tmp_path}/lines/accepted/{extract.name}")
        )
        assert set(collect_rows(output_dfs[-1], "file_name")) == {(extract.file_name,)}
    lines_df = spark.read.parquet(f"{folders['awkward']}/extract_lines.parquet")
    output_rows = [
        row for df in output_dfs for row in collect_rows(df, *lines_df.columns)
    ]
    assert_same_rows(output_rows, collect_rows(lines_df))


def test_every_trip_is_accepted_or_quarantined(spark, folders, tmp_path):
    quarantined_df = audits.quarantine_trips(spark, folders["awkward"], str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/trips/accepted")
    assert accepted_df.schema == TRIPS.schema
    all_trips_df = spark.read.parquet(f"{folders['awkward']}/trips.parquet")
    assert accepted_df.count() + quarantined_df.count() == all_trips_df.count()


def test_scratch_workspace_removes_its_tables_on_exit(spark):
    with ScratchWorkspace(spark, "test") as workspace:
        materialized_df, metrics = workspace.measure(spark.range(5), total=F.sum("id"))
        files = [
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        ]
        assert metrics.total == 10 and all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)


def test_remove_scratch_preserves_other_paths_in_shared_dir(spark):
    (file,) = materialize(spark.range(0, 1, numPartitions=1), "test").inputFiles()
    _, scratch_dir, shared_dir, *_ = Path(file.removeprefix("file:")).parents
    other_paths = set(shared_dir.iterdir()) - {scratch_dir}
    remove_scratch(spark)
    assert not scratch_dir.exists() and all(path.exists() for path in other_paths)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert re.fullmatch(
        r"hdfs:///shared/mobility-mart-\w+/job-\w+", scratch_folder(session, "job")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "job")
