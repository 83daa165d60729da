"""Quarantine trips with unknown riders and backfill them into gold once the rider arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.dates import month_label
from mobility_mart.model.facts import build_gold_trips
from mobility_mart.operators.changes import get_latest_changes, drop_tombstones
from mobility_mart.operators.intervals import expand_range
from mobility_mart.operators.skew import lookup_join
from mobility_mart.plans.warehouse import GOLD, Warehouse
from mobility_mart.schemas import RIDERS, TRIPS
from mobility_mart.sources.partitioned import PartitionedTable
from mobility_mart.sources.scratch import ScratchWorkspace


def late_riders(riders_df: DataFrame, rider_updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each rider found only in the change feed, unless deleted."""
    current_df = drop_tombstones(get_latest_changes(rider_updates_df, "rider_id"))
    known_ids_df = riders_df.select("rider_id").distinct()
    return current_df.join(known_ids_df, "rider_id", "left_anti").select(RIDERS.columns)


def filter_trips_by_riders(
    trips_df: DataFrame, riders_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return trips whose rider is in ``riders_df``, or the unmatched trips for ``left_anti``."""
    rider_ids_df = riders_df.select("rider_id").distinct()
    return lookup_join(trips_df, rider_ids_df, ["rider_id"], how).select(
        trips_df.columns
    )


class OrphanTrips:
    """A quarantine table of typed trips excluded from gold because they have no matching rider."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = PartitionedTable(spark, path, TRIPS.schema, "start_month")

    def create(self, trips_df: DataFrame, riders_df: DataFrame) -> None:
        """Overwrite the table with the orphan trips from a full load."""
        orphans_df = filter_trips_by_riders(trips_df, riders_df, "left_anti")
        self._table.create(
            orphans_df.withColumn("start_month", month_label("started_at"))
        )

    def read(self) -> DataFrame:
        """Return the trips that still have no matching rider."""
        return self._table.read().select(TRIPS.columns)

    def release(
        self, riders_df: DataFrame, warehouse: Warehouse, as_of: date | None = None
    ) -> None:
        """Move trips matching ``riders_df`` from quarantine to gold. Expects one row per rider.

        Only rows missing from gold are appended, so a retry after any failure adds no duplicates.
        """
        self._table.recover()
        with ScratchWorkspace(self._spark, "orphans") as workspace:
            matched_df = workspace.store(
                filter_trips_by_riders(self._table.read(), riders_df)
            )
            months = self._table.partitions_of(matched_df)
            if not months:
                return
            gold_df = filter_trips_by_riders(warehouse.read(GOLD, "trips"), matched_df)
            missing_df = _multiset_difference(matched_df, gold_df)
            warehouse.append_gold(
                "trips", build_gold_trips(missing_df, riders_df, as_of)
            )
            self._table.rewrite(
                months,
                lambda existing_df: filter_trips_by_riders(
                    existing_df, matched_df, "left_anti"
                ),
            )


def _multiset_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Subtract like ``exceptAll``, but avoid emitting all duplicates of a trip in a single task."""
    signed_df = union_by_name(
        [
            left_df.withColumn("copies", F.lit(1)),
            right_df.withColumn("copies", F.lit(-1)),
        ]
    )
    net_counts_df = signed_df.groupBy(TRIPS.columns).agg(
        F.sum("copies").alias("copies")
    )
    return expand_range(net_counts_df, F.lit(1), F.col("copies"), "copy").select(
        TRIPS.columns
    )
