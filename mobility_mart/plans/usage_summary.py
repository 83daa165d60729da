"""Trip counts and minutes per rider and month, maintained incrementally from trip changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.functions.dates import month_label, year_and_month
from mobility_mart.functions.measures import trip_minutes
from mobility_mart.functions.numbers import total
from mobility_mart.operators.changes import (
    apply_changes,
    with_null_change_columns,
    get_latest_changes,
)
from mobility_mart.operators.lookups import filter_by_batch_keys
from mobility_mart.schemas import CHANGE_HEADER, RIDER_MONTH_KEYS, TEXT, build_schema
from mobility_mart.sources.batches import (
    DEFAULT_COMPACTION_RATIO,
    AppendOnlyTable,
    FoldedTable,
)
from mobility_mart.sources.partitioned import PartitionedTable

_MONTH, _PREFIX = "start_month", "id_prefix"
_SUMMARY_SCHEMA = build_schema(
    rider_id=TEXT,
    year=IntegerType(),
    month=IntegerType(),
    n_trips=LongType(),
    trip_minutes=DoubleType(),
)
_TRIP_SCHEMA = StructType(
    [*build_schema(trip_id=TEXT), *_SUMMARY_SCHEMA, *CHANGE_HEADER]
)


class UsageSummary:
    """A usage summary stored under ``root`` alongside per-trip contributions sorted by trip ID.

    Each batch looks up only the trips it changes. A single append writes their new contributions
    and retracts the old ones with negative counts. These deltas are added to the summary at read
    time. Changes that are not newer than the stored trip are ignored, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        self._spark = spark
        trips_table = PartitionedTable(
            spark, f"{root}/trips", _TRIP_SCHEMA, _PREFIX, sorted_by="trip_id"
        )
        summary_table = PartitionedTable(
            spark, f"{root}/summary", _SUMMARY_SCHEMA, _MONTH
        )
        self.differences = AppendOnlyTable(
            spark, f"{trips_table.path}/_batches", trips_table.schema
        )
        self._trips = FoldedTable(trips_table, self.differences, fold_share)
        self.table = FoldedTable(summary_table, self.differences)

    def create(self, trips_df: DataFrame) -> None:
        """Rebuild the contributions and summary from typed trips."""
        self._trips.base.create(
            _compute_contributions(with_null_change_columns(trips_df))
        )
        self.table.base.create(_add_up(self._trips.base.read()))

    def read(self) -> DataFrame:
        """Return one row per rider and month with at least one trip."""
        return _add_up(self.table.base.read(), self.table.waiting()).drop(_MONTH)

    def apply(self, changes_df: DataFrame) -> None:
        """Update the rider-months affected by a batch of typed trip changes."""
        all_versions_df = union_by_name(
            [self._trips.base.read(), self._waiting_versions()]
        )
        existing_df = filter_by_batch_keys(all_versions_df, changes_df, "trip_id")
        incoming_df = _compute_contributions(drop_nulls(changes_df, "trip_id"))
        self.differences.append(_compute_deltas(existing_df, incoming_df))
        if self._trips.is_fold_due():
            self.fold()

    def fold(self) -> None:
        """Compact pending deltas into the trip and summary tables to speed up reads."""
        versions_df = self._waiting_versions()
        deltas_df = self.table.waiting()
        self._trips.fold(
            self._trips.base.partitions_of(versions_df),
            lambda base_df: apply_changes(base_df, versions_df, "trip_id"),
        )
        months = self.table.base.partitions_of(_add_up(deltas_df))
        monthly_deltas_df = _add_up(deltas_df).filter(F.col(_MONTH).isin(months))
        self.table.fold(months, lambda base_df: _add_up(base_df, monthly_deltas_df))

    def _waiting_versions(self) -> DataFrame:
        return self._trips.waiting().filter(F.col("n_trips") >= 0)


def _compute_contributions(trips_df: DataFrame) -> DataFrame:
    """Compute each row's rider-month contribution. Deleted trips are kept with zero measures."""
    trip_count = (~F.col("is_deleted").eqNullSafe(True)).cast("long")
    first_byte = F.hex(F.substring(F.col("trip_id").cast("binary"), 1, 1))
    return trips_df.select(
        "trip_id",
        "rider_id",
        *year_and_month("started_at"),
        trip_count.alias("n_trips"),
        (trip_count * F.zeroifnull(trip_minutes())).alias("trip_minutes"),
        *CHANGE_HEADER.fieldNames(),
        F.concat_ws("", F.lit("x"), first_byte).alias(_PREFIX),
    )


def _compute_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each trip's latest incoming version, if newer, and a retraction of what it replaces.

    Duplicate rows are pre-aggregated, so the join sees one row per distinct version of a trip.
    """
    measures = ["n_trips", "trip_minutes"]
    is_incoming = F.col("is_offered")
    version = F.struct("changed_at", "update_id")
    latest_df = get_latest_changes(incoming_df, "trip_id").withColumn(
        "is_offered", F.lit(True)
    )
    combined_df = union_by_name(
        [existing_df.withColumn("is_offered", F.lit(False)), latest_df]
    )
    combined_df = combined_df.groupBy(combined_df.drop(*measures).columns).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    max_versions_df = combined_df.groupBy("trip_id").agg(
        F.max(F.when(is_incoming, version)).alias("offered"),
        F.max(F.when(~is_incoming, version)).alias("stored"),
    )
    newer_df = max_versions_df.filter(
        F.col("stored").isNull() | (F.col("offered") > F.col("stored"))
    )
    changed_df = combined_df.join(newer_df, "trip_id").filter(
        is_incoming | (version == F.col("stored"))
    )
    sign = F.when(is_incoming, 1).otherwise(-1)
    return changed_df.withColumns({name: sign * F.col(name) for name in measures})


def _add_up(*dfs: DataFrame) -> DataFrame:
    """Sum the measures per rider-month, dropping groups in which all measures net to zero."""
    totals_df = (
        drop_nulls(
            union_by_name(df.select(_SUMMARY_SCHEMA.fieldNames()) for df in dfs),
            *RIDER_MONTH_KEYS,
        )
        .groupBy(RIDER_MONTH_KEYS)
        .agg(
            total("n_trips").alias("n_trips"),
            total("trip_minutes").alias("trip_minutes"),
        )
    )
    nonzero_df = totals_df.filter(
        (F.col("n_trips") != 0) | (F.col("trip_minutes") != 0)
    )
    return nonzero_df.withColumn(
        _MONTH, month_label(F.make_date("year", "month", F.lit(1)))
    )
