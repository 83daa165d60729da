"""Merge-on-read tables that apply upserts and deletes from a change feed by primary key."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobility_mart.frames import union_by_name
from mobility_mart.functions.dates import period_label
from mobility_mart.operators.changes import (
    apply_changes,
    with_null_change_columns,
    get_latest_changes,
    drop_tombstones,
)
from mobility_mart.operators.skew import estimated_bytes, lookup_join
from mobility_mart.schemas import CHANGE_HEADER, RIDERS, TRIPS, Extract
from mobility_mart.sources.batches import DEFAULT_COMPACTION_RATIO, FoldedTable
from mobility_mart.sources.files import read_marker, write_marker
from mobility_mart.sources.partitioned import PartitionedTable

DEFAULT_BUCKET_BYTES = 128 << 20
_MIN_BUCKETS = 16
# Cap the bucket count: a DataFrame without statistics has an effectively infinite size estimate.
_MAX_BUCKETS = 1 << 15


class MergeOnReadTable(ABC):
    """A table of typed extract rows whose changes are stored separately and merged at read time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extract: Extract,
        partition_col: str,
        fold_share: float,
    ):
        self._spark = spark
        self._extract = extract
        schema = StructType([*extract.schema, *CHANGE_HEADER])
        self._base = PartitionedTable(spark, path, schema, partition_col)
        self.table = FoldedTable.around(self._base, fold_share)

    @abstractmethod
    def create(self, df: DataFrame) -> None:
        """Overwrite the entire table with an initial load."""

    def read(self) -> DataFrame:
        """Return the current rows, each with its last applied ``update_id`` or null."""
        merged_df = apply_changes(
            self._base.read(), self.table.waiting(), self._extract.key
        )
        return drop_tombstones(merged_df).select(*self._extract.columns, "update_id")

    def merge(self, changes_df: DataFrame) -> None:
        """Apply typed changes. Merges are idempotent, order-independent and safe to retry."""
        latest_df = self._with_partition(
            get_latest_changes(changes_df, self._extract.key)
        )
        self.table.batches.append(latest_df)
        if self.table.is_fold_due():
            self.fold()

    def fold(self) -> None:
        """Compact pending changes into the affected partitions to speed up reads."""
        changes_df = self.table.waiting()
        key = self._extract.key
        self.table.fold(
            self._touched(changes_df),
            lambda base_df: apply_changes(base_df, changes_df, key),
        )

    @abstractmethod
    def _with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""

    @abstractmethod
    def _touched(self, changes_df: DataFrame) -> list[str]:
        """Return the partitions that receive a changed row or contain a superseded row."""


class MergedTrips(MergeOnReadTable):
    """Trips partitioned by start month or day.

    Corrections arrive soon after a trip, so compaction rewrites few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "month",
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        super().__init__(spark, path, TRIPS, f"start_{period}", fold_share)
        self._period = period

    def create(self, df: DataFrame) -> None:
        self._base.create(self._with_partition(with_null_change_columns(df)))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partition_value = period_label("started_at", self._period)
        return df.withColumn(self._base.partition_column, partition_value)

    def _touched(self, changes_df: DataFrame) -> list[str]:
        # A correction can change a trip's partition, so scan the base IDs to find the old one.
        base_ids_df = self._base.read().select("trip_id", self._base.partition_column)
        superseded_df = lookup_join(
            base_ids_df, changes_df.select("trip_id"), ["trip_id"], "left_semi"
        )
        return self._base.partitions_of(union_by_name([superseded_df, changes_df]))


class MergedRiders(MergeOnReadTable):
    """Riders hash-bucketed by ID, so a change's partition can be derived from its key.

    The initial load fixes the bucket count, targeting about ``bucket_bytes`` per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = DEFAULT_BUCKET_BYTES,
        fold_share: float = DEFAULT_COMPACTION_RATIO,
    ):
        super().__init__(spark, path, RIDERS, "bucket", fold_share)
        self._bucket_bytes = bucket_bytes
        self._marker = f"{path}/_buckets"

    def create(self, df: DataFrame) -> None:
        estimated_buckets = estimated_bytes(df) // self._bucket_bytes
        num_buckets = min(max(estimated_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
        self._base.create(_with_bucket(with_null_change_columns(df), num_buckets))
        write_marker(self._spark, self._marker, str(num_buckets))

    def is_created(self) -> bool:
        """Return whether the initial load has completed."""
        return read_marker(self._spark, self._marker) is not None

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if not self.is_created():
            raise FileNotFoundError(f"{self._base.path} holds no riders to merge into")
        return _with_bucket(df, int(read_marker(self._spark, self._marker)))

    def _touched(self, changes_df: DataFrame) -> list[str]:
        return self._base.partitions_of(changes_df)


def _with_bucket(riders_df: DataFrame, num_buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("rider_id"), F.lit(num_buckets))
    return riders_df.withColumn("bucket", bucket.cast("string"))
