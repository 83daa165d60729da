"""Crash-safe and replay-safe partition rewrites for plain Parquet tables."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mobility_mart.frames import create_empty_df
from mobility_mart.schemas import TEXT
from mobility_mart.sources.files import exists, read_marker, write_marker

_ROWS_PER_SORTED_PAGE = 500


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by a non-null string column.

    New partition contents are fully staged before being applied with a dynamic partition
    overwrite. A crash before the overwrite leaves the table unchanged; a crash during it is
    recovered by retrying. Partitions not listed in a change are neither read nor written.

    If ``sorted_by`` is set, rows are sorted by that column and written in small Parquet pages, so
    that selective filters on it can skip most of the data.
    """

    spark: SparkSession
    path: str
    row_schema: StructType
    partition_column: str
    sorted_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([*self.row_schema, StructField(self.partition_column, TEXT)])

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty.

        Partitions with a pending change are read from the staging directory.
        """
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        partition_col = F.col(self.partition_column)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        if pending := self._pending():
            unchanged_df = df.filter(
                ~partition_col.isin(pending["filled"] + pending["emptied"])
            )
            df = unchanged_df.unionByName(self._read_staged())
        return (
            df
            if partitions is None
            else df.filter(partition_col.isin(list(partitions)))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the sorted partition values in ``df``, one short string per partition."""
        return sorted(
            value for (value,) in df.select(self.partition_column).distinct().collect()
        )

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the whole table."""
        self._overwrite(self._clustered(df), "static")

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Rewrite ``partitions`` with ``transform``, whose output must stay in those partitions.

        ``change_id`` is committed with the change. A call that repeats the latest ID is skipped.
        """
        self.recover()
        should_skip = (
            change_id == self.last_change_id() if change_id else not partitions
        )
        if should_skip:
            return
        staged_partitions = self._stage(transform(self.read(partitions)))
        if unexpected := set(staged_partitions).difference(partitions):
            raise ValueError(
                f"The change puts rows into partitions it does not name: {unexpected}"
            )
        emptied_partitions = sorted(set(partitions).difference(staged_partitions))
        manifest = {
            "id": change_id or uuid.uuid4().hex,
            "filled": staged_partitions,
            "emptied": emptied_partitions,
        }
        write_marker(self.spark, self._staged, json.dumps(manifest))
        self.recover()

    def last_change_id(self) -> str | None:
        """Return the ID of the latest change visible to ``read``, whether pending or applied."""
        pending = self._pending()
        return pending["id"] if pending else read_marker(self.spark, self._applied)

    def recover(self) -> None:
        """Apply the staged change, if there is one that has not been fully applied."""
        pending = self._pending()
        if pending is None:
            return
        staged_df = self._read_staged()
        if self.sorted_by:
            staged_df = staged_df.sortWithinPartitions(
                self.partition_column, self.sorted_by
            )
        self._overwrite(staged_df, "dynamic")
        for partition in pending["emptied"]:
            partition_dir = f"{self.path}/{self.partition_column}={partition}"
            create_empty_df(self.spark, self.row_schema).write.parquet(
                partition_dir, mode="overwrite"
            )
        write_marker(self.spark, self._applied, pending["id"])

    def _stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to staging and return its partition values, collected in the same pass."""
        observation = Observation()
        partition_values = F.collect_set(self.partition_column).alias("names")
        observed_df = self._clustered(df).observe(observation, partition_values)
        observed_df.write.parquet(self._staged_rows, mode="overwrite")
        return sorted(observation.get["names"])

    def _pending(self) -> dict | None:
        marker = read_marker(self.spark, self._staged)
        if marker is None:
            return None
        manifest = json.loads(marker)
        return (
            None
            if manifest["id"] == read_marker(self.spark, self._applied)
            else manifest
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        if self.sorted_by:
            sort_keys = [self.partition_column, self.sorted_by]
            return (
                df.select(columns)
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
        # Unlike repartition, rebalance splits a skewed partition across many tasks.
        return df.select(columns).hint("rebalance", self.partition_column)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", mode)
        if self.sorted_by:
            writer = writer.option(
                "parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE
            )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition_column)

    def _read_staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._staged_rows)

    # Table readers ignore directories whose names start with an underscore.
    @property
    def _staged_rows(self) -> str:
        return f"{self.path}/_change/rows"

    @property
    def _staged(self) -> str:
        return f"{self.path}/_change/staged"

    @property
    def _applied(self) -> str:
        return f"{self.path}/_change/applied"
