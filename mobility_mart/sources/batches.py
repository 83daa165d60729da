"""Append-only batch tables, where the cost of a write is proportional to the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobility_mart.frames import create_empty_df
from mobility_mart.operators.skew import estimated_bytes
from mobility_mart.sources.files import list_names, read_marker, write_marker
from mobility_mart.sources.partitioned import PartitionedTable

# Compaction is due when pending batches reach this fraction of the base size, or this count.
DEFAULT_COMPACTION_RATIO = 0.5
_MAX_PENDING_BATCHES = 1_000
_BATCH_DIR_PREFIX = "batch_id="


@dataclass(frozen=True)
class AppendOnlyTable:
    """A single-writer table with one directory per batch, appended in ascending id order.

    Readers see only committed batches, and a committed batch is never rewritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_columns: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write one batch, using the next id by default. Replaying a committed id is a no-op."""
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        if self._is_whole(batch_id):
            return
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        writer = typed_df.write.option("partitionOverwriteMode", "static").mode(
            "overwrite"
        )
        writer.partitionBy(*self.partition_columns).parquet(self.folder(batch_id))
        write_marker(self.spark, f"{self.folder(batch_id)}/_whole", "")

    def batch_ids(self) -> list[int]:
        """List committed batch ids, oldest first. Only the latest batch can be uncommitted."""
        names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(_BATCH_DIR_PREFIX)
        ]
        ids = sorted(int(name.removeprefix(_BATCH_DIR_PREFIX)) for name in names)
        return ids if not ids or self._is_whole(ids[-1]) else ids[:-1]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).select(
            self.schema.fieldNames()
        )

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/{_BATCH_DIR_PREFIX}{batch_id}"

    def _is_whole(self, batch_id: int) -> bool:
        return read_marker(self.spark, f"{self.folder(batch_id)}/_whole") is not None


@dataclass(frozen=True)
class FoldedTable:
    """A merge-on-read table: a partitioned ``base`` plus ``batches`` pending compaction.

    Readers combine the two. Compaction is due when the pending batches reach ``fold_share`` of the
    base size, so it adds only a constant factor to the amortized cost of each batch.
    """

    base: PartitionedTable
    batches: AppendOnlyTable
    fold_share: float = DEFAULT_COMPACTION_RATIO

    @classmethod
    def around(cls, base: PartitionedTable, compaction_ratio: float) -> "FoldedTable":
        """Wrap ``base`` with batches that share its schema and are deleted when it is recreated."""
        batches = AppendOnlyTable(base.spark, f"{base.path}/_batches", base.schema)
        return cls(base, batches, compaction_ratio)

    def waiting(self) -> DataFrame:
        """Read the batches not yet compacted into the base."""
        return self.batches.read(self._waiting_ids())

    def n_waiting(self) -> int:
        """Count the batches not yet compacted into the base."""
        return len(self._waiting_ids())

    def is_fold_due(self) -> bool:
        """Return whether pending batches have reached the compaction size or count threshold."""
        n_pending = len(self._waiting_ids())
        if not 0 < n_pending < _MAX_PENDING_BATCHES:
            return n_pending > 0
        base_bytes = max(1, estimated_bytes(self.base.read()))
        return estimated_bytes(self.waiting()) >= self.fold_share * base_bytes

    def fold(
        self, partitions: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the base's ``partitions`` with ``merge_fn``, which must add all pending rows."""
        if pending_ids := self._waiting_ids():
            self.base.rewrite(partitions, merge_fn, change_id=str(pending_ids[-1]))

    def spent_folders(self) -> list[str]:
        """List the compacted batch directories that are safe to archive or delete.

        The latest batch is excluded because it is needed to detect replays and assign the next id.
        """
        pending_ids = set(self._waiting_ids())
        older_ids = self.batches.batch_ids()[:-1]
        return [
            self.batches.folder(batch)
            for batch in older_ids
            if batch not in pending_ids
        ]

    def _waiting_ids(self) -> list[int]:
        last_compacted_id = int(self.base.last_change_id() or -1)
        return [
            batch for batch in self.batches.batch_ids() if batch > last_compacted_id
        ]
