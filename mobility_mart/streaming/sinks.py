"""Helpers for ``foreachBatch`` queries and a sink for incrementally aggregated totals."""

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mobility_mart.session import use_utc
from mobility_mart.sources.batches import FoldedTable
from mobility_mart.sources.partitioned import PartitionedTable


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Start or resume a query that checkpoints under ``root``, alongside its tables.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is None, the query processes
    all available input and stops.
    """
    use_utc(stream_df.sparkSession)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.trigger(**trigger)
    return writer.foreachBatch(process_batch).start(
        checkpointLocation=f"{root}/checkpoint"
    )


def with_persisted_batch(
    process_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap a handler to persist each batch, so multiple passes read and parse its files only once.

    The batch is persisted to executor disk while the handler runs. Spark does not prune columns
    based on what the handler uses, so the stream should select only the required ones.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


class IncrementalTotals:
    """Totals by ``keys``. Each batch's partial sums are written exactly once and merged on read."""

    def __init__(
        self, base_table: PartitionedTable, keys: Sequence[str], fold_share: float
    ):
        self.table = FoldedTable.around(base_table, fold_share)
        self._grain = [*keys, base_table.partition_column]

    def fold(self) -> None:
        """Compact pending sums into the affected partitions to speed up reads."""
        pending_df = self.table.waiting()
        self.table.fold(
            self._touched(pending_df), lambda base_df: self._add_up(base_df, pending_df)
        )

    def _add(self, increments: DataFrame, batch_id: int) -> None:
        self.table.batches.append(increments, batch_id)
        if self.table.is_fold_due():
            self.fold()

    def _totals(self) -> DataFrame:
        """Return the current totals, re-aggregating only partitions with pending increments."""
        base_table = self.table.base
        pending_df = self.table.waiting()
        is_affected = F.col(base_table.partition_column).isin(self._touched(pending_df))
        base_df = base_table.read()
        updated_df = self._add_up(base_df.filter(is_affected), pending_df)
        return (
            base_df.filter(~is_affected)
            .unionByName(updated_df)
            .drop(base_table.partition_column)
        )

    def _touched(self, pending_df: DataFrame) -> list[str]:
        return self.table.base.partitions_of(pending_df)

    def _add_up(self, base_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        keys = [name for name in base_df.columns if name in self._grain]
        sums = [F.sum(name).alias(name) for name in base_df.drop(*keys).columns]
        return base_df.unionByName(pending_df).groupBy(keys).agg(*sums)
