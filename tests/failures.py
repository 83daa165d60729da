"""Fault injection helpers for crash recovery tests."""

from contextlib import contextmanager

import pytest
from pyspark.sql.streaming import DataStreamWriter

from mobility_mart.sources.partitioned import PartitionedTable


@contextmanager
def crash_while_copying(before_staging: bool = False):
    """Stop a change to a partitioned table with one of its rows copied in, or before it begins."""
    original_overwrite = PartitionedTable._overwrite

    def failing_write(table, df, mode):
        if not before_staging:
            original_overwrite(table, df.limit(1), mode)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            PartitionedTable,
            "rewrite" if before_staging else "_overwrite",
            failing_write,
        )
        yield


@contextmanager
def crash_before_commit():
    """Fail a stream after its sink processes a micro-batch, so a restart replays that batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield
