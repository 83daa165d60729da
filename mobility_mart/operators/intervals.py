"""Merge, expand and count time intervals without self-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.operators.sizing import repartition_by_size
from mobility_mart.session import shuffle_partitions

_RANGE_CHUNK_SIZE = 10_000


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    sum_columns: Sequence[str] = (),
    *,
    sized_like: DataFrame | None = None,
    is_sparse: bool = False,
) -> DataFrame:
    """Merge each key's intervals (``first`` to ``last``) that are at most ``max_gap`` apart.

    Intervals that start within ``max_gap`` of each other always merge, so they are bucketed and
    pre-aggregated before the shuffle. The window then processes at most one row per key and bucket,
    however many rows the key has. Columns in ``sum_columns`` are summed.

    Set ``is_sparse`` when keys already have few intervals per bucket, as in a union of two merged
    tables. This skips the pre-aggregation and its shuffle, and never changes the result.

    The intervals are counted first to choose the window's partition count. If given, ``sized_like``
    is counted instead; it should have at least as many rows and be cheaper to count.
    """
    n_intervals = (intervals if sized_like is None else sized_like).count()
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *[F.sum(name).alias(name) for name in sum_columns],
    ]
    bucket = F.col("first") - F.pmod("first", F.lit(max_gap + 1))
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    if not is_sparse:
        intervals = (
            intervals.groupBy(*keys, bucket.alias("_slot"))
            .agg(*agg_exprs)
            .drop("_slot")
        )
    return (
        repartition_by_size(intervals, keys, n_intervals)
        .withColumn("_is_apart", F.col("first") - prev_max_end > max_gap)
        .withColumn("_run", F.count_if("_is_apart").over(window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )


def expand_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one per integer from ``first`` through ``last``, in ``output_col``.

    Ranges are chunked and repartitioned first, so a very long range neither builds a huge array
    nor runs in a single task. Empty ranges produce no rows.
    """
    chunks = (
        df.withColumns({"_first": first, "_last": last})
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_piece", F.explode(F.sequence("_first", "_last", F.lit(_RANGE_CHUNK_SIZE)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "_piece", *df.columns)
    )
    chunk_end = F.least(F.col("_piece") + (_RANGE_CHUNK_SIZE - 1), F.col("_last"))
    expanded = chunks.withColumn(output_col, F.explode(F.sequence("_piece", chunk_end)))
    return expanded.drop("_first", "_last", "_piece")


def to_boundary_events(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Emit two events per interval: ``step`` 1 at its start ``instant`` and -1 at its end.

    The running total of ``step`` is the number of active intervals, with ends treated as exclusive.
    """
    events = [
        F.struct(F.col(column).alias("instant"), F.lit(step).alias("step"))
        for column, step in ((start, 1), (end, -1))
    ]
    return intervals.select("*", F.inline(F.array(events)))


def sum_boundary_events(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Sum the steps from :func:`to_boundary_events` into ``net`` per key and ``instant``."""
    return (
        to_boundary_events(intervals, start, end)
        .groupBy(*keys, "instant")
        .agg(F.sum("step").alias("net"))
    )
