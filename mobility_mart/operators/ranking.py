"""Top-k selection and global ranking without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.operators.sliced_window import apply_sliced_window
from mobility_mart.sources.scratch import materialize


def most_frequent(value: str, count: str) -> Column:
    """Aggregate pre-counted rows to their non-null mode, breaking ties by the smallest value."""
    return F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(-F.col(count), value))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit before and after the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def rank_globally(
    df: DataFrame,
    order_by: Sequence[str],
    running_total: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number, ``place``, and running totals over a unique ascending sort key."""
    # Range boundaries are sampled, so materialize to give both passes the same partitioning.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    totals = {"place": F.lit(1), **(running_total or {})}
    ranked = apply_sliced_window(
        materialize(partitioned, "ranges"),
        [],
        order_by,
        F.col("_range"),
        running_total=totals,
    )
    return ranked.drop("_range")
