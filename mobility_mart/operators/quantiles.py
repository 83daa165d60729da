"""Exact integer percentiles, computed without collecting a group's values into one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls

_BUCKET_WIDTH = 1 << 16


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``n_rows`` and the requested nearest-rank percentiles for each group.

    Rows with a null key or value are dropped, and the rest are aggregated to a count per value. A
    coarser histogram then identifies the buckets that contain a percentile; only those are sorted.
    """
    # The join implies the last filter, but adding it lets both branches reuse one scan and shuffle.
    counts = (
        drop_nulls(df, *keys, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
        .withColumn("_band", F.floor(F.col(value_col) / _BUCKET_WIDTH))
        .filter(F.col("_band").isNotNull())
    )

    def reaches_percentile(cumulative_col: str, percent: int) -> Column:
        return F.col(cumulative_col) * 100 >= F.col("n_rows") * percent

    group_window = Window.partitionBy(*keys)
    contains_percentile = [
        reaches_percentile("_through", p) & ~reaches_percentile("_below", p)
        for p in percents.values()
    ]
    buckets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_n").alias("_in_band"))
        .withColumn("n_rows", F.sum("_in_band").over(group_window))
        .withColumn("_through", F.sum("_in_band").over(group_window.orderBy("_band")))
        .withColumn("_below", F.col("_through") - F.col("_in_band"))
        .filter(reduce(operator.or_, contains_percentile))
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentiles = [
        F.min(F.when(reaches_percentile("_rank", percent), F.col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        counts.join(buckets, [*keys, "_band"])
        .withColumn("_rank", F.col("_below") + F.sum("_n").over(bucket_window))
        .groupBy(*keys, "n_rows")
        .agg(*percentiles)
    )
