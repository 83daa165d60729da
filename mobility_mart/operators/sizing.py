"""Shuffle partition sizing for operations that buffer all their rows in memory.

Adaptive query execution sizes partitions by compressed bytes. Narrow rows take over ten times that
space in sort buffers and hash tables, so these operations are sized by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mobility_mart.session import shuffle_partitions

ROWS_PER_TASK = 500_000
# Cap on the partition count, unless the session is configured with more shuffle partitions.
_MAX_SHUFFLE_PARTITIONS = 100_000


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` narrow rows fit in a single task's memory."""
    return n_rows <= ROWS_PER_TASK


def estimate_shuffle_partitions(spark: SparkSession, n_rows: float) -> int:
    """Return the session's shuffle partition count, increased if needed to fit ``n_rows``."""
    return max(
        shuffle_partitions(spark),
        min(math.ceil(n_rows / ROWS_PER_TASK), _MAX_SHUFFLE_PARTITIONS),
    )


def repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` for a downstream operation that buffers about ``n_rows`` in total.

    A subsequent window or aggregation on the same keys needs no additional shuffle.
    """
    if not keys or fits_one_task(n_rows):
        return df
    spark = df.sparkSession
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        min(n_partitions, max(_MAX_SHUFFLE_PARTITIONS, shuffle_partitions(spark))),
        *keys,
    )
