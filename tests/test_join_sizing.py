"""Tests that non-broadcast joins add partitions as the fact table grows, bounding task size."""

from pyspark.sql import functions as F

from mobility_mart.operators.sizing import ROWS_PER_TASK
from mobility_mart.operators.skew import lookup_join
from tests.compare import collect_rows
from tests.costs import measured_work


def test_join_partition_count_scales_with_fact_rows(spark, no_broadcast):
    n_rows, row_id = 10 * ROWS_PER_TASK, F.col("id")
    key = F.when(row_id % 4 == 0, 0).otherwise(row_id % 1_000)
    facts = spark.range(0, n_rows, numPartitions=16).select(key.alias("key"))
    lookup = spark.range(1_000).select(row_id.alias("key"), (row_id + 1).alias("value"))

    joined = lookup_join(facts, lookup, ["key"])
    match_count = F.count_if(F.col("value") == F.col("key") + 1)
    with measured_work(spark) as metrics:
        sizes = [
            size
            for _, size in collect_rows(
                joined.groupBy(F.spark_partition_id()).agg(match_count)
            )
        ]
    assert sum(sizes) == n_rows
    assert max(sizes) < 2 * ROWS_PER_TASK
    assert metrics.shuffled < 1.1 * n_rows
