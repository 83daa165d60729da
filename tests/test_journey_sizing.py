"""Tests that journey merging adds partitions as the trip count grows, bounding task size."""

import pytest
from pyspark.sql import functions as F

from mobility_mart.riders.journeys import build_journeys
from mobility_mart.streaming.journeys import RiderJourneys

N_RIDERS = 600_000


@pytest.mark.parametrize("is_streamed", [False, True])
def test_large_journey_merge_uses_multiple_partitions(
    spark, tmp_path, configure, is_streamed
):
    configure({"spark.sql.shuffle.partitions": 1})
    first_legs, second_legs = (
        spark.range(N_RIDERS).select(
            F.col("id").cast("string").alias("rider_id"),
            F.timestamp_seconds(F.col("id") + start).alias("started_at"),
            F.timestamp_seconds(F.col("id") + start + 600).alias("ended_at"),
        )
        for start in (0, 2_400)
    )
    if is_streamed:
        journey_store = RiderJourneys(spark, str(tmp_path), fold_share=float("inf"))
        journey_store.add_batch(second_legs, 0)
        journey_store.add_batch(first_legs, 1)
        journeys = journey_store.read()
    else:
        journeys = build_journeys(first_legs.union(second_legs))
    partition_counts = (
        journeys.groupBy(F.spark_partition_id(), "n_trips").count().collect()
    )
    assert {row.n_trips for row in partition_counts} == {2}
    assert sum(row["count"] for row in partition_counts) == N_RIDERS
    assert max(row["count"] for row in partition_counts) < N_RIDERS / 2
