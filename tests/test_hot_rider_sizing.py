"""Tests that joins distribute a hot rider's facts across tasks, even from one input partition."""

import pytest
from pyspark.sql import functions as F

from mobility_mart.model.calendar import build_calendar
from mobility_mart.model.facts import build_gold_trips, payment_star, trip_star
from mobility_mart.model.typed import cast_columns
from mobility_mart.operators import sizing
from mobility_mart.schemas import PAYMENTS, RIDERS, TRIPS
from tests.compare import collect_rows
from tests.tables import typed

N_FACTS = 30_000
N_SHARED = 10_000
N_RIDERS = 1_000


@pytest.fixture
def riders(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000)
    return typed(spark, RIDERS, [{"rider_id": str(n)} for n in range(N_RIDERS)])


def create_hot_rider_facts(spark, extract, fact_id=None, partitions=3):
    row_id = F.col("id")
    values = dict.fromkeys(extract.columns, F.lit("2021-07-01")) | {
        extract.key: row_id if fact_id is None else fact_id,
        "rider_id": F.when(row_id < N_SHARED, 0).otherwise(row_id % N_RIDERS),
    }
    string_columns = [
        value.cast("string").alias(name) for name, value in values.items()
    ]
    return cast_columns(
        spark.range(0, N_FACTS, numPartitions=partitions).select(string_columns),
        extract,
    )


def assert_partitions_bounded(joined):
    sizes = [
        size for _, size in collect_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == N_FACTS
    assert max(sizes) < 3 * sizing.ROWS_PER_TASK


def test_gold_trips_distribute_hot_rider_from_single_partition(spark, riders):
    assert_partitions_bounded(
        build_gold_trips(create_hot_rider_facts(spark, TRIPS), riders)
    )


@pytest.mark.parametrize(
    "star, extract", [(trip_star, TRIPS), (payment_star, PAYMENTS)]
)
def test_star_joins_distribute_hot_rider_from_single_partition(
    spark, riders, star, extract
):
    assert_partitions_bounded(
        star(create_hot_rider_facts(spark, extract), build_calendar(spark), riders)
    )


@pytest.mark.parametrize("trip_id", [None, "A"])
def test_gold_trips_distribute_hot_rider_with_null_or_duplicate_trip_ids(
    spark, riders, trip_id
):
    trips = create_hot_rider_facts(spark, TRIPS, F.lit(trip_id), partitions=60)
    assert_partitions_bounded(build_gold_trips(trips, riders))
