"""Test that incremental update cost scales with batch size, not target table size."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.model.dataset import Dataset
from mobility_mart.operators.lookups import filter_by_batch_keys
from mobility_mart.plans.merge import MergedTrips
from mobility_mart.plans.usage_summary import UsageSummary
from mobility_mart.sources.scratch import materialize
from mobility_mart.streaming.ingest import PaymentLedger, RiderDimension
from mobility_mart.streaming.journeys import RiderJourneys
from mobility_mart.streaming.reports import RiderMonthUnitCost
from tests.costs import measured_work

BATCH_ROWS = 20


def few(df: DataFrame) -> DataFrame:
    return materialize(df.limit(BATCH_ROWS), "batch")


def merged_trips(spark, data: Dataset, root: str) -> Callable:
    table = MergedTrips(spark, root)
    batch = few(data.trip_updates)
    table.create(data.trips)
    return lambda: table.merge(batch)


def rider_dimension(spark, data: Dataset, root: str) -> Callable:
    table = RiderDimension(spark, root)
    batch = few(data.rider_updates)
    table.create(data.riders)
    return lambda: table.merge(batch)


def usage_summary(spark, data: Dataset, root: str) -> Callable:
    table = UsageSummary(spark, root)
    batch = few(data.trip_updates)
    table.create(data.trips)
    return lambda: table.apply(batch)


def journeys(spark, data: Dataset, root: str) -> Callable:
    table = RiderJourneys(spark, root)
    batch = few(data.trips)
    table.add_batch(data.trips, 0)
    return lambda: table.add_batch(batch, 1)


def ledger(spark, data: Dataset, root: str) -> Callable:
    table = PaymentLedger(spark, root)
    batch = few(data.payments.orderBy(F.desc("payment_date")))
    table.add_batch(data.payments.filter(F.year("payment_date") > 2020), 0)
    return lambda: table.add_batch(batch, 1)


def unit_costs(spark, data: Dataset, root: str) -> Callable:
    table = RiderMonthUnitCost(spark, root)
    payments = few(data.payments)
    trips = few(data.trips)
    table.add_batch(
        data.payments.filter(F.year("payment_date") > 2020), data.trips, data.riders, 0
    )
    return lambda: table.add_batch(payments, trips, data.riders, 1)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "prepare",
    [merged_trips, rider_dimension, usage_summary, journeys, ledger, unit_costs],
)
def test_writes_and_shuffles_scale_with_batch_size(
    spark, folders, tmp_path, no_broadcast, prepare, tables
):
    process_batch = prepare(spark, Dataset(spark, folders[tables]), str(tmp_path))
    with measured_work(spark) as metrics:
        process_batch()
    assert metrics.written <= 3 * BATCH_ROWS and 0 < metrics.shuffled <= 15 * BATCH_ROWS


def test_incremental_refresh_reads_small_fraction_of_stored_trips(
    spark, folders, tmp_path
):
    data = Dataset(spark, folders["sf0.1"])
    refresh = usage_summary(spark, data, str(tmp_path))
    with measured_work(spark) as metrics:
        refresh()
    assert metrics.read < data.trips.count() / 10


@pytest.mark.parametrize("n_keys", [0, 25, 2_000])
def test_filter_by_batch_keys_handles_small_and_large_key_sets(spark, n_keys):
    key = F.when(F.col("id") != 3, F.concat(F.lit("it's é\\"), F.col("id"))).alias(
        "key"
    )
    stored = spark.range(5_000).select(key)
    batch = spark.range(n_keys).select(key)
    assert filter_by_batch_keys(stored, batch.union(batch), "key").count() == max(
        0, n_keys - 1
    )
