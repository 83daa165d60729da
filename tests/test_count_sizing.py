"""Test that stored table counts are exact and task size stays bounded as ID cardinality grows."""

from pyspark.sql import functions as F

from mobility_mart.plans.warehouse import (
    BRONZE,
    BRONZE_TABLES,
    GOLD,
    GOLD_TABLES,
    Warehouse,
)
from tests.compare import assert_same_rows, collect_rows
from tests.costs import measured_work


def test_large_distinct_count_is_distributed_across_tasks(spark, configure, tmp_path):
    n, row_id = 6_000_000, F.col("id")
    trip_id = F.when(row_id % 6 > 1, row_id.cast("string")).when(
        row_id % 6 == 1, "repeated"
    )
    trips = spark.range(n).select(trip_id.alias("trip_id"))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.overwrite(GOLD, "trips", trips)
    empty_tables = [(BRONZE, table) for table in BRONZE_TABLES]
    empty_tables += [(GOLD, table) for table in GOLD_TABLES if table != "trips"]
    for layer, table in empty_tables:
        warehouse.overwrite(layer, table, trips.limit(0))

    configure({"spark.sql.shuffle.partitions": 1})
    with measured_work(spark) as metrics:
        counts = collect_rows(warehouse.count_stored())
    expected = [
        (GOLD, "trips", n, 4 * n // 6 + 1),
        *[(*table, 0, 0) for table in empty_tables],
    ]
    assert_same_rows(counts, expected)
    assert 0 < metrics.task_fetched < n / 6
