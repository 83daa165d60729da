"""Tests that profiling stays exact, with bounded task memory, on high-cardinality columns."""

from pyspark.sql import functions as F

from mobility_mart.quality.profile import profile_columns
from mobility_mart.schemas import PAYMENTS
from tests.compare import assert_same_rows, collect_rows
from tests.costs import measured_work


def test_task_memory_is_bounded_for_high_cardinality_columns(spark):
    n_rows, row_id = 2_000_000, F.col("id")
    raw_payments = spark.range(0, n_rows, numPartitions=1).select(
        row_id.cast("string").alias("payment_id"),
        F.lit("2021-07-01").alias("payment_date"),
        F.when(row_id % 2 == 0, row_id.cast("string"))
        .when(row_id % 4 == 1, "unknown amount")
        .alias("payment_amount"),
        (row_id % (n_rows // 2)).cast("string").alias("rider_id"),
    )
    with measured_work(spark) as metrics:
        profile = collect_rows(profile_columns(raw_payments, PAYMENTS))
    expected = [
        ("payments", "payment_id", n_rows, 0, 0, n_rows, 7),
        ("payments", "payment_date", n_rows, 0, 0, 1, 10),
        (
            "payments",
            "payment_amount",
            n_rows,
            n_rows // 4,
            n_rows // 4,
            n_rows // 2 + 1,
            14,
        ),
        ("payments", "rider_id", n_rows, 0, 0, n_rows // 2, 6),
    ]
    assert_same_rows(profile, expected)
    assert 0 < metrics.task_memory < 250e6
