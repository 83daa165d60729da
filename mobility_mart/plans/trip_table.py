"""Typed trips partitioned by start month, so each month can be reloaded independently."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.functions.dates import month_label
from mobility_mart.functions.measures import trip_minutes
from mobility_mart.functions.numbers import total
from mobility_mart.schemas import TRIPS
from mobility_mart.sources.partitioned import PartitionedTable


class MonthlyTrips:
    """A trip table partitioned by ``start_month``; trips with no start time go to ``unknown``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, TRIPS.schema, "start_month")

    def create(self, trips_df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._table.create(_with_start_month(trips_df))

    def read(self) -> DataFrame:
        """Return the stored trips, including ``start_month``."""
        return self._table.read()

    def reload_month(self, source_df: DataFrame, month: str) -> None:
        """Overwrite a partition such as ``2021-07`` with that month's source trips, if any."""
        if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"A month is written like 2021-07, not {month!r}")
        replacement_df = _with_start_month(source_df).filter(
            F.col("start_month") == month
        )
        self._table.rewrite([month], lambda _existing_df: replacement_df)

    def summarize(self) -> DataFrame:
        """Return the trip count, distinct rider count and total minutes for each month."""
        by_month = self.read().groupBy("start_month")
        return by_month.agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("rider_id").alias("n_riders"),
            total(trip_minutes()).alias("trip_minutes"),
        )


def _with_start_month(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumn("start_month", month_label("started_at"))
