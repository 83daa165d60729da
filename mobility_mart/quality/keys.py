"""Checks for duplicate rows, duplicate ids and orphaned foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.operators.skew import lookup_join
from mobility_mart.schemas import ROUTE_KEYS, Extract
from mobility_mart.sources.scratch import materialize


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``n_copies``. Nulls compare as equal."""
    return df.groupBy(df.columns).agg(F.count("*").alias("n_copies"))


def repeated_ids(raw: DataFrame, extract: Extract) -> DataFrame:
    """Find duplicate ids. ``n_versions`` is 1 for exact duplicates and higher for conflicting rows.

    Ids are counted first so that full rows are only compared for the duplicate ids.
    """
    id_counts = drop_nulls(raw, extract.key).groupBy(extract.key).count()
    duplicate_ids = materialize(
        id_counts.filter(F.col("count") > 1).select(extract.key), "repeated-ids"
    )
    return (
        deduplicate_with_counts(
            lookup_join(raw, duplicate_ids, [extract.key], "left_semi")
        )
        .groupBy(
            F.lit(extract.name).alias("table_name"),
            F.col(extract.key).alias("record_id"),
        )
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions"))
    )


def find_orphan_ids(
    trips: DataFrame, payments: DataFrame, riders: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find rider and station ids missing from the dimensions, with fact row counts and date ranges.

    Each fact table is scanned once and aggregated to one row per id before the dimension join.
    """
    foreign_keys = union_by_name(
        [
            _summarize_foreign_keys(
                trips, "trips", "started_at", ["rider_id", *ROUTE_KEYS]
            ),
            _summarize_foreign_keys(payments, "payments", "payment_date", ["rider_id"]),
        ]
    )
    dimension_keys = union_by_name(
        dimension.select(
            F.col(key).alias("missing_id"), F.lit(key == "rider_id").alias("is_rider")
        )
        for dimension, key in ((riders, "rider_id"), (stations, "station_id"))
    )
    return (
        foreign_keys.withColumn("is_rider", F.col("column_name") == "rider_id")
        .join(dimension_keys.distinct(), ["missing_id", "is_rider"], "left_anti")
        .select(foreign_keys.columns)
    )


def _summarize_foreign_keys(
    fact_df: DataFrame, table: str, time_column: str, key_columns: list[str]
) -> DataFrame:
    ids = fact_df.unpivot(
        F.to_date(time_column).alias("day"), key_columns, "column_name", "missing_id"
    )
    return (
        drop_nulls(ids, "missing_id")
        .groupBy(F.lit(table).alias("table_name"), "column_name", "missing_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
