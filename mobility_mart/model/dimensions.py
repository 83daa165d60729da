"""Deduplicated rider and station dimensions, for analyses that must avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.functions.geo import great_circle_km
from mobility_mart.functions.measures import relation_type
from mobility_mart.operators.skew import lookup_join


def build_accounts(riders: DataFrame) -> DataFrame:
    """Deduplicate riders to one row per non-null id, resolving conflicting values.

    The account is a member if any of its rows is. It keeps the earliest birthday, the earliest
    start date (``opened_on``), the latest end date (``closed_on``) and the address that sorts first.
    """
    return (
        riders.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(
            F.coalesce(F.bool_or("is_member"), F.lit(False)).alias("is_member"),
            F.min("birthday_date").alias("birthday_date"),
            F.min("account_start_date").alias("opened_on"),
            F.max("account_end_date").alias("closed_on"),
            F.min("rider_address").alias("rider_address"),
        )
    )


def with_relation_type(facts: DataFrame, riders: DataFrame) -> DataFrame:
    """Add ``relation_type`` to every row; unknown and null riders default to casual."""
    membership = build_accounts(riders).select("rider_id", "is_member")
    joined = lookup_join(facts, membership, ["rider_id"], "left")
    return joined.withColumn("relation_type", relation_type()).drop("is_member")


def build_station_dimension(stations: DataFrame) -> DataFrame:
    """Deduplicate stations to one row per non-null id, keeping the ``name`` that sorts first.

    ``place`` is the mean of the station's valid coordinates, or null if it has none.
    """
    lat = F.col("station_lat")
    long = F.col("station_long")
    has_valid_coords = (F.abs(lat) <= 90) & (F.abs(long) <= 180)
    centroid = F.struct(
        F.avg(F.when(has_valid_coords, lat)).alias("lat"),
        F.avg(F.when(has_valid_coords, long)).alias("long"),
    )
    return (
        stations.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.min("station_name").alias("name"),
            F.when(F.bool_or(has_valid_coords), centroid).alias("place"),
        )
    )


def with_route_details(
    df: DataFrame, stations: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``start_name``, ``end_name`` and ``distance_km``, each null when unknown.

    If ``df`` is expensive to compute, pass ``skewed_like`` to sample for hot station keys instead.
    """
    station_dim = build_station_dimension(stations)
    joined = df
    skew_source = df if skewed_like is None else skewed_like
    for prefix in ("start", "end"):
        prefixed_dim = station_dim.toDF(
            *[f"{prefix}_{column}" for column in station_dim.columns]
        )
        joined = lookup_join(
            joined,
            prefixed_dim,
            [f"{prefix}_station_id"],
            "left",
            skewed_like=skew_source,
        )
    distance = great_circle_km(F.col("start_place"), F.col("end_place"))
    return joined.withColumn("distance_km", distance).drop("start_place", "end_place")
