"""Station-level demand metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls
from mobility_mart.functions.dates import month_start, year_and_month
from mobility_mart.functions.measures import trip_minutes
from mobility_mart.functions.numbers import total
from mobility_mart.model.dimensions import build_station_dimension
from mobility_mart.operators.skew import lookup_join
from mobility_mart.operators.spatial import PlaceGrid
from mobility_mart.sources.scratch import materialize


def build_dock_events(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival events, dropping any with a null station or time."""
    events = [
        F.struct(
            F.col(station_col).alias("station_id"),
            F.col(timestamp_col).alias("instant"),
            F.lit(is_arrival).alias("is_arrival"),
        )
        for station_col, timestamp_col, is_arrival in (
            ("start_station_id", "started_at", False),
            ("end_station_id", "ended_at", True),
        )
    ]
    return drop_nulls(trips.select(F.inline(F.array(events))), "station_id", "instant")


def compute_hourly_flow(trips: DataFrame) -> DataFrame:
    """Count hourly departures and arrivals per station, with cumulative net flow since midnight."""
    is_arrival = F.col("is_arrival")
    day_window = Window.partitionBy("station_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        build_dock_events(trips)
        .groupBy("station_id", F.date_trunc("hour", "instant").alias("hour_start"))
        .agg(
            F.count_if(~is_arrival).alias("departures"),
            F.count_if(is_arrival).alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )


def get_monthly_top_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` start stations by trip minutes.

    ``previous_place`` is the rank among all stations in the previous calendar month. Both windows
    run on one row per station and month.
    """
    station_col = "start_station_id"
    rank_window = Window.partitionBy("first_day").orderBy(
        F.desc("trip_minutes"), station_col
    )
    lag_window = Window.partitionBy(station_col).orderBy("first_day")
    has_previous_month = F.lag("first_day").over(lag_window) == F.add_months(
        "first_day", -1
    )
    return (
        drop_nulls(trips, station_col, "started_at")
        .groupBy(station_col, month_start("started_at").alias("first_day"))
        .agg(total(trip_minutes()).alias("trip_minutes"))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "previous_place",
            F.when(has_previous_month, F.lag("place").over(lag_window)),
        )
        .filter(F.col("place") <= k)
        .select(
            *year_and_month("first_day"),
            "place",
            station_col,
            "trip_minutes",
            "previous_place"
        )
    )


def compute_nearby_demand(
    trips: DataFrame, stations: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Count departures for each station and for its neighbours within ``radius_km``.

    Includes the distance to the nearest neighbour. Stations without coordinates are excluded.
    """
    departures = trips.groupBy(F.col("start_station_id").alias("station_id")).count()
    geolocated = materialize(
        drop_nulls(build_station_dimension(stations), "place")
        .join(departures, "station_id", "left")
        .select(
            "station_id", "place", F.coalesce("count", F.lit(0)).alias("departures")
        ),
        "placed-stations",
    )
    # Group co-located stations into one site so the spatial join never pairs them with each other.
    sites = geolocated.groupBy("place").agg(
        F.count("*").alias("stations"), F.sum("departures").alias("demand")
    )
    grid = PlaceGrid(materialize(sites, "sites"), radius_km)
    nearby_stats = grid.totals_within("stations", "demand").join(
        grid.nearest(), "place", "left"
    )
    site_flags = sites.select("place", (F.col("stations") > 1).alias("is_shared"))
    return lookup_join(
        geolocated,
        nearby_stats.join(site_flags, "place"),
        ["place"],
        sized_like=geolocated,
    ).select(
        "station_id",
        "departures",
        (F.col("stations") - 1).alias("n_neighbours"),
        (F.col("demand") - F.col("departures")).alias("neighbour_departures"),
        F.when(F.col("is_shared"), 0.0)
        .otherwise(F.col("nearest_km"))
        .alias("nearest_km"),
    )
