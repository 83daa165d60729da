"""Station PageRank, service areas and travel times, from trips aggregated to one edge per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.fleet.routes import filter_valid_trips
from mobility_mart.frames import drop_nulls
from mobility_mart.operators.communities import communities
from mobility_mart.operators.graph import label_groups_by_min_node
from mobility_mart.operators.page_rank import page_rank
from mobility_mart.operators.quantiles import exact_percentiles
from mobility_mart.operators.shortest_paths import shortest_paths
from mobility_mart.schemas import ROUTE_KEYS
from mobility_mart.sources.scratch import ScratchWorkspace

_ROUTE_TO_EDGE_COLUMNS = dict(zip(ROUTE_KEYS, ("src", "dst")))


def station_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each station's PageRank, weighting routes by trip count."""
    return page_rank(_build_traffic_edges(trips), damping).withColumnRenamed(
        "node", "station_id"
    )


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Detect station communities with mostly internal trips, labelled by minimum station id."""
    return label_groups_by_min_node(
        communities(_build_traffic_edges(_drop_round_trips(trips)))
    ).select(
        F.col("node").alias("station_id"),
        F.col("group_id").alias("community_id"),
        F.col("group_size").alias("community_size"),
        F.col("degree").alias("n_trips"),
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest station, weighting routes by median trip duration."""
    medians = exact_percentiles(
        filter_valid_trips(_drop_round_trips(trips)),
        ROUTE_KEYS,
        "trip_seconds",
        {"weight": 50},
    )
    with ScratchWorkspace(trips.sparkSession, "legs") as workspace:
        edges = workspace.store(medians.withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS))
        departures = edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("n_rows").alias("n_trips")
        )
        paths = shortest_paths(
            edges, departures.orderBy(F.desc("n_trips"), "node").limit(1)
        )
    return paths.withColumnsRenamed(
        {"node": "station_id", "cost": "travel_seconds", "hops": "n_legs"}
    )


def _drop_round_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("start_station_id") != F.col("end_station_id"))


def _build_traffic_edges(trips: DataFrame) -> DataFrame:
    routes = (
        drop_nulls(trips, *ROUTE_KEYS)
        .groupBy(ROUTE_KEYS)
        .agg(F.count("*").alias("weight"))
    )
    return routes.withColumnsRenamed(_ROUTE_TO_EDGE_COLUMNS)
