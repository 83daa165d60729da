"""Predict the most likely end stations at the start of a trip.

Destination probabilities are estimated at four grouping levels: rider and start station, rider,
start station, and network-wide. A destination's score is its maximum across levels, so only the
top three per level are needed to find the overall top three.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import drop_nulls, union_by_name
from mobility_mart.operators.ranking import top_k_per_group
from mobility_mart.operators.skew import lookup_join
from mobility_mart.schemas import ROUTE_KEYS
from mobility_mart.session import run_concurrently
from mobility_mart.sources.scratch import ScratchWorkspace, materialize

N_PREDICTIONS = 3
_GROUPING_KEYS = {
    "rider_and_station": ["rider_id", "start_station_id"],
    "rider": ["rider_id"],
    "station": ["start_station_id"],
    "network": ["everyone"],
}
# Down-weight sparse groups by discounting each count and adding a pseudocount to each total.
_COUNT_DISCOUNT = 0.5
_PRIOR_TRIPS = 3


def predict_destinations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict the top three destinations for station-to-station trips on or after ``cutoff``."""
    valid_trips = drop_nulls(trips, *ROUTE_KEYS).withColumn("everyone", F.lit(True))
    is_train = F.col("started_at") < F.lit(cutoff)
    with ScratchWorkspace(trips.sparkSession, "destinations") as workspace:
        counts = (
            valid_trips.filter(is_train)
            .groupBy("everyone", "rider_id", *ROUTE_KEYS)
            .count()
        )
        route_counts = _with_reverse_routes(workspace.store(counts))
        top_destinations = run_concurrently(
            trips.sparkSession,
            [
                partial(_get_top_destinations, route_counts, keys, level)
                for level, keys in _GROUPING_KEYS.items()
            ],
        )

    scored = test_df = valid_trips.filter(~is_train)
    for keys, lookup_df in zip(_GROUPING_KEYS.values(), top_destinations):
        scored = lookup_join(scored, lookup_df, keys, "left", skewed_like=test_df)
    ranked = F.sort_array(F.flatten(F.array_compact(F.array(*_GROUPING_KEYS))))
    predictions = [
        F.get("guesses", i).alias(f"guess_{i + 1}") for i in range(N_PREDICTIONS)
    ]
    return scored.withColumn(
        "guesses", F.array_distinct(ranked["end_station_id"])
    ).select("trip_id", "rider_id", "started_at", *ROUTE_KEYS, *predictions)


def _with_reverse_routes(counts: DataFrame) -> DataFrame:
    """Count each route toward its reverse as well, since riders tend to make return trips."""
    reverse = counts.filter(
        F.col("start_station_id") != F.col("end_station_id")
    ).withColumns(
        {
            "start_station_id": F.col("end_station_id"),
            "end_station_id": F.col("start_station_id"),
        }
    )
    end_stations = counts.select("end_station_id").distinct()
    return union_by_name(
        [counts, lookup_join(reverse, end_stations, ["end_station_id"], "left_semi")]
    )


def _get_top_destinations(evidence: DataFrame, keys: list[str], view: str) -> DataFrame:
    """Collect the top destinations and negated scores per ``keys`` group into column ``view``."""
    counts = drop_nulls(evidence, *keys).groupBy(*keys, "end_station_id")
    counts = counts.agg(F.sum("count").alias("n_trips"))
    totals = counts.groupBy(keys).agg(F.sum("n_trips").alias("all_trips"))
    score = (F.col("n_trips") - _COUNT_DISCOUNT) / (F.col("all_trips") + _PRIOR_TRIPS)
    top_destinations = (
        top_k_per_group(
            counts, keys, [F.desc("n_trips"), F.col("end_station_id")], N_PREDICTIONS
        )
        .join(totals, keys)
        .groupBy(keys)
        .agg(
            F.collect_list(F.struct((-score).alias("rank"), "end_station_id")).alias(
                view
            )
        )
    )
    return materialize(top_destinations, "favourites")
