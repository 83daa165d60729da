"""Bellman-Ford shortest paths, relaxing only edges from nodes improved in the last iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace, materialize


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` and its ``hops`` for each ``node`` reachable from ``origins``.

    ``edges`` must be materialized and have a non-negative integer ``weight``. Ties are broken by
    fewest hops, and there is no limit on path length.
    """
    initial_paths = origins.select(
        "node",
        F.lit(0).cast("long").alias("cost"),
        F.lit(0).alias("hops"),
        F.lit(True).alias("is_new"),
    )
    with ScratchWorkspace(edges.sparkSession, "shortest-paths") as workspace:
        paths, metrics = workspace.measure(initial_paths, improved=F.count_if("is_new"))
        while metrics.improved:
            paths, metrics = workspace.measure(
                _relax_edges(paths, edges), improved=F.count_if("is_new")
            )
        return materialize(paths.drop("is_new"), "paths")


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = paths.filter("is_new").withColumnRenamed("node", "src")
    candidates = lookup_join(edges, frontier, ["src"]).select(
        F.col("dst").alias("node"),
        (F.col("cost") + F.col("weight")).alias("cost"),
        (F.col("hops") + 1).alias("hops"),
        "is_new",
    )
    # False sorts first, so a candidate that ties with the existing path is not an improvement.
    return (
        union_by_name([paths.withColumn("is_new", F.lit(False)), candidates])
        .groupBy("node")
        .agg(F.min(F.struct("cost", "hops", "is_new")).alias("path"))
        .select("node", "path.*")
    )
