"""k-means clustering that supports weights, avoids empty clusters and runs to convergence."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mobility_mart.functions.numbers import total

Centroid = list[float]

# Clustering has converged when an iteration reassigns less than this fraction of the total weight.
_CONVERGENCE_TOLERANCE = 0.005


def k_means(points: DataFrame, k: int, weight: Column | None = None) -> DataFrame:
    """Add ``cluster`` and centroid ``distance`` to a materialized table with ``features`` arrays.

    Unweighted points are initialized with MLlib. Its seeding ignores weights and would waste
    clusters on low-weight outliers, so weighted points start as one cluster. In both cases, the
    widest cluster is split while there are fewer than ``k`` and any contains distinct points.
    """
    first_point = points.select("features").first()
    if first_point is None:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    centroids = _fit_unweighted(points, k) if weight is None else [first_point.features]
    weight = F.lit(1) if weight is None else weight

    clusters = _compute_cluster_stats(points, weight, centroids, centroids)
    # The loop terminates because each reassignment lowers the sum of squared distances.
    while True:
        means = [cluster.mean for cluster in clusters]
        new_centroids = _split_widest_cluster(clusters) if len(means) < k else means
        new_clusters = _compute_cluster_stats(points, weight, new_centroids, centroids)
        reassignment_rate = sum(c.gained for c in new_clusters) / sum(
            c.weight for c in new_clusters
        )
        if (
            len(centroids) == len(means) == len(new_centroids)
            and reassignment_rate < _CONVERGENCE_TOLERANCE
        ):
            break
        centroids, clusters = new_centroids, new_clusters

    mean_by_cluster = F.create_map(
        *[F.lit(item) for c in clusters for item in (c.cluster, c.mean)]
    )
    return points.withColumn("cluster", _nearest_cluster(centroids)).withColumn(
        "distance", F.sqrt(_squared_distance(mean_by_cluster[F.col("cluster")]))
    )


def _fit_unweighted(points: DataFrame, k: int) -> list[Centroid]:
    vectors = points.select(array_to_vector("features").alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=0, solver="row").fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _compute_cluster_stats(
    points: DataFrame,
    weight: Column,
    centroids: list[Centroid],
    prev_centroids: list[Centroid],
) -> list[Row]:
    """Assign points to ``centroids`` and return each cluster's weight, mean and variance.

    ``gained`` is the weight of the points that belonged to another cluster under
    ``prev_centroids``.
    """
    moments = Summarizer.metrics("mean", "variance").summary(
        array_to_vector("features"), weight.cast("double")
    )
    is_reassigned = F.col("cluster") != _nearest_cluster(prev_centroids)
    stats = (
        points.withColumn("cluster", _nearest_cluster(centroids))
        .groupBy("cluster")
        .agg(
            F.sum(weight).alias("weight"),
            total(F.when(is_reassigned, weight)).alias("gained"),
            *[
                vector_to_array(moments[name]).alias(name)
                for name in ("mean", "variance")
            ],
        )
    )
    return sorted(stats.collect())


def _split_widest_cluster(clusters: list[Row]) -> list[Centroid]:
    """Return the centroids, splitting the widest cluster's along its highest-variance axis."""
    widest = max(clusters, key=lambda cluster: cluster.weight * max(cluster.variance))
    axis = widest.variance.index(max(widest.variance))
    offset = math.sqrt(widest.variance[axis]) / 100
    if offset < 1e-12:
        return [cluster.mean for cluster in clusters]
    split_centroids = [list(widest.mean), list(widest.mean)]
    split_centroids[0][axis] -= offset
    split_centroids[1][axis] += offset
    return [
        cluster.mean for cluster in clusters if cluster is not widest
    ] + split_centroids


def _nearest_cluster(centroids: list[Centroid]) -> Column:
    def build_candidate(centroid: Column, cluster: Column) -> Column:
        return F.struct(_squared_distance(centroid), cluster.alias("cluster"))

    # Spark constant-folds this expression; F.lit would make one JVM call per number.
    centroid_array = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.array_min(F.transform(centroid_array, build_candidate))["cluster"]


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("features", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
