"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
No step increases the edge count or collects a node's full adjacency list.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace, coalesce_by_row_count


def star_components(links: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` has two node columns and may contain duplicate edges and self-loops.
    """
    src, dst = links.columns
    edges = links.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges, metrics = workspace.measure(edges, n_edges=F.count("*"))
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while metrics.n_edges and unchanged_steps < 2:
        edges, metrics = workspace.measure(
            next(steps)(coalesce_by_row_count(edges, metrics.n_edges)),
            n_edges=F.count("*"),
            n_moved=F.count_if("moved"),
        )
        unchanged_steps = 0 if metrics.n_moved else unchanged_steps + 1
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    moved = F.col("smallest").isNotNull()
    return _deduplicate_edges(
        joined, F.col("node"), F.coalesce("smallest", "root"), moved
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    moved = F.col("root") != F.col("smallest")
    node = F.when(moved, F.col("root")).otherwise(F.col("node"))
    return _deduplicate_edges(joined, node, F.col("smallest"), moved)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _deduplicate_edges(
    edges: DataFrame, node: Column, root: Column, moved: Column
) -> DataFrame:
    renamed = edges.select(node.alias("node"), root.alias("root"), moved.alias("moved"))
    return renamed.groupBy("node", "root").agg(F.max("moved").alias("moved"))
