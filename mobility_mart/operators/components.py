"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-ranked neighbour under a reseeded hash. The graph
shrinks by a constant factor per iteration regardless of topology, so even a long chain needs only
O(log n) iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.operators.graph import symmetrize_edges, relabel_nodes
from mobility_mart.sources.scratch import ScratchWorkspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its component's representative, ``group``."""
    with ScratchWorkspace(edges.sparkSession, "components") as workspace:
        edges, mappings = workspace.store(edges), []
        for seed in count():
            mapping = workspace.store(_find_min_rank_neighbours(edges, seed))
            mappings.append(mapping)
            contracted = relabel_nodes(edges, mapping, "src", "dst").filter(
                F.col("src") != F.col("dst")
            )
            edges, metrics = workspace.measure(
                contracted.distinct(), n_edges=F.count("*")
            )
            if not metrics.n_edges:
                break
        # Compose the mappings in reverse so each join is no larger than its own iteration's graph.
        groups = mappings.pop()
        while mappings:
            composed = relabel_nodes(mappings.pop(), groups, "group")
            groups = workspace.store(composed) if mappings else composed
        return materialize(groups, "components")


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        # The first iteration orders by node id, which resolves most small components immediately.
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))

    neighbours = symmetrize_edges(edges).groupBy(F.col("src").alias("node"))
    return neighbours.agg(
        F.min(F.least(rank_node("src"), rank_node("dst")))["node"].alias("group")
    )
