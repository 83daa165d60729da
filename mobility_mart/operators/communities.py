"""Modularity-based community detection that alternates group merges with single-node moves.

A merge pass combines every pair of groups that are each other's best match. A move pass finds the
best group for all nodes in parallel and moves a random fraction of them, which corrects poor early
merges. Every accepted pass increases modularity, and the search stops when neither kind of pass
improves it.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mobility_mart.functions.numbers import total
from mobility_mart.operators.graph import symmetrize_edges
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import (
    ScratchWorkspace,
    coalesce_by_row_count,
    materialize,
)

# Modularity gains below this threshold are treated as rounding error.
_EPSILON = 1e-12
# Fraction of nodes with a positive gain that move in one pass, as long as moves do not conflict.
_MAX_MOVE_PROBABILITY = 0.8


def communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its weighted ``degree`` and ``group``, ignoring edge direction."""
    with ScratchWorkspace(edges.sparkSession, "communities") as workspace:
        search = _CommunitySearch(edges, workspace)
        grouping, moves_converged = search.first_grouping(), False
        while grouping.n_pairs or not moves_converged:
            members = search.merge_pairs(grouping)
            refined = search.move_nodes(members)
            grouping, moves_converged = (
                refined or search.assess(members),
                refined is None,
            )
        return materialize(grouping.members.drop("volume"), "communities")


class _Grouping(NamedTuple):
    members: DataFrame
    """Each ``node`` with its ``degree``, its ``group`` and that group's ``volume``."""
    pairs: DataFrame
    """Pending merges, mapping each ``group`` to the ``kept`` group it merges into."""
    n_pairs: int
    modularity: float
    """Modularity excluding self-loops, whose contribution is unaffected by merges and moves."""


class _CommunitySearch:
    """Runs the merge and move passes on a single graph."""

    def __init__(self, edges: DataFrame, workspace: ScratchWorkspace):
        self._workspace = workspace
        undirected = (
            symmetrize_edges(edges)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        graph, self._size = workspace.measure(
            undirected, weight=total("weight"), edges=F.count("*")
        )
        self._graph = self._compact(graph)
        self._boldness = _MAX_MOVE_PROBABILITY
        self._draws = count()

    def first_grouping(self) -> _Grouping:
        """Build the initial grouping, with each node in its own group."""
        degrees = self._graph.groupBy("src").agg(F.sum("weight")).toDF("node", "degree")
        singletons = degrees.withColumns(
            {"group": F.col("node"), "volume": F.col("degree")}
        )
        return self.assess(self._compact(self._workspace.store(singletons)))

    def assess(self, members: DataFrame) -> _Grouping:
        """Compute modularity and find the groups that are each other's best merge candidate."""
        group_edges = (
            self._pulls(members)
            .groupBy("group", "volume", "target", "target_volume")
            .agg(F.sum("pull").alias("pull"))
            .withColumn(
                "surplus",
                self._surplus("pull", F.col("volume"), F.col("target_volume")),
            )
        )
        is_internal = F.col("group") == F.col("target")
        surplus = F.col("surplus")
        pair = F.struct(
            F.least("group", "target").alias("kept"),
            F.greatest("group", "target").alias("group"),
        )
        # The score is symmetric, so the best pair overall is always a mutual match.
        score = F.when(
            ~is_internal & (surplus > _EPSILON), F.struct(surplus, F.xxhash64(pair))
        )
        best_pairs = group_edges.groupBy("group").agg(
            F.max_by(pair, score).alias("pair"),
            total(F.when(is_internal, surplus)).alias("inner"),
        )
        is_mutual = (F.count("pair") == 2).alias("is_mutual")
        pairs, metrics = self._workspace.measure(
            best_pairs.groupBy("pair").agg(is_mutual, F.sum("inner").alias("inner")),
            n_pairs=F.count_if("is_mutual"),
            modularity=total("inner"),
        )
        return _Grouping(
            members, pairs.filter("is_mutual").select("pair.*"), **metrics.asDict()
        )

    def merge_pairs(self, grouping: _Grouping) -> DataFrame:
        """Merge all matched pairs of groups and return the updated members."""
        if not grouping.n_pairs:
            return grouping.members
        merged = lookup_join(grouping.members, grouping.pairs, ["group"], "left")
        return self._regrouped(merged, F.col("kept"), grouping.members)

    def move_nodes(self, members: DataFrame) -> _Grouping | None:
        """Return a grouping improved by moving nodes, or None if no move increases modularity."""
        moves, baseline = self._offers(members)
        while baseline.gain > _EPSILON:
            draw = F.pmod(
                F.xxhash64("node", F.lit(str(next(self._draws)))), F.lit(1 << 30)
            )
            is_selected = (draw < self._boldness * (1 << 30)) | (
                F.col("node") == baseline.keenest
            )
            new_group = F.when(
                is_selected & (F.col("gain") > _EPSILON), F.col("target")
            )
            candidate = self.assess(self._regrouped(moves, new_group, members))
            if candidate.modularity > baseline.modularity + _EPSILON / 2:
                self._boldness = min(_MAX_MOVE_PROBABILITY, 2 * self._boldness)
                return candidate
            # Individually beneficial moves conflicted, so lower the move probability. Eventually
            # only the highest-gain node moves, which always increases modularity.
            self._boldness /= 4
        return None

    def _offers(self, members: DataFrame) -> tuple[DataFrame, Row]:
        """Return each node's best ``target`` and its ``gain`` if moved alone, plus metrics."""
        degree, volume = F.col("degree"), F.col("volume")
        is_internal = F.col("target") == F.col("group")
        move_score = self._surplus("pull", degree, F.col("target_volume")).alias(
            "surplus"
        )
        stay_score = self._surplus("own_pull", degree, volume - degree)
        moves = (
            self._pulls(members)
            .groupBy(members.columns)
            .agg(
                total(F.when(is_internal, F.col("pull"))).alias("own_pull"),
                F.max(F.when(~is_internal, F.struct(move_score, "target"))).alias(
                    "offer"
                ),
            )
            .select(
                "*",
                "offer.target",
                (2 * (F.col("offer.surplus") - stay_score)).alias("gain"),
            )
        )
        moves, metrics = self._workspace.measure(
            moves,
            modularity=total(self._surplus("own_pull", degree, volume)),
            gain=F.zeroifnull(F.max("gain")),
            keenest=F.max(F.struct("gain", "node"))["node"],
        )
        return self._compact(moves), metrics

    def _regrouped(
        self, df: DataFrame, new_group: Column, previous: DataFrame
    ) -> DataFrame:
        """Reassign members with a non-null ``new_group``, recompute volumes and materialize."""
        members = df.select(
            "node", "degree", F.coalesce(new_group, "group").alias("group")
        )
        volumes = members.groupBy("group").agg(F.sum("degree").alias("volume"))
        joined = lookup_join(
            members, volumes, ["group"], sized_like=previous, skewed_like=previous
        )
        return self._compact(self._workspace.store(joined.select(previous.columns)))

    def _pulls(self, members: DataFrame) -> DataFrame:
        """Sum edge weights from each node to each ``target`` group and add both groups' volumes."""
        targets = members.drop("degree").toDF("dst", "target", "target_volume")
        target_weights = (
            lookup_join(self._graph, targets, ["dst"])
            .groupBy(F.col("src").alias("node"), "target", "target_volume")
            .agg(
                total(F.when(F.col("src") != F.col("dst"), F.col("weight"))).alias(
                    "pull"
                )
            )
        )
        endpoints = self._graph.select(F.col("dst").alias("node"))
        return lookup_join(target_weights, members, ["node"], skewed_like=endpoints)

    def _surplus(self, weight_col: str, volume_a: Column, volume_b: Column) -> Column:
        """Return observed minus expected weight between two node sets, divided by total weight."""
        weight = self._size.weight
        return (
            F.col(weight_col) - volume_a.cast("double") * volume_b / weight
        ) / weight

    def _compact(self, df: DataFrame) -> DataFrame:
        return coalesce_by_row_count(df, self._size.edges)
