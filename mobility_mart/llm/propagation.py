"""Balanced label propagation: move nodes to their neighbours' shards, subject to capacity limits.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Moves are computed in Spark. Only totals per shard pair are collected to the driver to set quotas.
"""

from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.operators.skew import lookup_join
from mobility_mart.operators.sliced_window import apply_sliced_window
from mobility_mart.sources.scratch import ScratchWorkspace, coalesce_by_row_count

# Moves with similar gain are first grouped into about this many batches, or one per shard pair.
_N_MOVE_BATCHES = 16_384


class MoveBatch(NamedTuple):
    """Moves that are admitted or rejected together. A target rejects its lowest rank first."""

    rank: int
    shard: int
    target: int
    bytes: int


def propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Reassign the ``shard`` of each ``node`` until no move within capacity reduces the edge cut.

    ``edges`` contains each edge as ``node`` and ``neighbour`` in both directions. No shard's total
    ``bytes`` grows beyond ``capacity``. Every iteration reduces the cut, so the loop terminates.

    Each iteration admits whole batches, then fills the remaining capacity with individual rejected
    moves. If any move has positive gain and fits, one such move has the highest priority, so the
    iteration moves at least one node.
    """
    n_edges = edges.count()
    edges = coalesce_by_row_count(edges, n_edges)
    loads = compute_shard_loads(labels, n_shards)
    congested_shards = set()
    for iteration in count():
        labels = coalesce_by_row_count(labels, n_edges)
        proposals = workspace.store(
            _propose_moves(
                labels, edges, _remaining_capacity(loads, capacity), congested_shards
            )
        )
        if proposals.isEmpty():
            return labels
        moves = workspace.store(
            _rank_moves(_drop_conflicting_moves(proposals, edges), n_shards, iteration)
        )
        batches = _collect_move_batches(moves)
        admitted, loads = admit_move_batches(batches, loads, capacity)
        congested_shards = {
            batch.target for batch in set(batches).difference(*admitted)
        }
        min_ranks = F.array(
            *[
                F.lit(incoming[-1].rank if incoming else None).cast("long")
                for incoming in admitted
            ]
        )
        is_admitted = F.coalesce(
            F.col("rank") >= min_ranks[F.col("target")], F.lit(False)
        )
        admitted_moves = moves.filter(is_admitted)
        if congested_shards:
            extra_moves = workspace.store(
                _limit_moves_to_capacity(
                    moves.filter(~is_admitted), _remaining_capacity(loads, capacity)
                )
            )
            partial_batches = _collect_move_batches(extra_moves)
            if not partial_batches and not any(admitted):
                return labels
            for batch in partial_batches:
                loads[batch.target] += batch.bytes
                loads[batch.shard] -= batch.bytes
            admitted_moves = admitted_moves.unionByName(extra_moves)
        joined = labels.join(admitted_moves.select("node", "target"), "node", "left")
        labels = workspace.store(
            joined.select("node", "bytes", F.coalesce("target", "shard").alias("shard"))
        )


def compute_shard_loads(df: DataFrame, n_shards: int) -> list[int]:
    """Return the total ``bytes`` in each ``shard``."""
    loads = dict(df.groupBy("shard").agg(F.sum("bytes")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def admit_move_batches(
    batches: Sequence[MoveBatch], loads: Sequence[int], capacity: int
) -> tuple[list[list[MoveBatch]], list[int]]:
    """Return the batches admitted to each shard, highest rank first, and the resulting loads.

    All moves are applied first, then over-capacity shards roll back their lowest-ranked batches.
    This lets full shards still swap equal amounts of data.
    """
    new_loads = list(loads)
    admitted = [[] for _ in loads]
    for batch in sorted(batches, reverse=True):
        admitted[batch.target].append(batch)
        new_loads[batch.target] += batch.bytes
        new_loads[batch.shard] -= batch.bytes
    unchecked = set(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            batch = admitted[shard].pop()
            new_loads[shard] -= batch.bytes
            new_loads[batch.shard] += batch.bytes
            unchecked.add(batch.shard)
    return admitted, new_loads


def _remaining_capacity(loads: Sequence[int], capacity: int) -> Column:
    """Return the remaining capacity, in bytes, of each row's ``target`` shard."""
    return F.lit([capacity - load for load in loads])[F.col("target")]


def _collect_move_batches(moves: DataFrame) -> list[MoveBatch]:
    totals = moves.groupBy("rank", "shard", "target").agg(F.sum("bytes"))
    return [MoveBatch(*row) for row in totals.collect()]


def _limit_moves_to_capacity(moves: DataFrame, free_bytes: Column) -> DataFrame:
    """Drop oversized moves, then keep each target's best moves while their running total fits."""
    queued = apply_sliced_window(
        moves.filter(F.col("bytes") <= free_bytes).withColumn("queue", -F.col("rank")),
        ["target"],
        ["queue", "bytes", "node"],
        F.col("queue"),
        running_total={"through": F.col("bytes")},
    )
    return queued.filter(F.col("through") <= free_bytes).select(*moves.columns)


def _propose_moves(
    labels: DataFrame,
    edges: DataFrame,
    free_bytes: Column,
    congested_shards: Collection[int],
) -> DataFrame:
    """Return nodes that have more neighbours in another shard (``target``) than in their own.

    A shard with capacity for the node is preferred over a higher-gain shard without it. Moves into
    ``congested_shards``, which have just rejected a batch, get lower priority so that a neighbour
    can move out instead.
    """
    neighbour_labels = labels.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        lookup_join(edges, neighbour_labels, ["neighbour"])
        .groupBy("node", "target")
        .count()
    )
    fits = F.col("bytes") <= free_bytes
    candidate = F.struct("count", free_bytes.alias("room"), "target")
    internal_degree = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_feasible = F.max(F.when(fits, candidate))
    best = F.when(best_feasible["count"] > internal_degree, best_feasible).otherwise(
        F.max(candidate)
    )
    by_node = neighbour_counts.join(labels, "node").groupBy("node", "shard", "bytes")
    proposals = by_node.agg(
        best["target"].alias("target"),
        (best["count"] - internal_degree).alias("gain"),
        F.sum("count").alias("degree"),
    )
    is_congested = F.col("target").isin(*congested_shards).alias("is_crowded")
    priority_key = F.struct(
        (~fits).alias("does_not_fit"), is_congested, "degree", "node"
    )
    return proposals.filter(F.col("gain") > 0).withColumn("turn", priority_key)


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-priority move when a node would leave the shard its neighbour is moving to.

    The combined gain of the remaining moves is at least the sum of their individual gains.
    """
    move = F.struct("shard", "target", "turn")
    node_moves = proposals.select("node", move.alias("mine"))
    neighbour_moves = proposals.select(
        F.col("node").alias("neighbour"), move.alias("theirs")
    )
    move_pairs = lookup_join(
        lookup_join(edges, node_moves, ["node"]),
        neighbour_moves,
        ["neighbour"],
        skewed_like=edges,
    )
    is_conflict = (F.col("mine.target") == F.col("theirs.shard")) | (
        F.col("theirs.target") == F.col("mine.shard")
    )
    deferred = move_pairs.filter(
        is_conflict & (F.col("theirs.turn") < F.col("mine.turn"))
    )
    return proposals.join(deferred.select("node").distinct(), "node", "left_anti")


def _rank_moves(moves: DataFrame, n_shards: int, salt: int) -> DataFrame:
    """Rank moves by log2 gain bucket, then by a random batch id, then by source shard."""
    n_batches = max(1, _N_MOVE_BATCHES // n_shards**2)
    batch_id = F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(n_batches))
    rank = (F.floor(F.log2("gain")) * n_batches + batch_id) * n_shards + F.col("shard")
    return moves.select("node", "shard", "target", "bytes", rank.alias("rank"))
