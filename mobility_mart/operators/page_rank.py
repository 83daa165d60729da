"""Weighted PageRank by power iteration, accelerated with reduced rank extrapolation.

Ranks are proportional to the solution of ``visits = 1 + damping * inflow(visits)``. Dangling nodes
need no special handling: normalizing the solution to sum to 1 redistributes their mass uniformly.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.functions.numbers import total
from mobility_mart.operators.graph import symmetrize_edges
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace, materialize

# Iterations per cycle. A cycle runs as one Spark plan and keeps each node's value after every step.
_STEPS_PER_CYCLE = 6
_VISIT_COLUMNS = [f"visits_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
_MIN_TOLERANCE = 1e-12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a positive ``weight``.

    The total (L1) error of the scores is approximately bounded by ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"Damping must lie between 0 and 1, not at {damping}")
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"Doubles cannot reach a tolerance of {tolerance}")
    deltas = [
        F.col(next_col) - F.col(prev_col)
        for prev_col, next_col in pairwise(_VISIT_COLUMNS)
    ]
    metric_exprs = {
        "total": F.sum(_VISIT_COLUMNS[-1]),
        "last_change": F.sum(F.abs(deltas[-1])),
        "products": F.array([F.sum(a * b) for a in deltas for b in deltas]),
    }
    with ScratchWorkspace(edges.sparkSession, "page-rank") as workspace:
        edges = workspace.store(edges)
        nodes = workspace.store(symmetrize_edges(edges).select("src").distinct())
        transitions = workspace.store(_build_transitions(edges, nodes, damping))
        estimate, error, extrapolate = F.lit(1.0), math.inf, True
        while True:
            nodes, metrics = workspace.measure(
                _run_iteration_cycle(transitions, nodes, estimate), **metric_exprs
            )
            prev_error = error
            error = (
                metrics.last_change / metrics.total * damping / (1 - damping)
                if metrics.total
                else 0
            )
            if abs(error) <= tolerance:
                score = F.col(_VISIT_COLUMNS[-1]) / metrics.total
                ranks = nodes.select(F.col("src").alias("node"), score.alias("score"))
                return materialize(ranks, "ranks")
            # Plain power iteration always converges, so fall back to it if extrapolation is slower.
            extrapolate = (
                extrapolate
                and abs(error) <= abs(prev_error) * damping**_STEPS_PER_CYCLE
            )
            estimate = (
                _extrapolate_visits(metrics.products)
                if extrapolate
                else F.col(_VISIT_COLUMNS[-1])
            )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities as ``share``, plus a null-share self-loop per node."""
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    share = damping * F.col("weight") / F.col("outflow")
    transitions = lookup_join(edges, outflow, ["src"]).select(
        "src", "dst", share.alias("share")
    )
    return union_by_name([transitions, nodes.withColumn("dst", F.col("src"))])


def _run_iteration_cycle(
    transitions: DataFrame, nodes: DataFrame, estimate: Column
) -> DataFrame:
    state = nodes.select("src", estimate.alias(_VISIT_COLUMNS[0]))
    history_exprs = []
    for prev_col, next_col in pairwise(_VISIT_COLUMNS):
        # Self-loops propagate each node's earlier values, which avoids joining them back in.
        history_exprs.append(
            F.max(F.when(F.isnull("share"), F.col(prev_col))).alias(prev_col)
        )
        inflow = total(F.col("share") * F.col(prev_col))
        state = (
            lookup_join(transitions, state, ["src"], sized_like=nodes)
            .groupBy(F.col("dst").alias("src"))
            .agg(*history_exprs, (1 + inflow).alias(next_col))
        )
    return state


def _extrapolate_visits(inner_products: list[float]) -> Column:
    """Combine a cycle's iterates using weights that sum to 1 and minimize the residual."""
    gram = np.reshape(inner_products, (_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    norms = np.sqrt(np.diag(gram))
    conditioned = gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_CYCLE)
    weights = np.linalg.solve(conditioned, 1 / norms) / norms
    coeffs = (weights / weights.sum()).tolist()
    last = F.col(_VISIT_COLUMNS[-1])
    return last + sum(
        coeff * (F.col(name) - last)
        for coeff, name in zip(coeffs, _VISIT_COLUMNS[1:-1])
    )
