"""Tests for graph algorithms and station network jobs, compared with NumPy and plain Python."""

import itertools
import random

import numpy as np
import pytest

from mobility_mart.network import jobs
from mobility_mart.operators.communities import communities
from mobility_mart.operators.components import connected_components
from mobility_mart.operators.graph import label_groups_by_min_node
from mobility_mart.operators.page_rank import page_rank
from mobility_mart.operators.shortest_paths import shortest_paths
from mobility_mart.sources.scratch import materialize
from tests.compare import assert_same_rows, connect_duckdb, collect_rows


def edge_table(spark, edges):
    return materialize(
        spark.createDataFrame(edges, "src long, dst long, weight long"), "edges"
    )


def count_trips_by_route(folder):
    with connect_duckdb(folder) as conn:
        return conn.sql(
            "SELECT start_station_id AS a, end_station_id AS b, count(*) FROM trips"
            " WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL"
        ).fetchall()


def weight_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    return nodes, weights


def stationary_distribution(edges):
    nodes, weights = weight_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition.T, teleport))
    )


def modularity_matrix(edges):
    """Return the nodes and each pair's contribution to modularity when in the same community."""
    nodes, weights = weight_matrix(edges)
    normalized = (weights + weights.T) / (2 * weights.sum())
    return nodes, normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def modularity(edges, community_by_node):
    nodes, contributions = modularity_matrix(edges)
    labels = np.array([community_by_node[node] for node in nodes])
    return contributions[labels[:, None] == labels].sum()


def greedy_modularity(edges):
    """Return the modularity after repeatedly merging the two communities with the largest gain."""
    _, gains = modularity_matrix(edges)
    score = np.trace(gains)
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        score += 2 * gains[target, source]
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
    return score


SMALL_GRAPHS = {
    "one loop": [(1, 1, 5)],
    "one edge": [(1, 2, 1)],
    "traps and dead ends": [
        (1, 2, 3),
        (2, 1, 1),
        (3, 1, 1),
        (3, 4, 9),
        (5, 5, 1),
        (6, 5, 2),
    ],
    "ring with a tail": [(n, (n + 1) % 15, 1) for n in range(15)] + [(20, 0, 1)],
}


@pytest.mark.parametrize("shape", SMALL_GRAPHS)
def test_page_rank_converges_to_stationary_distribution(spark, shape):
    edges = SMALL_GRAPHS[shape]
    scores = dict(collect_rows(page_rank(edge_table(spark, edges))))
    assert scores == pytest.approx(stationary_distribution(edges), abs=1e-9, rel=0)


def test_page_rank_handles_hub_node_without_broadcast(spark, no_broadcast):
    edges = [(0, n, n) for n in range(1, 40)] + [(n, 0, 1) for n in range(1, 20)]
    scores = dict(collect_rows(page_rank(edge_table(spark, edges))))
    assert scores == pytest.approx(stationary_distribution(edges), abs=1e-9, rel=0)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_station_rank_matches_stationary_distribution(spark, folders, tables):
    scores = dict(collect_rows(jobs.station_rank(spark, folders[tables])))
    assert scores == pytest.approx(
        stationary_distribution(count_trips_by_route(folders[tables])), rel=1e-7
    )


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "awkward"])
def test_station_community_modularity_is_comparable_to_greedy_baseline(
    spark, folders, tables
):
    edges = [
        edge for edge in count_trips_by_route(folders[tables]) if edge[0] != edge[1]
    ]
    result = collect_rows(jobs.station_communities(spark, folders[tables]))
    community_by_node = {station: community for station, community, _, _ in result}
    assert modularity(edges, community_by_node) >= greedy_modularity(edges) - 0.02

    nodes, weights = weight_matrix(edges)
    expected = []
    for node, degree in zip(nodes, (weights + weights.T).sum(axis=0)):
        members = [
            other
            for other in nodes
            if community_by_node[other] == community_by_node[node]
        ]
        expected.append((node, min(members), len(members), int(degree)))
    assert_same_rows(result, expected)


def random_graph(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    nodes = range(rng.randint(6, 30))
    return [(*rng.sample(nodes, 2), rng.randint(1, 3)) for _ in range(2 * len(nodes))]


# On this graph, synchronous updates reach a local optimum that no single-node move can improve.
TRAP = [(0, 2, 2), (0, 6, 3), (0, 7, 2), (1, 2, 1), (2, 7, 3), (3, 5, 2)]
TRAP += [(3, 6, 3), (4, 6, 1), (4, 8, 2), (5, 6, 1), (6, 8, 3), (7, 8, 3)]


@pytest.mark.parametrize("edges", [TRAP, *map(random_graph, range(4))])
def test_communities_are_locally_optimal_and_comparable_to_greedy_baseline(
    spark, edges
):
    community_by_node = dict(
        collect_rows(communities(edge_table(spark, edges)), "node", "group")
    )
    score = modularity(edges, community_by_node)
    assert score >= greedy_modularity(edges) - 0.03
    for src, dst, _ in edges:
        for node, neighbour in ((src, dst), (dst, src)):
            assert (
                modularity(
                    edges, community_by_node | {node: community_by_node[neighbour]}
                )
                <= score + 1e-9
            )


def test_communities_detect_loosely_connected_cliques(spark, no_broadcast):
    cliques = [range(start, start + 5) for start in (0, 5, 10, 15)]
    edges = [
        (*pair, 3) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    result = label_groups_by_min_node(
        communities(edge_table(spark, [*edges, (4, 5, 1), (9, 10, 1)]))
    )
    assert dict(collect_rows(result, "node", "group_id")) == {
        n: n - n % 5 for n in range(20)
    }


def test_connected_components_of_long_chains_and_star(spark):
    nodes = random.Random(0).sample(range(900), 900)
    chain_a = nodes[:400]
    chain_b = nodes[400:600]
    star = nodes[600:]
    edges = [
        (*pair, 1) for chain in (chain_a, chain_b) for pair in itertools.pairwise(chain)
    ]
    edges += [(star[0], node, 1) for node in star]
    result = label_groups_by_min_node(
        connected_components(edge_table(spark, edges).drop("weight"))
    )
    expected = [
        (node, min(members), len(members))
        for members in (chain_a, chain_b, star)
        for node in members
    ]
    assert_same_rows(collect_rows(result), expected)


def test_shortest_paths_minimize_cost_then_hops(spark):
    chain = [(n, n + 1, 1) for n in range(25)]
    edges = edge_table(spark, [*chain, (0, 2, 2), (0, 25, 26), (25, 0, 1), (99, 0, 1)])
    paths = shortest_paths(edges, spark.range(1).toDF("node"))
    assert_same_rows(
        collect_rows(paths), [(n, n, n if n < 2 else n - 1) for n in range(26)]
    )
