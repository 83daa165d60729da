"""Test that shards are balanced, have contiguous slots and keep the edge cut small."""

import random
import zlib
from collections import Counter, defaultdict

from mobility_mart.llm import jobs
from mobility_mart.llm.propagation import (
    MoveBatch,
    admit_move_batches,
    propagate_labels,
)
from mobility_mart.llm.sharding import assign_shards, write_shards
from mobility_mart.sources.scratch import ScratchWorkspace
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, generate_prose


def validate_slots_and_get_loads(assignment: list) -> Counter:
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in assignment:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


def assert_even(assignment: list, n_shards: int, tolerance: float) -> None:
    loads = validate_slots_and_get_loads(assignment)
    assert sorted(loads) == list(range(n_shards))
    assert all(
        abs(load * n_shards / loads.total() - 1) <= tolerance for load in loads.values()
    )


def run_and_check_propagation(
    spark, nodes: list, edges: list, n_shards: int, capacity: int
) -> dict[int, int]:
    """Return each node's final shard, asserting capacity holds and no feasible improving move remains."""
    directed_edges = [*edges, *[edge[::-1] for edge in edges]]
    labels = spark.createDataFrame(nodes, "node long, bytes long, shard int")
    with ScratchWorkspace(spark, "test") as workspace:
        edges_df = workspace.store(
            spark.createDataFrame(directed_edges, "node long, neighbour long")
        )
        labels = propagate_labels(
            workspace.store(labels), edges_df, n_shards, capacity, workspace
        )
        shards = dict(collect_rows(labels, "node", "shard"))
    loads = Counter()
    votes = Counter((node, shards[neighbour]) for node, neighbour in directed_edges)
    for node, size, _ in nodes:
        loads[shards[node]] += size
    assert max(loads.values()) <= capacity
    n_improving_moves = sum(
        votes[node, target] > votes[node, shards[node]]
        and loads[target] + size <= capacity
        for node, size, _ in nodes
        for target in range(n_shards)
    )
    assert n_improving_moves == 0
    return shards


def test_colocates_duplicates_in_sample_corpus(spark, folders):
    texts = dict(
        collect_rows(jobs.read_corpus_table(spark, folders["sf0.01"]), "doc_id", "text")
    )
    manifest = jobs.shard_manifest(spark, folders["sf0.01"]).collect()
    assert sorted(row.doc_id for row in manifest) == sorted(texts)
    assert_even(manifest, 8, tolerance=0.01)
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )


def test_splits_group_exceeding_shard_capacity(spark, no_broadcast):
    rows = [(i, generate_prose(0 if i < 200 else i // 2, 20)) for i in range(600)]
    assignment = assign_shards(documents(spark, rows), 6, slack=0.05).collect()
    loads = validate_slots_and_get_loads(assignment)
    assert max(loads.values()) <= 1.05 * loads.total() / 6 + 1
    assert (
        max(Counter(row.shard for row in assignment if row.doc_id < 200).values()) > 45
    )


def test_colocates_pairs_despite_skew_and_large_move_batches(spark):
    text_expr = "if(id < 30000, 'A common text.', concat('Pair ', id div 2)) AS text"
    assignment = assign_shards(
        spark.range(90_000).selectExpr("id AS doc_id", text_expr), 8
    ).collect()
    loads = validate_slots_and_get_loads(assignment)
    assert max(loads.values()) <= 1.01 * loads.total() / 8 + 1
    shards = {row.doc_id: row.shard for row in assignment}
    n_split_pairs = sum(
        shards[doc_id] != shards[doc_id + 1] for doc_id in range(30_000, 90_000, 2)
    )
    assert n_split_pairs == 0


def test_partially_admits_move_batch_exceeding_free_capacity(spark):
    nodes = [(node, 10, node % 2) for node in range(20_001)]
    shards = run_and_check_propagation(
        spark, nodes, [(0, node) for node in range(1, 20_001)], 64, 100_045
    )
    assert Counter(shards.values()) == {0: 10_004, 1: 9_997}


def test_falls_back_to_next_best_shard_when_best_is_full(spark):
    nodes = [(0, 10, 0), (1, 90, 0), (2, 50, 1), (3, 50, 1), (4, 60, 2)]
    assert (
        run_and_check_propagation(
            spark, nodes, [(0, 2), (0, 3), (2, 3), (0, 4)], 3, capacity=100
        )[0]
        == 2
    )


def test_cuts_far_fewer_edges_than_random_assignment(spark):
    rng = random.Random(0)
    edges = [(i, i // 6 * 6 + rng.randrange(6)) for i in range(120) for _ in range(4)]
    edges_df = spark.createDataFrame([*edges, (1, None), (2, 999)], "a long, b long")
    docs = documents(spark, [(i, generate_prose(i, 20)) for i in range(300)])
    assignment = assign_shards(docs, 4, edges_df).collect()
    assert_even(assignment, 4, tolerance=0.03)
    shards = {row.doc_id: row.shard for row in assignment}
    assert sum(shards[src] != shards[dst] for src, dst in edges) < 0.2 * len(edges)


def test_assigns_and_writes_edge_case_rows_regardless_of_partitioning(spark, tmp_path):
    rows = edge_case_rows()
    docs = documents(spark, rows)
    assignment = assign_shards(docs, 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(collect_rows(assignment, "doc_id", "size", "text_crc32"), expected)
    validate_slots_and_get_loads(assignment.collect())
    assert_same_rows(
        collect_rows(assign_shards(docs.repartition(5), 3)), collect_rows(assignment)
    )

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_rows(written, "doc_id", "text"), rows)
    columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        collect_rows(written, *columns), collect_rows(assignment, *columns)
    )


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()


def test_full_shards_swap_batches_without_exceeding_capacity():
    batches = [MoveBatch(3, 0, 1, 10), MoveBatch(2, 0, 1, 5), MoveBatch(1, 1, 0, 10)]
    assert admit_move_batches(batches, [100, 100], 100) == (
        [[batches[2]], [batches[0]]],
        [100, 100],
    )
    assert admit_move_batches(batches, [100, 100], 105)[1] == [95, 105]
    assert admit_move_batches(batches[:2], [100, 100], 105) == ([[], []], [100, 100])
