"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mobility_mart.llm import crosscheck, jobs, minhash
from mobility_mart.llm.minhash import MinHash, least_differences
from mobility_mart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from mobility_mart.llm.stars import star_components
from mobility_mart.sources.scratch import ScratchWorkspace
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    lower_ascii,
    edge_case_rows,
    generate_prose,
    split_words,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def is_linked(left: set, right: set, threshold: float) -> bool:
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def min_node_by_component(edges) -> dict[int, int]:
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows: list[tuple], shingle_size: int, threshold: float) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    sets_with_ids = [entry for entry in shingle_sets if entry[0] is not None]
    roots = min_node_by_component(
        (i, j)
        for (i, a), (j, b) in combinations(sets_with_ids, 2)
        if is_linked(a, b, threshold)
    )
    return [
        (i, len(shingle_set), roots.get(i, i), roots.get(i, i) == i)
        for i, shingle_set in shingle_sets
    ]


def generate_near_duplicates(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate texts by editing a few words of earlier ones, so many pairs are borderline."""
    rng = random.Random(seed)
    variants = [split_words(generate_prose(seed, n_words))]
    while len(variants) < n_texts:
        words = list(rng.choice(variants))
        for index in rng.sample(range(n_words), rng.randint(0, 4)):
            words[index] = f"edit{rng.randrange(10**6)}"
        variants.append(words)
    return [" ".join(words) for words in variants]


def shuffled_near_duplicate_rows() -> list[tuple]:
    texts = [
        *generate_near_duplicates(1, 150, 100),
        *generate_near_duplicates(2, 12, 110),
        *generate_near_duplicates(3, 3, 90),
    ]
    texts += [
        generate_prose(seed, 40) + " " + generate_prose(0, 60) for seed in range(10, 40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


def test_matches_brute_force_with_sliced_buckets_and_edge_cases(spark, no_broadcast):
    long_text = generate_prose(1, 220_000)
    rows = [
        *edge_case_rows(),
        *shuffled_near_duplicate_rows(),
        (60, long_text + " more"),
        (61, "two\twords"),
    ]
    rows += [(None, "x"), (62, "SAME ID"), (63, "")]
    groups_df = find_near_duplicates(documents(spark, rows), 3, 0.85, slice_size=4)
    assert_same_rows(collect_rows(groups_df), brute_force(rows, 3, 0.85))


def test_reprocesses_buckets_with_false_positive_candidates(spark, monkeypatch):
    # All-zero bitmaps prune nothing, so many candidate pairs are false positives.
    monkeypatch.setattr(minhash, "_parity_bitmap", lambda _shingles: b"\0")
    rows = shuffled_near_duplicate_rows()
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (doc_id,) for doc_id, _, _, is_kept in brute_force(rows, 5, 0.8) if is_kept
    ]
    assert_same_rows(collect_rows(deduped_df, "doc_id"), expected)


def test_sample_documents_match_sql(spark, folders):
    groups_df = jobs.near_duplicate_groups(spark, folders["sf0.01"])
    assert_matches_sql(groups_df, crosscheck.NEAR_DUPLICATE_GROUPS, folders["sf0.01"])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_similarity_threshold_is_inclusive():
    def make_texts(*word_counts: int) -> pa.Array:
        return pa.array([" ".join(map(str, range(n))).encode() for n in word_counts])

    matches = MinHash(1, 0.85, 1e-6, 0).confirm(make_texts(17, 16), make_texts(20, 19))
    assert matches == [True, False]


@settings(deadline=None)
@given(
    st.lists(st.text("abAB \n", min_size=1).filter(str.strip), min_size=2, max_size=2)
)
def test_pair_verification_and_shingle_counts_are_exact(texts):
    hasher = MinHash(3, 0.5, 1e-3, 0)
    encoded = pa.array([text.encode() for text in texts])
    shingle_sets = [shingles(text, 3) for text in texts]
    assert hasher.locate(encoded)["n_shingles"] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert hasher.confirm(encoded[:1], encoded[1:]) == [is_linked(*shingle_sets, 0.5)]


@pytest.mark.parametrize("sizes", [(50, 60), (1000, 1100), (900, 9000)])
def test_bitmaps_of_any_width_give_lower_bound_on_set_difference(sizes):
    texts = pa.array([" ".join(map(str, range(n))).encode() for n in sizes])
    bitmaps = MinHash(1, 0.8, 1e-3, 0).sketch(texts)["bitmap"]
    assert 0 < least_differences(*bitmaps) <= sizes[1] - sizes[0]


def test_signatures_approximate_jaccard_similarity():
    texts = pa.array([" ".join(map(str, range(n, n + 900))).encode() for n in (0, 100)])
    sig_a, sig_b = MinHash(1, 0.6, 1e-9, 0).sketch(texts)["signature"]
    assert sum(a == b for a, b in zip(sig_a, sig_b)) / len(sig_a) == pytest.approx(
        0.8, abs=0.04
    )


def test_finds_connected_components_of_chains_hubs_and_cycles(spark):
    chain = random.Random(0).sample(range(100), 40)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(200, 300)]]
    edges += [(600, 601), (601, 602), (602, 600), (601, 600), (700, 700)]
    with ScratchWorkspace(spark, "test") as workspace:
        roots_df = star_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        expected = [
            pair for pair in min_node_by_component(edges).items() if pair[0] != pair[1]
        ]
        assert_same_rows(collect_rows(roots_df), expected)
