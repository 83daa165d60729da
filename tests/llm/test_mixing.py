"""Test source mixing targets against iterative redistribution, and check the sampling design."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mobility_mart.llm import jobs
from mobility_mart.llm.mixing import MixtureConfig, allocate_copies, mix_sources
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import documents, edge_case_rows, generate_prose, split_words


def redistributed_targets(sizes: dict, max_copies: int = 3) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: remaining * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in targets
            if targets[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(allocation: list) -> None:
    rows_by_source = defaultdict(list)
    for row in allocation:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        base_copies = target // max(sizes[source], 1)
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and row.copies <= 3
            assert row.copies - base_copies in (0, 1) if row.size else row.copies == 0
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_sample_sources_meet_targets_within_tolerance(spark, folders):
    allocation_df = jobs.source_mix(spark, folders["sf0.01"])
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(allocation_df))
    assert_meets_targets(allocation_df.collect())
    errors_df = allocation_df.groupBy("source").agg(
        F.abs(F.sum("taken") / F.max("target") - 1)
    )
    assert max(relative_error for _, relative_error in collect_rows(errors_df)) < 0.02


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark, no_broadcast):
    rows = [(*row, None, "odd") for row in edge_case_rows()] + [
        (70, None, None, "no words")
    ]
    sources = [None, "Z", "a", "hot", "hot", "hot", "é", "\U0001f642", "￿"]
    rows += [
        (i, generate_prose(i, 5 + i * 37 % 1500), None, sources[i % 9])
        for i in range(100, 700)
    ]
    rows += [(71, "tiny source", None, "b")]
    docs_df = documents(spark, rows)
    allocation = allocate_copies(docs_df, jobs.TRAINING_MIXTURE).collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in allocation], sizes)
    assert_meets_targets(allocation)

    mixed_df = mix_sources(docs_df.repartition(3), jobs.TRAINING_MIXTURE)
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id,) for row in allocation for _ in range(row.copies)]
    assert_same_rows(collect_rows(mixed_df, "doc_id"), expected)


def test_sampling_has_fixed_size_and_weighted_probabilities(spark):
    rows = [(i, "four words of text", None, "web") for i in range(8000)] + [
        (-1, "x", None, "junk")
    ]
    docs_df = documents(spark, rows).withColumn("merit", F.col("doc_id") % 2 * 2 + 1)
    mixture = MixtureConfig(
        {"web": 1}, volume=1.25 * 32_000 / 32_001, preference="merit"
    )
    copies = dict(collect_rows(allocate_copies(docs_df, mixture), "doc_id", "copies"))
    assert copies.pop(-1) == 0 and Counter(copies.values()) == {1: 6000, 2: 2000}
    n_preferred = sum(n == 2 for doc_id, n in copies.items() if doc_id % 2)
    assert n_preferred == pytest.approx(1500, abs=60)


def test_empty_input_returns_empty_allocation(spark):
    assert allocate_copies(documents(spark, []), jobs.TRAINING_MIXTURE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})
