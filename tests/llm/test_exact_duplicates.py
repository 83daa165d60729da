"""Test exact deduplication against a reference that groups by the full text."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest

from mobility_mart.llm import crosscheck, jobs
from mobility_mart.llm.chunks import Chunker
from mobility_mart.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    lower_ascii,
    edge_case_rows,
    generate_prose,
)

SMALL_CHUNKS = Chunker(least=32, usual=64, most=256)


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        ]
    return expected


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long_text = generate_prose(1, 220_000)
    text_a = generate_prose(2, 900)
    text_b = generate_prose(3, 900)
    texts = [
        long_text.upper(),
        long_text + ".",
        text_a + text_b,
        text_b + text_a,
        text_a * 2,
        text_a,
    ]
    texts += [text_a.title(), "É", "é", "two words", "two  words"]
    return [*edge_case_rows(), *enumerate(texts, 100)]


@pytest.mark.parametrize("fingerprint_bits", [64, 4])
def test_groups_are_exact_despite_fingerprint_collisions(spark, rows, fingerprint_bits):
    groups_df = find_exact_duplicates(
        documents(spark, rows), fingerprint_bits=fingerprint_bits
    )
    assert_same_rows(collect_rows(groups_df), brute_force(rows))


def test_keeps_one_row_per_duplicate_group(spark, rows, no_broadcast):
    rows = [*rows, *[(doc_id, "a hot text") for doc_id in range(1000, 1200)]]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduped_df, "doc_id"),
        [row[:1] for row in brute_force(rows) if row[3]],
    )


def test_sample_documents_match_sql(spark, folders):
    groups_df = jobs.exact_duplicate_groups(spark, folders["sf0.01"])
    assert_matches_sql(groups_df, crosscheck.EXACT_DUPLICATE_GROUPS, folders["sf0.01"])


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_chunking_is_lossless_and_independent_of_adjacent_rows():
    texts = [
        generate_prose(1, 500).encode(),
        b"",
        b"a" * 1000,
        b"short",
        generate_prose(1, 500).encode(),
    ]
    chunks = SMALL_CHUNKS.split(pa.array(texts)).to_pylist()
    assert [b"".join(doc_chunks) for doc_chunks in chunks] == texts
    assert chunks[0] == chunks[-1] and chunks[1] == [b""]
    assert all(
        32 <= len(chunk) <= 256 for doc_chunks in chunks for chunk in doc_chunks[:-1]
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(1, 5000).encode()
    before, after = SMALL_CHUNKS.split(pa.array([text, b"new " + text])).to_pylist()
    assert len(before) > 300 and len(set(after) - set(before)) <= 3
