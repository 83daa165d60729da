"""Test token encoding and counting against the tiktoken and tokenizers reference libraries."""

import base64
import hashlib
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mobility_mart.llm import bpe, jobs
from mobility_mart.llm.token_counts import TokenCounter, count_tokens
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import documents, edge_case_rows

FRAGMENTS = [
    "'",
    "r",
    "e",
    "'ll",
    " ",
    "  ",
    "\n",
    "\xa0",
    "7",
    "é",
    "漢",
    "🙂",
    "<|",
    "|>",
    "the",
]
FRAGMENTS += [".", ",", "à", "í", "×", "Ж", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(jobs.tokenizer_file(jobs.TRAINING_VOCABULARY)).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(ranks) -> bpe.ByteBpe:
    return bpe.ByteBpe(ranks)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return jobs.tokenizer_file(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def expected_count(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_path) -> TokenCounter:
    return TokenCounter(tokenizer_path)


@pytest.fixture(scope="module")
def tiny_chunks(tokenizer_path) -> list[TokenCounter]:
    return [
        TokenCounter(tokenizer_path, *sizes) for sizes in [(2, 1), (23, 5), (40, 30)]
    ]


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, expected_ids):
    rows = [*edge_case_rows(), (60, "a" * 20_000), (61, " " * 5_000)]
    encoded = bpe.encode(documents(spark, rows), vocabulary)
    assert "Exchange" not in get_physical_plan(encoded)
    expected = [(doc_id, expected_ids(text)) for doc_id, text in rows]
    assert collect_rows(encoded) == [
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    ]
    decoded = collect_rows(bpe.decode(encoded, vocabulary))
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]


@settings(deadline=None, max_examples=300)
@given(
    text=st.one_of(
        TRICKY_TEXTS, st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    )
)
def test_round_trip_preserves_arbitrary_text(vocabulary, expected_ids, text):
    result = vocabulary.round_trip(pa.array([text.encode()]))
    assert result["token_ids"].to_pylist() == [pack_token_ids(expected_ids(text))]
    assert result["decoded"] == [text.encode()]


def test_sample_corpus_digests_match_reference(spark, folders, expected_ids):
    docs = pq.read_table(f"{folders['sf0.001']}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            len(ids := expected_ids(doc["text"])),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )
        for doc in docs
    ]
    assert_same_rows(
        collect_rows(jobs.token_digests(spark, folders["sf0.001"])), expected
    )


def test_bpe_prefers_whole_token_then_lowest_rank_then_leftmost_merge():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    vocabulary = bpe.ByteBpe(
        {**byte_ranks, b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    encoded = vocabulary.encode(pa.array([b"abc", b"aaa", b"xyz"]))[
        "token_ids"
    ].to_pylist()
    assert encoded == [
        pack_token_ids([97, 256]),
        pack_token_ids([258, 97]),
        pack_token_ids([259]),
    ]
    with pytest.raises(ValueError, match="single byte"):
        bpe.ByteBpe({b"a": 0})


def test_token_counts_match_reference(spark, tokenizer_path, expected_count):
    rows = [
        *edge_case_rows(),
        (60, " a" * 1024),
        (61, " a" * 1025),
        (62, "ab" * 30_000 + " and on"),
    ]
    counts = count_tokens(documents(spark, rows), tokenizer_path).collect()
    expected = [
        (i, len((text or "").encode()), expected_count(text)) for i, text in rows
    ]
    assert [row[:4] for row in counts] == [(*row, row[2] > 1024) for row in expected]
    assert max(row.n_splices for row in counts) > 50 and counts[-1].n_widenings > 0


@settings(deadline=None, max_examples=400)
@given(text=TRICKY_TEXTS)
def test_chunking_preserves_token_count(tiny_chunks, expected_count, text):
    for counter in tiny_chunks:
        assert counter.count(text).n_tokens == expected_count(text)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(TRICKY_TEXTS.map(str.encode) | st.binary(max_size=20), min_size=1)
)
def test_batched_short_texts_match_individual_counts(counter, expected_count, texts):
    counts = counter.describe(pa.array([b"sliced off ", *texts])[1:])["n_tokens"]
    assert list(counts) == [
        expected_count(text.decode(errors="replace")) for text in texts
    ]


def test_no_word_boundary_inside_whitespace_run(counter, expected_count):
    spaces = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()]
    texts = [
        f"a{space * n}{sep}{space} b"
        for space in spaces
        for n in (1, 2)
        for sep in " \n"
    ]
    counts = counter.describe(pa.array(texts, pa.binary()))["n_tokens"]
    assert list(counts) == [expected_count(text) for text in texts]


def test_counts_match_reference_for_low_code_points_inside_words(
    counter, expected_count
):
    texts = [f"{char}the a{char}{char}b." for char in map(chr, range(0x500))]
    counts = counter.describe(pa.array(texts, pa.binary()))["n_tokens"]
    assert list(counts) == [expected_count(text) for text in texts]


def test_alphabetic_special_token_counts_as_one_token(tokenizer_path, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_special_tokens(["qzxqzx"])
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    counts = TokenCounter(f"{tmp_path}/tokenizer.json").describe(
        pa.array([b"aqzxqzxb"])
    )
    assert list(counts["n_tokens"]) == [3]


def test_rejects_tokenizer_without_known_safe_split_points():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(jobs.tokenizer_file("word_bpe_49k.json"))


def test_tokenization_handles_empty_input(spark, vocabulary, tokenizer_path):
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()
    assert count_tokens(documents(spark, []), tokenizer_path).isEmpty()
