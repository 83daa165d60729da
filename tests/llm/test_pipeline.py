"""Test the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from mobility_mart.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpus import documents, edge_case_rows, generate_prose


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(i, int(i < 400)) for i in range(100, 450)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    clean = {i: generate_prose(i, 200) for i in range(100, 400)}
    # Synthetic text, deliberately corrupted.
    corrupted = {
        i: generate_prose(i, 200).replace(" ", "### ") for i in range(400, 460)
    }
    duplicates = {500: clean[100].capitalize(), 501: clean[101] + " and a postscript"}
    rows = [
        *(clean | corrupted | duplicates).items(),
        (102, clean[102]),
        (None, generate_prose(0, 50)),
        *edge_case_rows(),
    ]
    docs_df = documents(
        spark, [(i, text, "en", f"source {len(text or '') % 2}") for i, text in rows]
    )

    columns, ids = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder), "test")
        ids[name] = Counter(doc_id for (doc_id,) in collect_rows(docs_df, "doc_id"))

    long_doc_id = 9
    assert ids["quality_rules"] == Counter(
        [*clean, *duplicates, 102, None, long_doc_id]
    )
    assert ids["quality_rules"] - ids["exact_dedup"] == Counter([100, 102])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([501])
    assert ids["source_mixing"].keys() <= ids["near_dedup"].keys()
    assert ids["source_mixing"] != ids["near_dedup"]
    assert ids["bpe_encoding"] == ids["source_mixing"]


def test_empty_corpus_returns_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert tokens_df.isEmpty()
