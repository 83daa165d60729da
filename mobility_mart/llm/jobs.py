"""Corpus jobs over a folder of Parquet tables: documents, labels, pages and messages."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.llm import bpe
from mobility_mart.llm.boilerplate import drop_boilerplate
from mobility_mart.llm.conversations import build_conversations
from mobility_mart.llm.exact_duplicates import find_exact_duplicates
from mobility_mart.llm.html_text import extract_visible_text
from mobility_mart.llm.language import fit_language_model, identify_languages
from mobility_mart.llm.mixing import MixtureConfig, allocate_copies
from mobility_mart.llm.near_duplicates import find_near_duplicates
from mobility_mart.llm.quality import assess_quality
from mobility_mart.llm.sharding import assign_shards
from mobility_mart.llm.token_counts import count_tokens

TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_MIXTURE = MixtureConfig(weights=(1, 2, 3), volume=1.0, most_copies=3)
N_SHARDS = 8


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, folder), shingle_words=3, threshold=0.85
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's token ids and decoded text, for auditing a tokenized dataset."""
    vocabulary = bpe.ByteBpe.from_file(
        tokenizer_file(TRAINING_VOCABULARY, tokenizer_dir)
    )
    return bpe.round_trip(read_corpus_table(spark, folder), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag low-quality documents using per-language thresholds validated against the labels."""
    labels = read_corpus_table(spark, folder, "labels")
    return assess_quality(read_corpus_table(spark, folder), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "risk_bound",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_corpus_table(spark, folder)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    return allocate_copies(read_corpus_table(spark, folder), TRAINING_MIXTURE)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 1,024-token context window."""
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, folder), tokenizer_path, limit=1024)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicate documents and flag the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, folder))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, colocating identical texts.

    Assignments are not derived from the id, so ``grown_shard`` (the assignment after adding one
    shard) is always null.
    """
    return assign_shards(read_corpus_table(spark, folder), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's visible text and drop the lines repeated across its site."""
    pages = read_corpus_table(spark, folder, "pages")
    return drop_boilerplate(
        pages.select("page_id", "url", extract_visible_text("html").alias("text"))
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct conversations from the quoted text in the ``messages`` table."""
    return build_conversations(read_corpus_table(spark, folder, "messages"))


def _is_holdout() -> Column:
    """Return true for 20% of ids, chosen by hash, and for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


JOBS = (
    quality_verdicts,
    document_languages,
    exact_duplicate_groups,
    near_duplicate_groups,
    pages_without_boilerplate,
    chat_transcripts,
    source_mix,
    token_counts,
    token_digests,
    shard_manifest,
)
