"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input schema. For null and duplicate handling, see the operator that
each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_mart.llm import bpe
from mobility_mart.llm.exact_duplicates import drop_exact_duplicates
from mobility_mart.llm.jobs import (
    TRAINING_MIXTURE,
    TRAINING_VOCABULARY,
    read_corpus_table,
    tokenizer_file,
)
from mobility_mart.llm.mixing import mix_sources
from mobility_mart.llm.near_duplicates import drop_near_duplicates
from mobility_mart.llm.quality import drop_low_quality
from mobility_mart.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts, using thresholds calibrated on ``labels``."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each group's smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, TRAINING_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``token_ids``, with a SHA-256 digest of the decoded text."""
    encoded = bpe.round_trip(
        docs, bpe.ByteBpe.from_file(tokenizer_file(TRAINING_VOCABULARY))
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
