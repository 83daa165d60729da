"""Exact document deduplication by comparing manifests of content-defined chunks.

Each chunk's bytes are shuffled once and compared with all other chunks that share its
fingerprint, which gives every distinct chunk a unique id. A document is then represented by its
manifest, the ordered list of its chunk ids, and equal manifests guarantee equal texts.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.blocks import map_text_batches, lower_ascii
from mobility_mart.llm.chunks import Chunker
from mobility_mart.llm.documents import semi_join_keys, row_key, anti_join_keys
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace, materialize


def build_chunk_manifests(
    docs: DataFrame, chunker: Chunker = Chunker(), fingerprint_bits: int = 64
) -> DataFrame:
    """Return ``key``, ``n_rows``, ``text_sha256`` and ``recipe`` for each distinct id and text.

    ``recipe`` holds the manifest. A chunk id consists of a ``fingerprint`` and a ``variant`` index
    that resolves hash collisions, so lowering ``fingerprint_bits`` produces more variants but
    never a false match.
    """
    chunks = _split_into_chunks(docs, chunker, fingerprint_bits)
    with ScratchWorkspace(docs.sparkSession, "chunks") as workspace:
        variants = F.array_sort(F.collect_set("chunk")).alias("variants")
        collisions = (
            chunks.groupBy("fingerprint").agg(variants).filter(F.size("variants") > 1)
        )
        # Collisions are rare enough to broadcast, so texts are re-chunked without another shuffle.
        with_variants = chunks.join(workspace.store(collisions), "fingerprint", "left")
        variant = F.coalesce(F.array_position("variants", F.col("chunk")), F.lit(1))
        chunk_id = F.struct("fingerprint", variant.alias("variant")).alias("identifier")
        entries = F.array_sort(F.collect_set(F.struct("position", chunk_id)))
        manifests = with_variants.groupBy("key", "text_sha256").agg(
            F.count_if(F.col("position") == 0).alias("n_rows"),
            entries["identifier"].alias("recipe"),
        )
        return materialize(manifests, "recipes")


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are duplicates if they are identical after ASCII lowercasing, and the digest
    is computed on the lowercased text. Null text is treated as empty. Exactly one row per group is
    kept, even among fully identical rows: one with the largest id, with null sorting lowest.
    Different texts with the same id are treated separately. Other columns are ignored, and empty
    input returns no rows.
    """
    rows = _flag_duplicates(docs, options).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return rows.select(
        F.col("key.doc_id"),
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("kept") & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    duplicates = _flag_duplicates(docs, options).filter(
        ~F.col("kept") | (F.col("n_rows") > 1)
    )
    duplicates = materialize(duplicates.select("key", "kept"), "copies")
    key, row = row_key(docs), F.struct("*")
    repeated = semi_join_keys(
        docs, key, duplicates.filter("kept").select("key")
    ).select(key, row.alias("row"))
    deduplicated = repeated.groupBy("key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return anti_join_keys(docs, key, duplicates.select("key")).union(
        deduplicated.select("row.*")
    )


def _split_into_chunks(
    docs: DataFrame, chunker: Chunker, fingerprint_bits: int
) -> DataFrame:
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("A fingerprint has 1 to 64 bits")

    def chunk_batch(texts: pa.Array) -> dict:
        lowered = lower_ascii(texts).cast(pa.binary())
        digests = [hashlib.sha256(text).hexdigest() for text in lowered.to_pylist()]
        return {"text_sha256": digests, "chunks": chunker.split(lowered)}

    rows = map_text_batches(
        docs, [row_key(docs)], chunk_batch, "text_sha256 string, chunks array<binary>"
    )
    chunks = rows.select(
        "key", "text_sha256", F.posexplode("chunks").alias("position", "chunk")
    )
    fingerprint = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits)
    return chunks.withColumn("fingerprint", fingerprint)


def _flag_duplicates(docs: DataFrame, options: dict) -> DataFrame:
    manifests = build_chunk_manifests(docs, **options)
    groups = manifests.groupBy("recipe").agg(
        F.max("key").alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    joined = lookup_join(
        manifests, groups.filter(F.col("group_size") > 1), ["recipe"], "left"
    )
    canonical_key = F.coalesce("keeper", "key")
    return joined.withColumns(
        {
            "keeper": canonical_key,
            "group_size": F.coalesce("group_size", "n_rows"),
            "kept": canonical_key == F.col("key"),
        }
    )
