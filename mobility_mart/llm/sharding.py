"""Build balanced shards that co-locate linked documents, using only DataFrame functions.

Linked documents start in random shards and move toward their neighbours by balanced label
propagation. Unlinked documents do not affect the edge cut, so they are used to balance shard
sizes: long documents first, then short ones for a tighter fit.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.frames import union_by_name
from mobility_mart.llm.blocks import to_utf8_bytes
from mobility_mart.llm.propagation import propagate_labels, compute_shard_loads
from mobility_mart.operators.skew import lookup_join
from mobility_mart.operators.sliced_window import apply_sliced_window
from mobility_mart.session import shuffle_partitions
from mobility_mart.sources.scratch import ScratchWorkspace, materialize

# Quotas are computed per pair of shards, so this limit bounds the data collected in each pass.
MAX_SHARDS = 1024

_DOCUMENT_KEYS = ["doc_id", "digest"]


def assign_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, slack: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` for each row.

    Documents are linked if their texts are identical or their ids are paired in the two columns of
    ``links``. ``size`` is the text's UTF-8 byte length plus 1. Label propagation never fills a
    shard more than ``slack`` above the mean, so a group too large for one shard is split. A single
    text is never split, however long. The result is independent of row order and partitioning.

    Null text is treated as empty. Links to a null or unknown id are ignored. Rows with the same id
    and text get consecutive slots, and rows that share a linked id share a shard. Ties in neighbour
    count go to the less loaded shard. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    with ScratchWorkspace(docs.sparkSession, "sharding") as workspace:
        digest = F.unhex(F.sha2(to_utf8_bytes(), 256)).alias("digest")
        unique_docs = docs.groupBy("doc_id", digest, *_size_and_checksum_columns()).agg(
            F.count("*").alias("n_rows")
        )
        unique_docs, metrics = workspace.measure(
            unique_docs.withColumn("bytes", F.col("size") * F.col("n_rows")),
            bytes=F.coalesce(F.sum("bytes"), F.lit(0)),
            mean=F.avg("bytes"),
        )
        edges = workspace.store(_build_edges(unique_docs, links))
        nodes = unique_docs.groupBy(F.col("doc_id").alias("node")).agg(
            F.sum("bytes").alias("bytes")
        )
        nodes = workspace.store(
            nodes.join(edges.select("node").distinct(), "node", "left_semi")
        )
        labels = workspace.store(
            _assign_to_least_loaded(nodes, ["node"], [0] * n_shards)
        )
        capacity = math.ceil(metrics.bytes / n_shards * (1 + slack))
        labels = propagate_labels(labels, edges, n_shards, capacity, workspace)

        labels = labels.select(F.col("node").alias("doc_id"), "shard")
        unique_docs = workspace.store(unique_docs.join(labels, "doc_id", "left"))
        assigned = [unique_docs.filter(F.col("shard").isNotNull())]
        unassigned = unique_docs.filter(F.col("shard").isNull()).drop("shard")
        is_long = F.col("bytes") > F.lit(metrics.mean)
        for subset in (unassigned.filter(is_long), unassigned.filter(~is_long)):
            loads = compute_shard_loads(union_by_name(assigned), n_shards)
            assigned.append(
                workspace.store(_assign_to_least_loaded(subset, _DOCUMENT_KEYS, loads))
            )
        return materialize(_with_slots(union_by_name(assigned)), "shards")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` to a new path, partitioned by shard in slot order."""
    join_key = F.struct("doc_id", "size", "text_crc32").alias("name")
    texts = (
        docs.select("doc_id", "text", *_size_and_checksum_columns())
        .groupBy(join_key)
        .agg(F.max("text"))
    )
    slots = assignment.select(join_key, "doc_id", "shard", "slot")
    joined = slots.join(texts.toDF("name", "text"), "name").drop("name")
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _size_and_checksum_columns() -> list[Column]:
    size = F.octet_length(to_utf8_bytes()).cast("long") + 1
    return [size.alias("size"), F.crc32(to_utf8_bytes()).alias("text_crc32")]


def _build_edges(unique_docs: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build a symmetric edge list. Duplicate texts link to their minimum id, not pairwise."""
    groups = unique_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        unique_docs.select(_DOCUMENT_KEYS), groups.filter(F.col("n") > 1), ["digest"]
    )
    pairs = duplicates.select("doc_id", "first_id")
    pairs = (pairs if links is None else pairs.union(links)).toDF("node", "neighbour")
    pairs = pairs.filter(F.col("node") != F.col("neighbour"))
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return pairs.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge))
    ).distinct()


def _assign_to_least_loaded(
    df: DataFrame, id_columns: Sequence[str], loads: Sequence[int]
) -> DataFrame:
    """Assign each row a ``shard`` by water-filling the least loaded shards with its ``bytes``."""
    added_bytes = df.agg(F.sum("bytes")).first()[0] or 0
    target_load = min(
        (added_bytes + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(0.0, target_load - load) for load in loads))[:-1]
    midpoint = F.col("through") - F.col("bytes") / 2
    shard = F.size(
        F.filter(
            F.lit(boundaries).cast("array<double>"),
            lambda boundary: boundary <= midpoint,
        )
    )
    return _add_shuffled_running_total(df, [], id_columns, "bytes").select(
        *df.columns, shard.alias("shard")
    )


def _with_slots(unique_docs: DataFrame) -> DataFrame:
    slots = F.sequence(F.col("through") - F.col("n_rows"), F.col("through") - 1)
    return _add_shuffled_running_total(
        unique_docs, ["shard"], _DOCUMENT_KEYS, "n_rows"
    ).select("doc_id", "size", "text_crc32", "shard", F.explode(slots).alias("slot"))


def _add_shuffled_running_total(
    df: DataFrame,
    partition_keys: Sequence[str],
    id_columns: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add ``through``, the inclusive running total of ``value_column`` per key, in hash order."""
    hashed = df.withColumn("draw", F.xxhash64(*partition_keys, *id_columns))
    slice_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    slice_id = F.shiftright("draw", 64 - slice_bits)
    return apply_sliced_window(
        hashed,
        partition_keys,
        ["draw", *id_columns],
        slice_id,
        running_total={"through": F.col(value_column)},
    )
