"""Near-duplicate document detection using MinHash LSH with banding.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets,
where two passes cover every pair in a bucket without enumerating all pairs:

1. Each slice of a bucket emits a spanning forest of the candidate pairs whose sketches match. This
   is linear in the bucket size and connects duplicate clusters of any size.
2. Buckets that were sliced or produced a false positive are rechecked. Only documents outside a
   bucket's largest connected component are compared with the other members.

Every candidate pair is verified against its full shingle sets before it becomes an edge.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from mobility_mart.llm.blocks import map_text_batches, rebatch_by_size, to_utf8_bytes
from mobility_mart.llm.documents import semi_join_keys, anti_join_keys
from mobility_mart.llm.minhash import MinHash
from mobility_mart.llm.stars import star_components
from mobility_mart.llm.tiles import find_candidate_pairs
from mobility_mart.operators.ranking import top_k_per_group
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace, materialize

# Two random edges per member are enough to keep a cluster of any size connected.
_MAX_SLICED_CANDIDATES = 2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    miss_rate: float = 1e-6,
    slice_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text is a single shingle. Two texts match if the Jaccard
    similarity of their sets is at least ``threshold``. There are no false positives, and a pair
    exactly at the threshold is missed with probability at most twice ``miss_rate``. Each connected
    component is identified by its smallest id, which is the document kept. ``slice_size`` limits
    the work per task and does not affect the result.

    Text that is null or has no words never matches. Neither does a row with a null id, which is
    kept and has a null component. Rows that share an id are treated as one document with the
    matches of all its texts. Other columns are ignored, and empty input returns no rows.
    """
    minhash = MinHash(shingle_words, threshold, miss_rate, seed)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with ScratchWorkspace(docs.sparkSession, "near-duplicates") as workspace:
        schema = "n_shingles long, digest binary, buckets array<long>"
        hashed_docs = workspace.store(
            map_text_batches(docs, ["doc_id"], minhash.locate, schema)
        )
        valid_docs = hashed_docs.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets = workspace.store(
            valid_docs.groupBy("digest").agg(
                F.min("doc_id").alias("first_id"),
                F.max("doc_id").alias("last_id"),
                F.any_value("buckets").alias("buckets"),
            )
        )
        duplicate_sets = distinct_sets.filter(
            F.col("first_id") < F.col("last_id")
        ).select("digest", "first_id")
        exact_matches = lookup_join(
            valid_docs.select("doc_id", "digest"), duplicate_sets, ["digest"]
        )

        members = _find_shared_buckets(distinct_sets, workspace)
        candidate_ids = workspace.store(members.select("doc_id").distinct())
        candidates = semi_join_keys(docs, docs["doc_id"], candidate_ids).distinct()
        schema = "n_shingles long, signature binary, bitmap binary"
        candidates = map_text_batches(
            candidates, ["doc_id", "text"], minhash.sketch, schema
        )
        search = _NearDuplicateSearch(
            members, workspace.store(candidates), minhash, slice_size, workspace
        )

        roots = search.components(exact_matches.select("doc_id", "first_id"))
        result = _with_component(
            hashed_docs.select("doc_id", "n_shingles"), roots, "component_id"
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(
            result.withColumn("kept", is_canonical), "near-duplicate-groups"
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, preserving all columns."""
    duplicates = find_near_duplicates(docs, **options).filter(~F.col("kept"))
    return anti_join_keys(
        docs, docs["doc_id"], materialize(duplicates.select("doc_id"), "near-copies")
    )


def _find_shared_buckets(
    distinct_sets: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``bucket_size`` for buckets with multiple documents."""
    entries = distinct_sets.select(
        F.explode("buckets").alias("bucket"), F.col("first_id").alias("doc_id")
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    shared_buckets = workspace.store(bucket_sizes.filter(F.col("bucket_size") > 1))
    return workspace.store(lookup_join(entries, shared_buckets, ["bucket"]))


def _with_component(
    df: DataFrame, roots: DataFrame, output_col: str, of: str = "doc_id"
) -> DataFrame:
    """Add the component root of the id in column ``of``, defaulting to the id itself."""
    joined = df.join(roots.withColumnRenamed("node", of), of, "left")
    return joined.select(*df.columns, F.coalesce("root", of).alias(output_col))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Two-pass search over the ``members`` of shared buckets, whose texts are in ``suspects``."""

    members: DataFrame
    suspects: DataFrame
    minhash: MinHash
    slice_size: int
    workspace: ScratchWorkspace

    def components(self, known_edges: DataFrame) -> DataFrame:
        """Return the ``node`` and ``root`` of every document connected to a smaller id."""
        is_sliced = F.col("bucket_size") > self.slice_size
        forest_edges = find_candidate_pairs(self._slices(), self.minhash, forest=True)
        checked_pairs = self._confirmed(_prune_candidate_pairs(forest_edges, is_sliced))
        edges = checked_pairs.filter("linked").select("left", "right")
        roots = star_components(edges.union(known_edges), self.workspace)

        failed_buckets = checked_pairs.filter(~F.col("linked")).select(
            F.explode("buckets").alias("bucket")
        )
        to_recheck = self.members.filter(~is_sliced).join(
            failed_buckets, "bucket", "left_semi"
        )
        to_recheck = to_recheck.unionByName(self.members.filter(is_sliced))
        to_recheck = self.workspace.store(
            _with_component(to_recheck, roots, "component")
        )
        if to_recheck.isEmpty():
            return roots

        remaining_pairs = find_candidate_pairs(
            self._open_tiles(to_recheck), self.minhash, forest=False
        )
        new_edges = self._confirmed(
            remaining_pairs.select("left", "right").distinct()
        ).filter("linked")
        for side in ("left", "right"):
            new_edges = _with_component(new_edges, roots, f"{side}_root", of=side)
        root_mapping = star_components(
            new_edges.select("left_root", "right_root"), self.workspace
        )
        remapped = _with_component(
            roots.toDF("member", "old_root"), root_mapping, "root", of="old_root"
        )
        return root_mapping.union(remapped.select("member", "root"))

    def _slices(self) -> DataFrame:
        """Assign each member to the diagonal tile that pairs its slice with itself."""
        slice_id = _random_slice(F.ceil(F.col("bucket_size") / self.slice_size))
        return self._with_sketch(self.members).withColumns(
            {
                "slice": slice_id,
                "low": slice_id,
                "high": slice_id,
                "component": F.col("doc_id"),
            }
        )

    def _open_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing members outside a bucket's largest component with all its members.

        Members outside the largest component are assigned to the bucket's first slices.
        """
        component_sizes = members.groupBy("bucket", "component").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.ceil(F.max("count") / self.slice_size).alias("n_inner"),
            F.ceil((F.sum("count") - F.max("count")) / self.slice_size).alias(
                "n_outer"
            ),
        )
        bucket_stats = self.workspace.store(bucket_stats.filter(F.col("n_outer") > 0))

        n_inner = F.col("n_inner")
        n_outer = F.col("n_outer")
        in_largest = F.col("component") == F.col("largest")
        slice_id = F.when(in_largest, n_outer + _random_slice(n_inner)).otherwise(
            _random_slice(n_outer)
        )
        n_tiles = F.when(in_largest, n_outer).otherwise(n_outer + n_inner)
        return (
            self._with_sketch(lookup_join(members, bucket_stats, ["bucket"]))
            .withColumn("slice", slice_id)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
            .withColumns(
                {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
            )
        )

    def _with_sketch(self, members: DataFrame) -> DataFrame:
        return members.join(self.suspects.drop("text"), "doc_id")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Add a ``linked`` flag by comparing the full texts of the ``left`` and ``right`` ids."""
        minhash, columns = self.minhash, pairs.columns
        schema = StructType([*pairs.schema, StructField("linked", BooleanType())])
        for side in ("left", "right"):
            texts = self.suspects.select(
                F.col("doc_id").alias(side), to_utf8_bytes().alias(f"{side}_text")
            )
            pairs = pairs.join(texts, side)

        def verify_pairs(batches):
            for batch in rebatch_by_size(batches, "left_text"):
                is_match = pa.array(
                    minhash.confirm(batch["left_text"], batch["right_text"])
                )
                yield batch.select(columns).append_column("linked", is_match)

        return self.workspace.store(pairs.mapInArrow(verify_pairs, schema))


def _prune_candidate_pairs(forest_edges: DataFrame, is_sliced: Column) -> DataFrame:
    """Return pruned candidate pairs, each with the unsliced ``buckets`` that depend on it.

    Among pairs found only in sliced buckets, each document keeps just the few with the smallest
    ids. Otherwise the texts of a large cluster would be shuffled once per band. All sliced buckets
    are rechecked, so any pruned edge that is needed for connectivity is still found.
    """
    buckets = F.collect_set(F.when(~is_sliced, F.col("bucket"))).alias("buckets")
    is_required = F.size("buckets") > 0
    endpoints = F.when(is_required, F.array("right")).otherwise(
        F.array("left", "right")
    )
    pairs = (
        forest_edges.groupBy("left", "right")
        .agg(buckets)
        .withColumn("end", F.explode(endpoints))
    )
    # Each required pair forms its own group, so the top-k filter never drops it.
    group_keys = ["end", F.when(is_required, F.col("left"))]
    top_pairs = top_k_per_group(
        pairs, group_keys, ["left", "right"], _MAX_SLICED_CANDIDATES
    )
    return top_pairs.select("left", "right", "buckets")


def _random_slice(n_slices: Column) -> Column:
    """Hash each document to a slice, salted by bucket so that a large cluster's forests overlap."""
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_slices)
