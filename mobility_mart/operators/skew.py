"""Hot key detection and skew-resistant joins.

A single shared account can hold a third of all trips. Adaptive query execution (AQE) is not enough:
it cannot split skewed partitions in a window or in a join that reads directly from an aggregate.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.operators.sizing import estimate_shuffle_partitions
from mobility_mart.session import shuffle_partitions

# Target size of the key sample. The sample rate never drops below _MIN_SAMPLE_RATE.
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_RATE = 0.001
# Sample counts below this are too small to classify a key as hot.
_MIN_HOT_KEY_SAMPLES = 16
_SKEW_CACHE_SIZE = 64
_SHARES_PER_TASK = 4


class _SkewProfile(NamedTuple):
    """Shuffle partition counts for a whole table and for each hot key, indexed by key hash."""

    tasks: int
    hot: dict[int, int]


_skew_profile_cache: dict[tuple, _SkewProfile] = {}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= threshold


def partitions_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for the number of partitions each key needs (1 unless it is hot).

    A key is hot if it fills over a quarter of an average shuffle partition. The first call for a
    table and key runs a job that scans and samples the key columns, so ``df`` should be a
    materialized table. Sampling only affects load balancing, never query results.
    """
    return _lookup_partition_count(_estimate_skew(df, keys).hot, keys)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression that is true for keys with too many rows in ``df`` for one task."""
    return partitions_per_key(df, keys) > 1


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    sized_like: DataFrame | None = None,
    skewed_like: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Equi-join skewed facts to a lookup table: inner, left, left_semi or left_anti.

    The lookup is broadcast if it fits the threshold. Otherwise, each hot key is salted across as
    many partitions as it needs, and only the lookup rows of hot keys are replicated. If the fact
    row count calls for more shuffle partitions than the session has, both sides are repartitioned.

    A hot key's rows from the same input partition share a salt, unless ``spread_by`` names a
    high-cardinality column such as an ID. That column may contain duplicates or nulls.

    Two optional proxies are used for estimation. ``sized_like`` is a materialized table of the same
    size as the lookup, for when the lookup comes from a join and its size is greatly overestimated.
    ``skewed_like`` is sampled instead of ``fact_df`` when the facts are expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    if fits_broadcast(lookup_df if sized_like is None else sized_like):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)

    profile = _estimate_skew(fact_df if skewed_like is None else skewed_like, join_keys)
    num_salts = _lookup_partition_count(profile.hot, join_keys)
    # A recomputed input partition holds the same rows, so the salt is stable after executor loss.
    # Unlike a row hash, it also distributes exact duplicates.
    salt_base = F.spark_partition_id()
    if spread_by and profile.hot:
        salt_base += F.pmod(F.hash(spread_by), num_salts)
    salted_df = fact_df.withColumn("_salt", salt_base % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if profile.tasks > shuffle_partitions(fact_df.sparkSession):
        salted_df = salted_df.repartition(profile.tasks, *join_keys, "_salt")
        replicated_df = replicated_df.repartition(profile.tasks, *join_keys, "_salt")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _lookup_partition_count(hot_keys: dict[int, int], keys: Sequence[str]) -> Column:
    if not hot_keys:
        return F.lit(1)
    key_hash = F.xxhash64(*keys)
    partition_counts = F.expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_keys.items())})"
    )
    # Map lookup is a linear scan, so rule out non-hot keys with a hash set first.
    return F.when(key_hash.isin(*hot_keys), partition_counts[key_hash]).otherwise(1)


def _estimate_skew(df: DataFrame, keys: Sequence[str]) -> _SkewProfile:
    """Size a shuffle from sampled keys. Only the top N keys can each exceed 1/N of the rows."""
    hashes_df = df.select(F.xxhash64(*keys).alias("key"))
    default_partitions = shuffle_partitions(df.sparkSession)
    size_bytes = estimated_bytes(hashes_df)
    cache_key = (
        hashes_df._jdf.queryExecution().optimizedPlan().semanticHash(),
        size_bytes,
        default_partitions,
    )
    if (profile := _skew_profile_cache.get(cache_key)) is not None:
        return profile

    rate = min(1.0, max(_MIN_SAMPLE_RATE, _SAMPLE_BYTES / (size_bytes + 1)))
    counts_df = (
        hashes_df.sample(rate, seed=0)
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
    )
    key_counts = dict(counts_df.take(_SHARES_PER_TASK * default_partitions + 1))
    num_partitions = estimate_shuffle_partitions(
        df.sparkSession, key_counts.get(None, 0) / rate
    )
    max_hot_keys = _SHARES_PER_TASK * num_partitions
    if num_partitions > default_partitions:
        key_counts = dict(counts_df.take(max_hot_keys + 1))
    threshold = max(_MIN_HOT_KEY_SAMPLES, key_counts.pop(None, 0) / max_hot_keys)
    hot_keys = {
        key: math.ceil(n / threshold) for key, n in key_counts.items() if n > threshold
    }
    if len(_skew_profile_cache) >= _SKEW_CACHE_SIZE:
        _skew_profile_cache.clear()
    profile = _skew_profile_cache[cache_key] = _SkewProfile(num_partitions, hot_keys)
    return profile
