"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

A source with a target of 2.3 times its word count contributes two full copies of every document,
plus a sample for the remaining 0.3. The sample is stratified by length, with a fixed sample size
per stratum, to keep the variance of its word count low. Within a stratum it selects the documents
with the lowest ratio of random odds to inclusion odds (Rosén, "On sampling with probability
proportional to size", 1997).

This yields one rank cutoff per stratum, so documents can be filtered within their own partitions.
Text is never sorted or shuffled unless there are too many strata to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.words import WORD_PATTERN
from mobility_mart.operators.ranking import rank_globally
from mobility_mart.operators.skew import lookup_join
from mobility_mart.operators.sliced_window import apply_sliced_window
from mobility_mart.session import shuffle_partitions
from mobility_mart.sources.scratch import ScratchWorkspace, materialize

# Document lengths within a stratum differ by at most 9 percent.
_STRATA_PER_DOUBLING = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling options for a data mixture."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source (0 if unlisted), or a sequence cycled over sorted sources, null last."""
    volume: float = 1.0
    """Target word count of the mixture, as a multiple of the input word count."""
    most_copies: int = 3
    """Maximum number of copies of any source or document. The excess is redistributed by weight."""
    preference: str | None = None
    """Column of sampling weights to use within each stratum instead of the word count.
    Null and non-positive values are treated as 1."""
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.most_copies < 1:
            raise ValueError(
                "Need weights and a volume that are not negative, and a copy at least"
            )


def allocate_copies(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's number of ``copies`` in the mixture and their total words (``taken``).

    The output also includes the row's ``doc_id``, ``source`` and word count (``size``), and its
    source's ``source_size`` and ``target``. Results are independent of row order and partitioning.

    A null source is treated as its own source. Text that is null or has no words has size 0 and is
    never sampled; long texts are not truncated. Rows with the same id and text get the same random
    number, so they tie and are sampled together. Null ids pass through, other columns are ignored,
    and empty input returns no rows.
    """
    doc_stats = materialize(docs.select(_sampling_columns(config)), "document-sizes")
    return _with_copies(doc_stats, doc_stats, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "stratum.source",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row as many times as ``allocate_copies`` assigns, preserving all columns."""
    doc_stats = materialize(docs.select(_sampling_columns(config)), "document-sizes")
    rows = docs.select(F.struct("*").alias("row"), *_sampling_columns(config))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return _with_copies(rows, doc_stats, config).select("row", repeats).select("row.*")


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    length_class = F.ceil(F.log2(n_words + 1) * _STRATA_PER_DOUBLING).alias(
        "length_class"
    )
    preference = F.col(config.preference) if config.preference else n_words
    return [
        F.col("doc_id"),
        n_words.alias("size"),
        F.struct("source", length_class).alias("stratum"),
        F.when(F.nanvl(preference, F.lit(0)) > 0, preference)
        .otherwise(1.0)
        .alias("preference"),
        _hash_to_uniform(config.seed, F.col("doc_id"), F.col("text")).alias("draw"),
    ]


def _hash_to_uniform(seed: int, *cols: Column) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / 2**52


def _with_copies(
    df: DataFrame, doc_stats: DataFrame, config: MixtureConfig
) -> DataFrame:
    with ScratchWorkspace(df.sparkSession, "mixing") as workspace:
        sources = _with_targets(
            workspace.store(_aggregate_sources(doc_stats, config)), config
        )
        strata = workspace.store(_compute_sample_sizes(sources, config.seed))
        plan = materialize(
            strata.join(_compute_rank_cutoffs(doc_stats, strata), "stratum", "left"),
            "mix-plan",
        )
    extra_copy = F.when(_pareto_rank() <= F.col("cutoff"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("whole_copies") + extra_copy).otherwise(0)
    joined = lookup_join(df, plan, ["stratum"], "left", skewed_like=doc_stats)
    return joined.withColumn("copies", copies.cast("int"))


def _aggregate_sources(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's word count, weight and strata (at most 249, by descending length)."""
    strata = doc_stats.groupBy("stratum").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("words"),
        # Sum as decimal, because a floating-point sum would depend on the partitioning.
        F.sum(F.col("preference").cast("decimal(38,12)"))
        .cast("double")
        .alias("all_preference"),
    )
    stratum = F.struct("stratum.length_class", "n_docs", "words", "all_preference")
    sources = strata.groupBy("stratum.source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(stratum), asc=False).alias("strata"),
    )
    if isinstance(config.weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), w)
            for name, w in config.weights.items()
        ]
        weight = F.coalesce(*cases, F.lit(0))
    else:
        sources = rank_globally(
            sources.withColumn("last", F.col("source").isNull()), ["last", "source"]
        )
        weight = F.lit(list(config.weights))[(F.col("place") - 1) % len(config.weights)]
    return sources.select(
        "source", "source_size", "strata", weight.cast("double").alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess of capped sources."""
    weight = F.col("weight")
    max_words = F.col("source_size") * config.most_copies
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = max_words <= words_per_weight * weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, max_words).otherwise(0)).alias("placed"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), words_per_weight * weight)
            )
        n_capped = totals.n_full
        words_per_weight = (
            config.volume * totals.words - totals.placed
        ) / totals.open_weight


def _compute_sample_sizes(sources: DataFrame, seed: int) -> DataFrame:
    """Return each stratum with its source's ``whole_copies`` and an additional ``sample_size``.

    Sample sizes are stochastically rounded in descending order of document length. Each is clamped
    to the range in which the remaining, shorter strata can still absorb the rounding error.
    """

    def allocate_stratum(state: Column, stratum: Column) -> Column:
        n_docs = stratum["n_docs"]
        words_needed = state["wanted"]
        avg_length = F.greatest(stratum["words"] / n_docs, F.lit(1))
        remaining_words = state["available"] - stratum["words"]
        min_docs = (words_needed - remaining_words) / avg_length
        max_docs = words_needed / avg_length
        quota = n_docs * words_needed / F.greatest(state["available"], F.lit(1))
        rounded = F.floor(
            quota + _hash_to_uniform(seed, F.col("source"), stratum["length_class"])
        )
        size = F.when(
            F.ceil(min_docs) <= F.floor(max_docs),
            _clamp(rounded, F.ceil(min_docs), F.floor(max_docs)),
        ).otherwise(F.floor((min_docs + max_docs + 1) / 2))
        size = _clamp(size, F.lit(0), n_docs)
        return _allocation_state(
            words_needed - size * avg_length,
            remaining_words,
            F.array_append(state["sizes"], size),
        )

    source_size = F.col("source_size")
    whole_copies = F.floor(F.col("target") / F.greatest(source_size, F.lit(1)))
    remainder = F.col("target") - whole_copies * source_size
    initial_state = _allocation_state(
        remainder, source_size, F.array().cast("array<long>")
    )
    allocated = sources.withColumn(
        "sizes", F.aggregate("strata", initial_state, allocate_stratum)["sizes"]
    )
    return allocated.select(
        "*", F.posexplode("strata").alias("position", "one")
    ).select(
        F.struct("source", "one.length_class").alias("stratum"),
        "source_size",
        "target",
        "one.n_docs",
        "one.all_preference",
        whole_copies.alias("whole_copies"),
        F.col("sizes")[F.col("position")].alias("sample_size"),
    )


def _allocation_state(
    words_needed: Column, words_available: Column, sizes: Column
) -> Column:
    return F.struct(
        words_needed.alias("wanted"),
        words_available.alias("available"),
        sizes.alias("sizes"),
    )


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    return F.greatest(lower, F.least(value, upper))


def _pareto_rank() -> Column:
    """Return random odds over inclusion odds: 0 at inclusion probability 1, and null at 0."""
    share = F.try_divide("preference", "all_preference")
    inclusion_prob = F.least(F.col("sample_size") * share, F.lit(1))
    draw = F.col("draw")
    return F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)


def _compute_rank_cutoffs(doc_stats: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the highest Pareto rank sampled in each stratum. Large strata are sorted in slices."""
    candidates = lookup_join(
        doc_stats, strata.filter(F.col("sample_size") > 0), ["stratum"]
    )
    rank_counts = candidates.groupBy(
        "stratum", "n_docs", "sample_size", _pareto_rank().alias("rank")
    ).count()

    rows_per_slice = max(
        1, doc_stats.count() // (4 * shuffle_partitions(doc_stats.sparkSession))
    )
    mean_odds = F.col("sample_size") / (F.col("n_docs") - F.col("sample_size") + 1)
    # Rescale by the stratum's mean odds to make the ranks roughly uniform between 0 and 1.
    normalized_rank = 1 - 1 / (1 + F.col("rank") * mean_odds)
    slice_id = F.floor(normalized_rank * F.ceil(F.col("n_docs") / rows_per_slice))
    cumulative_counts = apply_sliced_window(
        rank_counts,
        ["stratum"],
        ["rank"],
        slice_id,
        running_total={"place": F.col("count")},
    )
    cutoff_candidates = cumulative_counts.filter(F.col("place") >= F.col("sample_size"))
    return cutoff_candidates.groupBy("stratum").agg(F.min("rank").alias("cutoff"))
