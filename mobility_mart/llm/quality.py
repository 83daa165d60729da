"""Quality filters with cutoffs calibrated to bound the false-rejection rate.

The labelled documents are split in two. A training quarter is used to propose one cutoff per rule,
and these cutoffs are progressively relaxed into a sequence of threshold levels. On the remaining
holdout, each stratum tests the levels from most lenient to strictest and selects the strictest one
that satisfies an exact binomial bound.

The levels are nested, so fixed-sequence testing needs no multiple-testing correction. A Bonferroni
correction splits the significance level across strata, so the guarantee holds for all at once.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from mobility_mart.llm.documents import row_key, anti_join_keys
from mobility_mart.llm.quality_signals import (
    COUNT_COLUMNS,
    RULES,
    compute_quality_signals,
    rule_ratio,
)
from mobility_mart.operators.skew import lookup_join
from mobility_mart.sources.scratch import ScratchWorkspace, materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Fraction by which each level relaxes the proposed cutoffs towards 1, where a rule rejects nothing.
_THRESHOLD_LEVELS = (
    0.8,
    0.6,
    0.4,
    0.3,
    0.2,
    0.15,
    0.1,
    0.07,
    0.05,
    0.03,
    0.02,
    0.01,
    0.0,
)
_GRID_STEPS = 1000
# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
_FALSE_REJECTION_COST = 4


@dataclass(frozen=True)
class RiskGuarantee:
    """Limit every stratum's false-rejection rate to ``risk`` at the given ``confidence`` level.

    The guarantee covers documents that pass the base rules, and assumes the labelled documents are
    a random sample of them. ``stratum`` is the name of the column to stratify by.
    """

    risk: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("Risk and confidence must lie between 0 and 1")


def assess_quality(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return each row's ``doc_id``, signal counts, ``base_failed``, ``kept`` and rejection reasons.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 (good) or 0. The base rules reject text with
    fewer than 20 words, including null or empty text, or with over 30 percent of its words in
    repeated passages. ``failed_rules`` lists the rules whose ratio is strictly above the cutoff for
    the row's ``stratum``, and ``risk_bound`` is that stratum's bound on the false-rejection rate.

    A null stratum is treated as its own stratum. Strata with too few labels to establish the bound
    use only the base rules. Labels containing nulls are ignored, and an id with any good label
    counts as good. Duplicate rows count once for calibration, but each gets a result. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    results = _apply_quality_rules(docs, labels, guarantee)
    return results.select(
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
        "stratum.*",
        "risk_bound"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee = RiskGuarantee()
) -> DataFrame:
    """Return the rows kept by ``assess_quality``, preserving all columns."""
    rejected = (
        _apply_quality_rules(docs, labels, guarantee)
        .filter(~F.col("kept"))
        .select("key")
    )
    return anti_join_keys(
        docs, row_key(docs, guarantee.stratum), materialize(rejected, "rejected")
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, guarantee: RiskGuarantee
) -> DataFrame:
    # Wrap the stratum in a struct to make the join key null-safe.
    stratum = F.struct(docs[guarantee.stratum].alias("stratum")).alias("stratum")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    signals = compute_quality_signals(docs, [row_key(docs, guarantee.stratum), stratum])
    signals = signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    signals = materialize(signals, "quality-signals")

    with ScratchWorkspace(docs.sparkSession, "calibration") as workspace:
        labelled = workspace.store(_join_labels(signals, labels))
        is_training = F.pmod(F.xxhash64("key.doc_id"), F.lit(4)) == 0
        cutoffs = _propose_cutoffs(labelled.filter(is_training))
        holdout = labelled.filter(~is_training & F.col("good"))
        levels = materialize(
            _calibrate_thresholds(holdout, cutoffs, guarantee, workspace),
            "quality-cutoffs",
        )

    failed_rules = _failed_rules(cutoffs, F.coalesce("rung", F.lit(1.0)))
    return lookup_join(signals, levels, ["stratum"], "left").withColumns(
        {
            "failed_rules": failed_rules,
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
            "risk_bound": F.coalesce("risk_bound", F.lit(0.0)),
        }
    )


def _join_labels(signals: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    candidates = signals.filter(~F.col("base_failed")).distinct()
    return candidates.withColumn("doc_id", F.col("key.doc_id")).join(
        doc_labels, "doc_id"
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Grid-search each rule independently for the cutoff with the highest gain.

    Ties resolve to the median cutoff. Rules with no positive gain are omitted.
    """
    steps = F.array(*[F.ceil(rule_ratio(rule) * _GRID_STEPS) for rule in RULES])
    gain = F.sum(F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1))
    histogram = (
        labelled.select("good", F.posexplode(steps)).groupBy("pos", "col").agg(gain)
    )
    gains = np.zeros((len(RULES), _GRID_STEPS + 1), np.int64)
    for rule_index, step, step_gain in histogram.collect():
        gains[rule_index, :step] += step_gain
    cutoffs = {}
    for rule, rule_gains in zip(RULES, gains):
        if rule_gains.max() > 0:
            best_steps = np.flatnonzero(rule_gains == rule_gains.max())
            cutoffs[rule] = int(best_steps[len(best_steps) // 2]) / _GRID_STEPS
    return cutoffs


def _failed_rules(cutoffs: dict[str, float], level: Column) -> Column:
    rule_names = [
        F.when(rule_ratio(rule) > F.lit(1.0) - (1 - cutoff) * (1 - level), rule)
        for rule, cutoff in cutoffs.items()
    ]
    return F.array_compact(F.array(*rule_names).cast("array<string>"))


def _calibrate_thresholds(
    holdout: DataFrame,
    cutoffs: dict[str, float],
    guarantee: RiskGuarantee,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return each stratum's strictest level (``rung``) within the guarantee and its ``risk_bound``.

    ``holdout`` must contain only documents labelled good.
    """
    rejections = [
        F.count_if(F.size(_failed_rules(cutoffs, F.lit(level))) > 0)
        for level in _THRESHOLD_LEVELS
    ]
    stratum_counts = holdout.groupBy("stratum").agg(
        F.count("*").alias("n_good"), F.array(*rejections).alias("rejections")
    )
    stratum_counts, totals = workspace.measure(stratum_counts, n_strata=F.count("*"))
    risk = guarantee.risk
    alpha = (1 - guarantee.confidence) / max(1, totals.n_strata)

    @F.udf("rung double, risk_bound double", useArrow=True)
    def select_level(n_good, rejections):
        selected = (1.0, 0.0)
        for level, n_rejected in zip(_THRESHOLD_LEVELS, map(int, rejections)):
            if binomial_cdf(n_rejected, n_good, risk) > alpha:
                break
            selected = (level, clopper_pearson_upper_bound(n_rejected, n_good, alpha))
        return selected

    calibrated = stratum_counts.select(
        "stratum", select_level("n_good", "rejections").alias("reached")
    )
    return calibrated.select("stratum", "reached.*")
