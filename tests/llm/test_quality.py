"""Test quality metrics against a pure-Python reference and thresholds against the risk guarantee."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mobility_mart.llm import jobs
from mobility_mart.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from mobility_mart.llm.quality import RiskGuarantee, drop_low_quality, assess_quality
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeats),
        len(words) < 20 or 100 * len(repeats) > 30 * len(words),
    )


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def with_symbols(seed: int, ratio: float) -> str:
    """Generate synthetic text with a symbol-to-character ratio of about ``ratio``."""
    text = generate_prose(seed, 60)
    return (
        f"{text} {'#' * round(ratio / (1 - ratio) * sum(map(len, split_words(text))))}"
    )


def test_applies_only_base_rules_without_labels(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "a\n", " \n", "é#", "\r\n", "<|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    # Boundary cases: 19 and 20 words, then exactly and just over 30% of words in repeated 8-grams.
    texts += [generate_prose(1, 19), generate_prose(1, 20)]
    texts += [
        f"{generate_prose(1, 15)} {generate_prose(2, n)} {generate_prose(1, 15)}"
        for n in (70, 69)
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    quality_df = assess_quality(documents(spark, rows), labels(spark, []))
    expected = [(i, *(counts := base_counts(text)), not counts[-1]) for i, text in rows]
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]
    assert_same_rows(
        collect_rows(quality_df, "doc_id", *BASE_COLUMNS, "kept"), expected
    )


def test_calibrates_thresholds_per_stratum(spark, no_broadcast):
    # (stratum, symbol ratio, label, document count). Good code has symbols; "rare" has few labels.
    specs = [
        (None, 0.0, 1, 400),
        (None, 0.3, 0, 2000),
        ("code", 0.35, 1, 200),
        ("code", 0.9, 0, 20),
        ("rare", 0.0, 1, 20),
        ("rare", 0.9, 0, 20),
    ]
    cases = list(enumerate(spec[:3] for spec in specs for _ in range(spec[3])))
    docs = documents(
        spark, [(i, with_symbols(i, ratio), lang) for i, (lang, ratio, _) in cases]
    )
    labels_df = labels(
        spark, [*[(i, case[2]) for i, case in cases], (0, 0), (1, None), (None, 1)]
    )

    results = assess_quality(docs, labels_df).collect()
    outcomes = {
        (*cases[row.doc_id][1][:2], row.kept, *row.failed_rules) for row in results
    }
    assert outcomes == {
        (None, 0.0, True),
        (None, 0.3, False, "symbols"),
        ("code", 0.35, True),
        ("code", 0.9, False, "symbols"),
        ("rare", 0.0, True),
        ("rare", 0.9, True),
    }
    assert 0 < max(row.risk_bound for row in results) <= 0.05

    filtered_df = drop_low_quality(docs, labels_df)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        collect_rows(filtered_df, "doc_id"),
        [(row.doc_id,) for row in results if row.kept],
    )
    assert drop_low_quality(docs, labels_df, RiskGuarantee(risk=0.001)).count() == len(
        cases
    )


def test_risk_guarantee_holds_on_holdout_labels(spark, folders):
    docs = jobs.read_corpus_table(spark, folders["sf0.1"])
    labels_df = jobs.read_corpus_table(spark, folders["sf0.1"], "labels")
    is_holdout = F.col("doc_id") % 3 == 0
    quality_df = assess_quality(docs, labels_df.filter(~is_holdout)).filter(
        ~F.col("base_failed")
    )
    holdout_df = quality_df.join(labels_df.filter(is_holdout), "doc_id")
    pass_rates = dict(
        collect_rows(
            holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_assess_quality_handles_empty_input(spark):
    assert assess_quality(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()


@pytest.mark.parametrize("chance", [0.0, 0.01, 0.5, 0.85, 1.0])
def test_binomial_cdf_matches_definition(chance):
    pmf = [math.comb(60, k) * chance**k * (1 - chance) ** (60 - k) for k in range(61)]
    for max_successes in range(61):
        assert binomial_cdf(max_successes, 60, chance) == pytest.approx(
            sum(pmf[: max_successes + 1])
        )


def test_upper_bounds_match_known_values():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert clopper_pearson_upper_bound(5, 100, 0.025) == pytest.approx(
        0.11283, abs=1e-5
    )
    assert clopper_pearson_upper_bound(10**6, 10**8, 0.05) == pytest.approx(
        0.0100164, abs=1e-7
    )
