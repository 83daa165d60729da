"""Test the language classifier's gradients and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from mobility_mart.llm import gru, jobs
from mobility_mart.llm.language import fit_language_model, identify_languages
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import documents, edge_case_rows, generate_prose

# Two synthetic languages that share an alphabet and differ only in the order of their bytes.
SYLLABLES = {"up": ["abc", "bcd", "cde"], "down": ["cba", "dcb", "edc"]}


def sample(lang: str, seed: int, n_words: int = 30) -> str:
    return generate_prose(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, sample(lang, seed), lang) for lang in SYLLABLES for seed in range(40)
    ]
    invalid_rows = [
        (None, None, "lost"),
        (1, "123", "digits"),
        (2, "no language", None),
    ]
    return documents(spark, [*rows, *rows[:3], *invalid_rows])


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, n_steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *[weight.astype(float) for weight in gru.init_network(3, 4, rng)]
    )
    windows = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, 0] = gru.PADDING
    _, gradients = gru.loss_and_gradients(network, windows, labels)
    for name, weight, gradient in zip(network._fields, network, gradients):
        delta = 1e-6 * rng.normal(size=weight.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradients(
                network._replace(**{name: weight + step}), windows, labels
            )[0]
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_held_out_accuracy_meets_threshold(spark, folders):
    labels = dict(
        collect_rows(jobs.read_corpus_table(spark, folders["sf0.01"]), "doc_id", "lang")
    )
    predictions = jobs.document_languages(spark, folders["sf0.01"]).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert np.mean(is_correct) >= 0.95


def test_labels_every_byte_and_predicts_from_full_text(spark, model):
    prefix = sample("up", 100, 300)
    suffix = sample("down", 101, 700)
    docs_df = documents(spark, [(1, prefix + suffix)])
    (row,) = identify_languages(docs_df, model, byte_labels=True).collect()
    languages = np.array(model.languages)[list(row.byte_labels)]
    assert len(languages) == len(prefix + suffix)
    assert np.mean(languages[: len(prefix)] == "up") > 0.95
    assert np.mean(languages[len(prefix) :] == "down") > 0.95
    assert row.lang_pred == "down" and row.score == pytest.approx(0.7, abs=0.05)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*edge_case_rows(), (60, "12 + 34 🙂")]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert "Exchange" not in get_physical_plan(predictions_df) and model.languages == (
        "down",
        "up",
    )
    for (doc_id, text), row in zip(rows, predictions_df.collect(), strict=True):
        assert row.doc_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)


def test_training_is_independent_of_partitioning(labelled):
    model_a, model_b = (
        fit_language_model(labelled.repartition(n), most_examples=20, n_steps=3)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "text")])
    assert collect_rows(identify_languages(docs_df, empty_model)) == [(1, "und", 0.0)]
    assert identify_languages(documents(spark, []), model).isEmpty()
