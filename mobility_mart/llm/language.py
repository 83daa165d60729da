"""Language identification using a recurrent network that classifies every byte of a text.

Texts are split into consecutive windows, which keeps memory use low at any length and allows
batched inference. The per-byte probabilities are then averaged over each text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.blocks import (
    lengths_to_offsets,
    map_text_batches,
    get_bytes_and_offsets,
    lower_ascii,
    to_utf8_bytes,
)
from mobility_mart.llm.gru import PADDING, Network, predict_probabilities, train

UNDETERMINED = "und"
# Per-byte labels are stored as uint8.
MAX_LANGUAGES = 256

_WINDOW_BYTES = 64
# Sized so that a batch's hidden states fit in the CPU cache.
_WINDOWS_PER_BATCH = 512
_EXCERPT_BYTES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier network and its languages in ascending order."""

    languages: tuple[str, ...]
    network: Network | None

    def read(self, texts: pa.Array, byte_labels: bool = False) -> dict:
        """Return each text's mean ``probabilities`` by language and, optionally, ``byte_labels``."""
        windows, text_indices, lengths = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        labels = np.empty(windows.shape[::-1], np.uint8)
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            probabilities = predict_probabilities(self.network, windows[:, batch])
            if byte_labels:
                labels[batch] = probabilities.argmax(axis=0).T
            probabilities *= windows[:, batch] != PADDING
            np.add.at(totals, text_indices[batch], probabilities.sum(axis=1).T)
        columns = {
            "probabilities": list(
                totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)
            )
        }
        if byte_labels:
            labels_by_text = np.split(
                labels[windows.T != PADDING], np.cumsum(lengths)[:-1]
            )
            columns["byte_labels"] = [
                text_labels.tobytes() for text_labels in labels_by_text
            ]
        return columns


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    most_examples: int = 8000,
    n_units: int = 16,
    n_steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a sample of at most ``most_examples`` rows.

    The sample is balanced across languages, and each sampled text contributes a 1 KB excerpt from
    a random offset. Rows with a null language or no letters are skipped; if none remain, the model
    has no languages. The result is independent of row order and partitioning.
    """
    examples = _sample_training_examples(
        labelled_docs.select("text", "lang"), most_examples, seed
    )
    if not examples:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in examples})
    label_ids = np.array([languages.index(row.lang) for row in examples])
    windows, text_indices, _ = _split_into_windows(
        pa.array([bytes(row.excerpt) for row in examples])
    )
    network = train(
        windows, label_ids[text_indices], n_units=n_units, n_steps=n_steps, seed=seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, byte_labels: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its mean-pooled probability, ``score``, for each row.

    With ``byte_labels``, a binary column of that name holds each UTF-8 byte's language as an index
    into ``model.languages``, for segmenting mixed-language texts. No shuffle is needed.

    Ties resolve to the first language. Texts that are null or have no letters get ``und`` with a
    score of 0, as do all texts if the model has no languages. Long texts are not truncated. Null
    and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    extra_columns = ["byte_labels"] if byte_labels else []
    language, score = F.lit(UNDETERMINED), F.lit(0.0)
    if model.languages:
        schema = ", ".join(
            [
                "probabilities array<double>",
                *[f"{name} binary" for name in extra_columns],
            ]
        )
        passthrough = ["doc_id", _has_letter().alias("readable")]
        scored = map_text_batches(
            docs, passthrough, partial(model.read, byte_labels=byte_labels), schema
        )
        top_score = F.array_max("probabilities")
        top_language = F.lit(list(model.languages))[
            F.array_position("probabilities", top_score) - 1
        ]
        language = F.when(F.col("readable"), top_language).otherwise(language)
        score = F.when(F.col("readable"), top_score).otherwise(score)
    else:
        scored = docs.select("doc_id", F.lit(None).cast("binary").alias("byte_labels"))
    return scored.select(
        "doc_id", language.alias("lang_pred"), score.alias("score"), *extra_columns
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_training_examples(
    labelled_docs: DataFrame, most_examples: int, seed: int
) -> list:
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    counts = valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can learn {MAX_LANGUAGES} languages at most")
    if not counts:
        return []
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)
    n_rows = F.create_map(*[F.lit(value) for row in counts for value in row])[
        F.col("lang")
    ]
    start = sample_hash % F.greatest(
        F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1)
    )
    candidates = valid_docs.select(
        # Approximate rank of the row in a random ordering of its language's rows.
        (sample_hash / 2**53 * n_rows).alias("place"),
        "lang",
        F.substring(to_utf8_bytes(), start.cast("int") + 1, _EXCERPT_BYTES).alias(
            "excerpt"
        ),
    )
    sampled = candidates.filter(F.col("place") < most_examples / len(counts)).distinct()
    return sampled.orderBy(*candidates.columns).take(most_examples)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded bytes as (time, window), each window's text index, and the text lengths."""
    data, offsets = get_bytes_and_offsets(lower_ascii(texts))
    lengths = np.diff(offsets)
    n_windows = -(-lengths // _WINDOW_BYTES)
    symbols = np.full(n_windows.sum() * _WINDOW_BYTES, PADDING, np.int16)
    for dst, src, length in zip(
        lengths_to_offsets(n_windows) * _WINDOW_BYTES, offsets, lengths
    ):
        symbols[dst : dst + length] = data[src : src + length]
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    return symbols.reshape(-1, _WINDOW_BYTES).T, text_indices, lengths
