"""Text quality signals: per-document counts and the ratios used by the quality rules."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility_mart.llm.blocks import (
    as_strings,
    byte_lengths,
    map_text_batches,
    get_bytes_and_offsets,
)
from mobility_mart.llm.words import Words, pair_codes, split_words

_WINDOW_WORDS = 8
# Byte values counted by each signal. Every byte but a UTF-8 continuation byte starts a character.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_exclamations": b"!",
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
    "n_stutters",
)

# The (numerator, denominator) columns of each rule's ratio. Higher ratios indicate lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "stutter": ("n_stutters", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
}


def compute_quality_signals(
    docs: DataFrame, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Return ``keep_cols`` and the ``COUNT_COLUMNS`` for each full text (all 0 for null text).

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 8-gram, and ``n_stutters`` counts words
    equal to the previous word.
    """
    return map_text_batches(
        docs,
        keep_cols,
        _count_signals,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def rule_ratio(rule: str) -> Column:
    """Return a rule's ratio, from 0 to 1, using the columns of ``compute_quality_signals``."""
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    # Make word codes unique to each document so that repeats never cross document boundaries.
    codes = pair_codes(words.owners, words.codes)
    per_word = {
        **_byte_counts(words),
        "n_stutters": np.diff(codes, prepend=-1) == 0,
        "n_repeat_words": _repeated_window_mask(codes),
    }
    totals = {
        name: np.bincount(words.owners, values, len(texts)).astype(np.int64)
        for name, values in per_word.items()
    }
    return {"n_words": words.counts, **totals, **_line_counts(texts)}


def _byte_counts(words: Words) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    counts = {}
    for name, byte_values in _COUNTED_BYTES.items():
        is_counted = np.bincount(list(byte_values), minlength=256)
        counts[name] = np.add.reduceat(is_counted.take(data), offsets[:-1])[words.codes]
    return counts


def _repeated_window_mask(codes: np.ndarray) -> np.ndarray:
    windows, width = codes, 1
    while width < _WINDOW_WORDS:
        windows = pair_codes(windows[:-width], windows[width:])
        width = 2 * width
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    mask = np.zeros(len(codes), bool)
    for offset in range(_WINDOW_WORDS):
        mask[starts + offset] = True
    return mask


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(as_strings(texts), "\n")
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines.flatten())) > 0
    doc_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    codes = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(doc_indices << 32 | codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
