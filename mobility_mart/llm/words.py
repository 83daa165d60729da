"""Split batches of texts into dictionary-encoded word arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mobility_mart.llm.blocks import as_strings, byte_lengths

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    owners: np.ndarray
    """Index of each word's source text."""
    codes: np.ndarray
    """Index of each word in ``vocabulary``."""
    vocabulary: pa.BinaryArray
    counts: np.ndarray
    """Word count of each text."""


def split_words(texts: pa.Array) -> Words:
    """Split each text into words matching ``WORD_PATTERN``."""
    tokens = pc.ascii_split_whitespace(as_strings(texts))
    is_word = byte_lengths(tokens.flatten()) > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    return Words(
        text_indices,
        codes,
        words.dictionary,
        np.bincount(text_indices, minlength=len(texts)),
    )


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of codes, giving each distinct pair a unique zero-based id."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
