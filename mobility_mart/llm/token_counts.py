"""Exact token counts for documents too long to tokenize in a single call.

A tokenizer needs a few hundred bytes of memory per input character, so long texts are encoded in
overlapping chunks. Chunks are joined at a *splice point*: an offset where both chunks start a
pre-token, and which truncating the left chunk cannot have shifted.

Splicing is exact because the pre-tokenizer is a stateless left-to-right scan and no token crosses
a pre-token boundary. The left chunk is therefore correct from the previous splice point to this
one, and from here the right chunk is scanned exactly as the full text would be.

Single-chunk texts need no splice points or offsets. They are split at word ends, which no
pre-token crosses, and each distinct word is encoded once.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from mobility_mart.llm.blocks import (
    lengths_to_offsets,
    byte_lengths,
    map_text_batches,
    get_bytes_and_offsets,
)
from mobility_mart.llm.memo import WordCache

# Truncation can shift the last two pre-token starts ("'r|e", a run of spaces). Add one for margin.
_UNSETTLED_STARTS = 3
# No pre-token spans a visible character followed by whitespace, or a letter followed by "." or ",".
_WORD_END = re.compile(r"(?<=\S)(?=[ \n])|(?<=[a-z])(?=[.,])")
# A space and a run of Latin or Cyrillic letters form one pre-token in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]*")
# Byte-level models map bytes with no visible Latin-1 character to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    byte: n for n, byte in enumerate([*range(33), *range(127, 161), 173], 0x100)
}
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


class TokenCount(NamedTuple):
    """Counts of a text's tokens, splices, and overlaps widened for lack of a splice point."""

    n_tokens: int
    n_splices: int = 0
    n_widenings: int = 0


class _EncodedChunk(NamedTuple):
    """An encoded chunk of text. Offsets are character positions in the full text."""

    start: int
    end: int
    encoding: Encoding

    def pre_token_start(self, offset: int, lookback: int = 0) -> int:
        """Return the start of the pre-token ``lookback`` positions before the one at ``offset``."""
        word_index = self.encoding.char_to_word(max(0, offset - self.start))
        return (
            self.start + self.encoding.word_to_chars(max(0, word_index - lookback))[0]
        )

    def tokens_before(self, offset: int) -> int:
        return self.encoding.char_to_token(offset - self.start)


class TokenCounter:
    """Token counter backed by a ``tokenizers`` file, which only the constructing process reads."""

    def __init__(
        self, tokenizer_path: str, chunk_chars: int = 16_384, overlap_chars: int = 128
    ):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("The overlap must be positive and shorter than a chunk")
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        # A post-processor adds no tokens here, but it may trim the offsets.
        overrides = {"truncation": None, "padding": None, "post_processor": None}
        self._definition = json.dumps(config | overrides)
        self._memo: WordCache[bytes, int] = WordCache()
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self._longest_special = max(map(len, special_tokens), default=0)
        self._has_special_words = any(map(_PLAIN_WORD.fullmatch, special_tokens))

    def describe(self, texts: pa.Array) -> dict:
        """Return ``n_bytes`` and the ``TokenCount`` fields for each text."""
        n_bytes = byte_lengths(texts)
        is_short = n_bytes <= self._chunk_chars
        counts = np.zeros((len(texts), len(TokenCount._fields)), np.int64)
        counts[is_short, 0] = self._count_lone_chunks(texts.filter(is_short))
        for row in np.flatnonzero(~is_short):
            counts[row] = self.count(texts[row].as_py().decode(errors="replace"))
        return {"n_bytes": n_bytes, **dict(zip(TokenCount._fields, counts.T))}

    def count(self, text: str) -> TokenCount:
        """Count a text's tokens, widening overlaps on both sides until a splice point is found."""
        if not text:
            return TokenCount(0)
        n_tokens = n_splices = n_widenings = splice_point = 0
        overlap = self._overlap_chars
        left = self._encode(text, 0, self._chunk_chars)
        while left.end < len(text):
            right = self._encode(
                text,
                max(splice_point, left.end - overlap),
                left.end + self._chunk_chars,
            )
            # Truncation may have split a special token and shifted the pre-token starts before it.
            stable_start = left.pre_token_start(
                left.end - self._longest_special - 1, _UNSETTLED_STARTS
            )
            if (
                stable_start > right.start
                and right.pre_token_start(stable_start) == stable_start
            ):
                n_tokens += left.tokens_before(stable_start) - left.tokens_before(
                    splice_point
                )
                left = right
                splice_point = stable_start
                overlap = self._overlap_chars
                n_splices += 1
            else:
                overlap *= 4
                left = self._encode(text, splice_point, left.end + overlap // 2)
                n_widenings += 1
        n_tokens += len(left.encoding) - left.tokens_before(splice_point)
        return TokenCount(n_tokens, n_splices, n_widenings)

    def _count_lone_chunks(self, texts: pa.Array) -> np.ndarray:
        words, text_offsets = _split_at_word_ends(texts)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        get_count = self._memo.covering(vocabulary, self._count_words)
        n_tokens = np.fromiter(map(get_count, vocabulary), np.int64)[
            encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(n_tokens)[text_offsets])

    def _count_words(self, words: list[bytes]) -> Iterator[int]:
        """Yield the token count of each word.

        Words that form a single pre-token go directly to the model, at a third of the cost.
        """
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            text = word.decode(errors="replace")
            if _PLAIN_WORD.fullmatch(text) and not self._has_special_words:
                yield len(
                    tokenize(word.decode("latin-1").translate(_BYTE_TO_CODEPOINT))
                )
            else:
                yield len(self._tokenizer.encode(text, add_special_tokens=False))

    def _encode(self, text: str, start: int, end: int) -> _EncodedChunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        return _EncodedChunk(start, end, encoding)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, **chunk_options
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match encoding the full text with the byte-level ``tokenizers`` file, without added
    tokens, truncation or padding. Special tokens in the text count as one token each. The chunk
    and overlap sizes in ``chunk_options`` affect only ``n_splices`` and ``n_widenings``.

    Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Null and duplicate ids
    pass through, other columns are ignored, and empty input returns no rows. No shuffle is needed.
    """
    counter = TokenCounter(tokenizer_path, **chunk_options)
    schema = "n_bytes long, n_tokens long, n_splices long, n_widenings long"
    return map_text_batches(docs, ["doc_id"], counter.describe, schema).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_splices",
        "n_widenings",
    )


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including leading whitespace, and each text's offsets into that array."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    word_ends = np.flatnonzero(is_separator[1:] & (data[:-1] > ord(" "))) + 1
    last_two_bytes = data[word_ends - 2].astype(np.int32) << 8 | data[word_ends - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends] = ~np.isin(last_two_bytes, _UNICODE_SPACE_SUFFIXES)
    punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_offsets] = (data[punct_offsets - 1] >= ord("a")) & (
        data[punct_offsets - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)


def _validate_tokenizer_config(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_options = ("lstrip", "rstrip", "single_word")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(_WORD_END.search(token["content"]) for token in config["added_tokens"])
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    ):
        raise ValueError(
            "Seams are proven only for byte-level tokenizers that keep text as it is"
        )
