"""Byte-level BPE over a vocabulary of ranked byte strings, implemented with SentencePiece.

SentencePiece merges characters in descending score order, so each byte is mapped to one character,
each token becomes a piece scored by its negated rank, and normalization is disabled.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from mobility_mart.llm.blocks import map_text_batches, get_bytes_and_offsets
from mobility_mart.llm.memo import WordCache

# Pre-tokenization regex used by public byte-level vocabularies. Merges never span pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}


class ByteBpe:
    """Byte-level BPE tokenizer for batches of texts. Token ids are little-endian uint32."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("Ranks must count up from 0 without gaps or repeats")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte needs a rank")
        self.model = _serialize_model_proto(
            [_to_piece(token) for token in sorted(ranks, key=ranks.get)]
        )
        self._splitter = regex.compile(pattern)
        self._memo: WordCache[str, bytes] = WordCache()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> dict:
        """Tokenize each text and return its ``n_tokens`` and packed ``token_ids``."""
        split = [
            self._splitter.findall(t.decode(errors="replace"))
            for t in texts.to_pylist()
        ]
        lookup_ids = self._memo.covering(chain.from_iterable(split), self._merge)
        packed = [b"".join(map(lookup_ids, pre_tokens)) for pre_tokens in split]
        return {
            "n_tokens": [len(ids) // 4 for ids in packed],
            "token_ids": pa.array(packed),
        }

    def decode(self, token_ids: pa.Array) -> dict:
        """Return the ``decoded`` bytes for each sequence of packed token ids."""
        packed, id_offsets = get_bytes_and_offsets(token_ids)
        data, token_offsets = get_bytes_and_offsets(
            self._tokens.take(packed.view("<u4"))
        )
        spans = pairwise(token_offsets[id_offsets // 4])
        return {"decoded": [data[start:end].tobytes() for start, end in spans]}

    def round_trip(self, texts: pa.Array) -> dict:
        """Encode and then decode the texts, returning the output of both steps."""
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])

    def _merge(self, pre_tokens: list[str]) -> Iterator[bytes]:
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for piece, ids in zip(pieces, self._processor.encode(pieces, num_threads=1)):
            # Emit an in-vocabulary pre-token as a single token, even if no merges produce it.
            if len(ids) > 1 and piece in self._ranks:
                ids = [self._ranks[piece]]
            yield struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(rank): rank
            for rank in range(self._processor.unk_id())
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [p.translate(_CODEPOINT_TO_BYTE).encode("latin-1") for p in self._ranks]
        )


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``token_ids`` packed for training.

    Texts are encoded without truncation, special tokens or a shuffle. Null text is treated as
    empty, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate ids pass through, other
    columns are ignored, and empty input returns no rows.
    """
    return map_text_batches(
        docs, ["doc_id"], tokenizer.encode, "n_tokens long, token_ids binary"
    )


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes for each row. Null ``token_ids`` decode as empty."""
    return map_text_batches(
        encoded, ["doc_id"], tokenizer.decode, "decoded binary", "token_ids"
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return the ``encode`` and ``decode`` columns in one pass, to verify lossless encoding."""
    schema = "n_tokens long, token_ids binary, decoded binary"
    return map_text_batches(docs, ["doc_id"], tokenizer.round_trip, schema)


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _serialize_model_proto(pieces: list[str]) -> bytes:
    """Serialize a SentencePiece ``ModelProto`` in protobuf wire format, with ranks as piece ids."""
    # SentencePiece: 1 piece, 2 score, 3 type (2: unknown; every model requires one such piece).
    entries = [
        _encode_field(1, p.encode()) + _encode_field(2, -float(rank))
        for rank, p in enumerate(pieces)
    ]
    entries.append(_encode_field(1, b"<unk>") + _encode_field(3, 2))
    # TrainerSpec: 3 model_type (2: BPE).
    trainer = _encode_field(3, 2)
    # NormalizerSpec: 1 name, 3 add_dummy_prefix, 4 remove_extra_whitespaces, 5 escape_whitespaces.
    normalizer = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    # ModelProto: 1 pieces, 2 trainer_spec, 3 normalizer_spec.
    return (
        b"".join(_encode_field(1, e) for e in entries)
        + _encode_field(2, trainer)
        + _encode_field(3, normalizer)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
