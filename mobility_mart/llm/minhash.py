"""Shingle sets, MinHash sketches, and similarity checks for candidate pairs."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from mobility_mart.llm.binomial import binomial_cdf
from mobility_mart.llm.blocks import lengths_to_offsets, lower_ascii
from mobility_mart.llm.words import Words, pair_codes, split_words

_BAND_ROWS = 5
_MIN_BITMAP_BITS = 2048
# 2**64 divided by the golden ratio: an odd number whose bits are well mixed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHash:
    """MinHash LSH for finding word shingle sets with Jaccard similarity of at least ``threshold``.

    The number of bands and the minimum signature agreement are derived from ``miss_rate``, the
    false negative rate of each of those two stages for a pair exactly at the threshold. The rate
    falls steeply for more similar pairs.
    """

    def __init__(
        self, shingle_words: int, threshold: float, miss_rate: float, seed: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
            raise ValueError(
                "Need shingle_words >= 1, 0 < threshold <= 1 and 0 < miss_rate < 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        band_miss_rate = max(1 - threshold**_BAND_ROWS, miss_rate)
        self.n_bands = math.ceil(math.log(miss_rate, band_miss_rate))
        self.n_hashes = self.n_bands * _BAND_ROWS
        self.least_agreement = next(
            n_matches
            for n_matches in range(self.n_hashes + 1)
            if binomial_cdf(n_matches, self.n_hashes, threshold) > miss_rate
        )
        rng = np.random.default_rng(seed)
        self._coefficients = rng.integers(0, 2**64, (self.n_hashes, 2), dtype=np.uint64)

    def locate(self, texts: pa.Array) -> dict:
        """Return each shingle set's size, full-set digest and LSH bucket for each band."""
        sets = self._hashed_sets(texts)
        bands = self._minima(sets).reshape(len(sets), self.n_bands, _BAND_ROWS)
        band_indices = np.arange(self.n_bands, dtype=np.uint64)
        buckets = reduce(_mix_hash, bands.transpose(2, 0, 1), band_indices).view(
            np.int64
        )
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "buckets": list(buckets),
        }

    def sketch(self, texts: pa.Array) -> dict:
        """Return each set's size, signature (low byte of each MinHash value) and parity bitmap."""
        sets = self._hashed_sets(texts)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "signature": [row.tobytes() for row in self._minima(sets).astype(np.uint8)],
            "bitmap": [_parity_bitmap(shingles) for shingles in sets],
        }

    def most_differences(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference allowed, given the sum of the two set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)

    def confirm(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Check whether each text pair meets the threshold, using full, unhashed shingle sets."""
        words = split_words(lower_ascii(pa.concat_arrays([left, right])))
        sets = self._sets(
            words, reduce(pair_codes, self._shingle_parts(words, words.codes + 1))
        )
        return [
            len(np.setxor1d(left_set, right_set, assume_unique=True))
            <= self.most_differences(len(left_set) + len(right_set))
            for left_set, right_set in zip(sets[: len(left)], sets[len(left) :])
        ]

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(lower_ascii(texts))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        return self._sets(
            words, reduce(_mix_hash, self._shingle_parts(words, hashes[words.codes]))
        )

    def _shingle_counts(self, words: Words) -> np.ndarray:
        return np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )

    def _shingle_parts(self, words: Words, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the values of all shingles at each word position, zero-padding short texts."""
        counts = self._shingle_counts(words)
        word_offsets = lengths_to_offsets(words.counts)
        starts = np.arange(counts.sum()) + np.repeat(
            (word_offsets - lengths_to_offsets(counts))[:-1], counts
        )
        ends = np.repeat(word_offsets[1:], counts)
        for position in range(self.shingle_words):
            yield values.take(starts + position, mode="clip") * (
                starts + position < ends
            )

    def _sets(self, words: Words, shingles: np.ndarray) -> list[np.ndarray]:
        offsets = lengths_to_offsets(self._shingle_counts(words))
        return [_sorted_unique(shingles[start:end]) for start, end in pairwise(offsets)]

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each multiply-add-shift hash, or 0 for an empty set."""
        sizes = np.array([len(shingles) for shingles in sets])
        nonempty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[nonempty]
        keys = np.concatenate(sets) >> 32
        hashed = np.empty_like(keys)
        minima = np.zeros((len(sets), self.n_hashes), np.uint64)
        for column, (multiplier, offset) in enumerate(self._coefficients):
            np.multiply(keys, multiplier, out=hashed)
            hashed += offset
            minima[nonempty, column] = np.minimum.reduceat(hashed, starts)
        return minima >> 32


def least_differences(one: bytes, other: bytes) -> int:
    """Return a guaranteed lower bound on two sets' symmetric difference from their parity bitmaps.

    Shared shingles flip the same bit in both bitmaps and cancel out. A wider bitmap is XOR-folded
    to the width of the narrower one.
    """
    width = min(len(one), len(other))
    concatenated = one + other
    diff_bits = 0
    for start in range(0, len(concatenated), width):
        diff_bits ^= int.from_bytes(concatenated[start : start + width])
    return diff_bits.bit_count()


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    n_bits = max(_MIN_BITMAP_BITS, 2 << len(shingles).bit_length())
    counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    mixed = (state * _HASH_MULTIPLIER + value) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
