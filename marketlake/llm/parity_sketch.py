"""Parity sketches of a document's word shingles.

A sketch is a sparse vector of 2**64 bits, stored as the indices of its set bits. Each shingle flips
the bit indexed by its hash. A shingle shared by two documents flips the same bit in both sketches,
so their Hamming distance never exceeds the size of the symmetric difference of the shingle sets.
This bound still holds after XOR-folding the sketches to fewer bits.

Similar sets differ in few shingles, so their sketches differ in few segments. By the pigeonhole
principle, if at most k segments differ, any k + 1 segments include one that matches exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from marketlake.llm.arrays import run_starts

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Very small sets share one band with a high segment count. With fewer segments, many would have too
# few non-empty segments to rule out an empty match, and would all become candidates for each other.
_LOWEST_BAND, _LOWEST_BAND_PART_BITS = 2, 20


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: a Jaccard index of at least `threshold` over `width`-word shingles."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> Similarity:
        # Below 0.7, sets may differ in as many segments as they fill, so every pair is a candidate.
        if not 0.7 <= threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must lie from 0.7 to 1, and a shingle needs a word"
            )
        return cls(width, Fraction(threshold).limit_denominator(10**6))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the word shingles, splitting on ASCII whitespace and lowercasing only A-Z."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def sketch_and_size(self, text: bytes) -> tuple[np.ndarray, int]:
        """Return the sorted indices of the set bits and the exact count of distinct shingles."""
        hashes = self._hashes(text)
        sketch = hashes.take(run_starts(hashes))
        # Duplicate hashes almost always mean duplicate shingles; recount to rule out collisions.
        return sketch, (
            len(hashes) if len(sketch) == len(hashes) else len(self.shingles(text))
        )

    def _hashes(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        shingle_hashes = word_hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes ^= word_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes.sort()
        return shingle_hashes

    def pair_allowance(self, total_size):
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def allowance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def signatures(self, sketch: np.ndarray, size: int) -> list[np.ndarray]:
        """Return one 64-bit signature per non-empty sketch segment for each of a set's size bands.

        Band `b` covers sizes up to `4**b` and splits sketches into that many segments. Pairs are
        matched in the smaller set's band, so a set near the lower bound also joins the band below.
        """
        if not size:
            return []
        min_band = _band(math.ceil(size * self.threshold))
        max_band = _band(size)
        return [
            self._band_signatures(sketch, size, band)
            for band in range(min_band, max_band + 1)
        ]

    def _band_signatures(self, sketch: np.ndarray, size: int, band: int) -> np.ndarray:
        segment_bits = 2 * band if band > _LOWEST_BAND else _LOWEST_BAND_PART_BITS
        segment_hashes = np.bitwise_xor.reduceat(
            sketch, run_starts(sketch >> (64 - segment_bits))
        )
        if len(segment_hashes) <= self.allowance(size):
            # The matching segment may be empty, in which case both sets emit this sentinel.
            segment_hashes = np.append(segment_hashes, np.uint64(0))
        return (segment_hashes + np.uint64(band)) * _HASH_MULTIPLIER


def jaccard_index(left: set, right: set) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(intersection_size, len(left) + len(right) - intersection_size)


def fold(sketches: list[np.ndarray], num_bits: int) -> np.ndarray:
    """XOR-fold each sketch to `num_bits` bits (a multiple of 64), as one row of uint64 words."""
    folded = np.zeros((len(sketches), num_bits // 64), np.uint64)
    for words, sketch in zip(folded, sketches):
        positions = sketch % num_bits
        np.bitwise_xor.at(
            words, (positions >> 6).astype(np.intp), np.uint64(1) << (positions & 63)
        )
    return folded


def hamming_distances(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.bitwise_count(candidates ^ query).sum(axis=1, dtype=np.int64)


def _band(size: int) -> int:
    return max(_LOWEST_BAND, ((size - 1).bit_length() + 1) // 2)
