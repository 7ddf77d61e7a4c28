"""Shingling, b-bit MinHash signatures, and multi-index hashing for Hamming distance search.

Signatures follow Li and König, "b-Bit Minwise Hashing" (WWW 2010), and the index follows Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
"""

import math
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from earshot.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)

# Keep 16 bits of each MinHash value to avoid index key collisions, even across billions of unrelated documents.
SIGNATURE_DTYPE = np.dtype(np.uint16)

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles. ``offsets`` marks the boundaries between texts."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's ``width``-word shingles after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        np.arange(len(words.ids)) + offsets_to_row_indices(words.offsets) * width
    ] = hash_strings(words.vocabulary)[words.ids]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat((padded_offsets - offsets)[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = hashes * HASH_MULTIPLIER + padded[i:][starts]

    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all pairs of ``length``-symbol signatures within Hamming distance ``radius``.

    The radius is the smallest value whose false negative rate is at most ``miss`` for a pair at exactly the
    Jaccard ``similarity`` threshold; the rate is much lower for more similar pairs. Signatures are split into
    enough chunks that, by the pigeonhole principle, any pair within the radius has a chunk with at most
    ``chunk_errors`` mismatches. Each chunk produces one key for every way of omitting that many positions,
    so two signatures within the radius always share a key.
    """

    similarity: float = 0.8
    length: int = 96
    chunk_errors: int = 1
    miss: float = 1e-5
    seed: int = 42
    radius: int = field(init=False)

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or not 0 < self.length < 256
            or self.chunk_errors < 0
        ):
            raise ValueError(
                "similarity must be in (0, 1], length from 1 to 255 and chunk_errors not negative"
            )
        n, p_match = self.length, self.similarity
        distance_pmf = [
            math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k)
            for k in range(n + 1)
        ]
        object.__setattr__(
            self,
            "radius",
            next(r for r in range(n + 1) if sum(distance_pmf[r + 1 :]) <= self.miss),
        )
        if min(map(len, self.chunks())) <= self.chunk_errors:
            raise ValueError(
                f"a radius of {self.radius} leaves nothing of {n} symbols to look up"
            )

    def accepts(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * intersection_size >= numerator * union_size

    def chunks(self) -> list[range]:
        """Split the signature positions into chunks of roughly equal length."""
        n_chunks = self.radius // (self.chunk_errors + 1) + 1
        return [
            range(start, end)
            for start, end in pairwise(
                self.length * i // n_chunks for i in range(n_chunks + 1)
            )
        ]

    def sign(self, shingles: ShingleSets) -> np.ndarray:
        """Return one MinHash signature per shingle set. Empty sets get an all-zero placeholder."""
        multipliers = (
            np.random.default_rng(self.seed).integers(0, 2**32, self.length, np.uint32)
            | 1
        )
        high_bits = (shingles.hashes >> 32).astype(np.uint32)
        nonempty_rows = np.flatnonzero(shingles.sizes)
        starts = shingles.offsets[nonempty_rows]
        minhashes = np.array(
            [
                np.minimum.reduceat(high_bits * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(shingles.sizes), self.length), SIGNATURE_DTYPE)
        signatures[nonempty_rows] = minhashes.T.astype(SIGNATURE_DTYPE)
        return signatures

    def keys(self, signature_col: str) -> Column:
        """Return the array of index keys for a binary signature column."""
        symbol_bytes = SIGNATURE_DTYPE.itemsize
        key_exprs = []
        for chunk in self.chunks():
            for omitted in combinations(chunk, self.chunk_errors):
                spans = [
                    (low + 1, high)
                    for low, high in pairwise([chunk.start - 1, *omitted, chunk.stop])
                ]
                substrings = [
                    f"substring({signature_col}, {low * symbol_bytes + 1}, {(high - low) * symbol_bytes})"
                    for low, high in spans
                ]
                key_exprs.append(f"xxhash64({len(key_exprs)}, {', '.join(substrings)})")
        return expr(f"array({', '.join(key_exprs)})")
