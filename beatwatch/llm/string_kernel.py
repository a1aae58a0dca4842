"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for batches of words.

Two words are similar if they share subsequences, which need not be contiguous. A subsequence's
weight decays with each character it skips. Words are expanded into explicit subsequence features,
so a weighted sum of kernels can be precomputed as a single lookup table. Scoring a word is then
linear in its length, regardless of the number of terms in the sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatwatch.llm.words import slice_batch, concat_ranges, splitmix64

SLOT_BITS = 21
EXPANDED_BYTES = 8_000


class Expansion(NamedTuple):
    """A sparse matrix with a row per word and a hashed slot per subsequence."""

    rows: np.ndarray
    slots: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given `lengths` that skip at most `max_skips` characters.

    Each skipped character multiplies the subsequence's weight by `decay`.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_skips: int = 2
    decay: float = 0.7

    def expand(self, words: pa.Array) -> Expansion:
        """Return length-normalised subsequence features of each word, including boundary markers."""
        padded = [f" {word} " for word in words.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_indices = np.repeat(np.arange(len(padded)), [len(word) for word in padded])
        hashes = [
            (splitmix64(code_points, position) >> (64 - SLOT_BITS)).view(np.int64)
            for position in range(max(self.lengths))
        ]
        parts = []
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_skips), length - 1):
                starts = np.flatnonzero(
                    word_indices[: -offsets[-1]] == word_indices[offsets[-1] :]
                )
                slots = hashes[0][starts]
                for position, offset in enumerate(offsets, 1):
                    slots ^= hashes[position][offset:][starts]
                weight = self.decay ** (offsets[-1] + 1 - length)
                parts.append(
                    (word_indices[starts], slots, np.full(len(starts), weight))
                )
        rows, slots, weights = map(np.concatenate, zip(*parts, strict=True))
        return Expansion(
            rows, slots, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix: 0 if unrelated, about 1 if identical."""
        landmark_features = self.expand(landmarks)
        order = np.argsort(landmark_features.slots)
        slots = landmark_features.slots[order]
        kernel = np.zeros((len(words), len(landmarks)), np.float32)
        for chunk in slice_batch(words, EXPANDED_BYTES // 4):
            word_features = self.expand(words[chunk])
            match_starts = np.searchsorted(slots, word_features.slots)
            match_counts = (
                np.searchsorted(slots, word_features.slots, "right") - match_starts
            )
            matches = order[concat_ranges(match_starts, match_counts)]
            flat_indices = (
                np.repeat(word_features.rows, match_counts) * len(landmarks)
                + landmark_features.rows[matches]
            )
            products = (
                np.repeat(word_features.weights, match_counts)
                * landmark_features.weights[matches]
            )
            kernel[chunk].flat = np.bincount(flat_indices, products, kernel[chunk].size)
        return kernel

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Build the lookup table `apply` uses to compute `matrix(words, landmarks) @ coefficients`."""
        rows, slots, weights = self.expand(landmarks)
        table = np.zeros(2**SLOT_BITS, np.float32)
        np.add.at(table, slots, weights * coefficients[rows])
        return table

    def apply(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        """Compute each word's weighted sum of kernels from a lookup table built by `fold`."""
        sums = np.zeros(len(words))
        for chunk in slice_batch(words, EXPANDED_BYTES):
            rows, slots, weights = self.expand(words[chunk])
            sums[chunk] = np.bincount(rows, weights * table[slots], len(sums[chunk]))
        return sums
