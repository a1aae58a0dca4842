"""Binary vector encoding and multi-index hashing within a single shard."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from beatwatch.llm.words import concat_ranges

ROTATION_STEPS = 30
MIN_SUBSTRING_BITS, MAX_SUBSTRING_BITS = 4, 16


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as the sign bits of its `projection` after centring."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, bits: int, seed: int) -> BinaryEncoder:
        """Fit by iterative quantisation (Gong and Lazebnik, 2011): rotate the principal axes until
        the sample lies close to the vertices of the hypercube. If there are more bits than axes,
        the axes are embedded in the higher-dimensional space.
        """
        centre = sample.mean(axis=0)
        axes = np.linalg.eigh((sample - centre).T @ (sample - centre)).eigenvectors[
            :, -bits:
        ]
        projected = (sample - centre) @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(axes.shape[1], bits))
        )
        for _ in range(ROTATION_STEPS):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )


class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012), with a hash table per code substring.

    If the substring radii, each plus one, sum to more than `radius`, any code within `radius` of a
    query has at least one substring within that substring's radius. Probing those buckets therefore
    finds every match.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        bits = 64 * codes.shape[1]
        width = min(
            max(len(codes).bit_length() - 1, MIN_SUBSTRING_BITS), MAX_SUBSTRING_BITS
        )
        substrings = np.array_split(np.arange(bits), math.ceil(bits / width))
        self.codes, self.radius = codes, radius
        self.first_bits = [substring[0] for substring in substrings]
        self.place_values = np.concatenate(
            [1 << np.arange(len(part)) for part in substrings]
        )
        self.table_starts = np.arange(len(substrings)) << width

        buckets = self._buckets(codes).ravel()
        self.members = np.argsort(buckets) // len(substrings)
        self.sizes = np.bincount(buckets, minlength=len(substrings) << width)
        self.starts = np.cumsum(self.sizes) - self.sizes

        flip_masks = [
            np.flatnonzero(
                np.bitwise_count(np.arange(1 << len(part))) < len(radius_share)
            )
            for part, radius_share in zip(
                substrings,
                np.array_split(np.arange(radius + 1), len(substrings)),
                strict=True,
            )
        ]
        self.flips = np.concatenate(flip_masks)
        self.flips_per_table = [len(masks) for masks in flip_masks]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance `radius` of `code`."""
        probes = (
            np.repeat(self._buckets(code[None])[0], self.flips_per_table) ^ self.flips
        )
        is_candidate = np.zeros(len(self.codes), bool)
        is_candidate[
            self.members[concat_ranges(self.starts[probes], self.sizes[probes])]
        ] = True
        indices = np.flatnonzero(is_candidate)
        return indices[hamming_distances(self.codes[indices], code) <= self.radius]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        values = np.unpackbits(codes.view(np.uint8), axis=1) * self.place_values.astype(
            np.uint16
        )
        return (
            np.add.reduceat(values, self.first_bits, axis=1, dtype=np.uint16)
            + self.table_starts
        )


def hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `code` to each of `codes`."""
    return np.bitwise_count(codes ^ code).sum(axis=1)


def find_k_nearest(
    vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and float64 distances of the `k` nearest vectors, ties in row order."""
    distances = np.sqrt(np.square(vectors - query.astype(float)).sum(axis=1))
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
