"""Assign blocks from multiple sources to shards, equivalent to a uniform shuffle of all blocks.

The root of a binary tree holds every source's block quota. Each node allocates a multivariate
hypergeometric sample of its blocks to the left half of its shards and the remainder to the right
half, so both quotas and shard sizes are met exactly. Sampling is seeded per node, so each shard
computes its allocation independently by descending from the root, and retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from beatwatch.llm.words import concat_ranges, splitmix64

FEISTEL_ROUNDS = 4


def deal_blocks(
    batches: Iterable[pa.RecordBatch], quotas: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `source_no` and `block` of every block assigned to each shard `id`."""
    for batch in batches:
        for shard_id in batch["id"].to_pylist():
            offsets, counts = allocate_shard_blocks(quotas, shards, shard_id, seed)
            sources = np.repeat(np.arange(len(quotas)), counts)
            blocks = permute_indices(
                concat_ranges(offsets, counts),
                quotas[sources],
                splitmix64(sources, seed),
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(blocks), shard_id),
                    "source_no": sources,
                    "block": blocks,
                }
            )


def allocate_shard_blocks(
    quotas: np.ndarray, shards: int, shard_id: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards and to this shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_quotas = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_capacity
        )
        if shard_id < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. Bernoulli sampling followed by a random
    correction of the small surplus or shortfall is also exact, and works at any size.
    """
    sampled = rng.binomial(counts, sample_size / max(int(counts.sum()), 1))
    surplus = int(sampled.sum()) - sample_size
    pool = sampled if surplus > 0 else counts - sampled
    indices = rng.choice(int(pool.sum()), abs(surplus), replace=False)
    categories = np.searchsorted(np.cumsum(pool), indices, "right")
    return sampled - np.sign(surplus) * np.bincount(categories, minlength=len(counts))


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of [0, size), without a lookup table.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while pending.size:
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(right ^ keys[pending], round_idx) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].view(np.int64) >= sizes[pending]]
    return values.view(np.int64)
