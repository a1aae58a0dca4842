"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

Each count is quantised to a logarithmic level, and its key is inserted once for every level up to
that one. A lookup probes levels 1, 2, 3 and so on until the first miss. A stored level is therefore
never underestimated, and is overestimated by n levels with a probability of about 130 ** -n.

All bits of an insertion are in the same 64-bit word, so a probe costs a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.llm.words import splitmix64
from beatwatch.operators.frames import repartition_and_group
from beatwatch.workspace import checkpoint

GROWTH = 1.5
MAX_LEVEL = 108
BYTES_PER_INSERTION = 1.75
SEGMENT_BYTES = 2**18

_SEGMENT_WORDS = SEGMENT_BYTES // 8
# An insertion sets up to eight bits: two for each of four 12-bit slices of its hash.
_ONE_BIT_MASKS = 1 << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()

# Estimated count per level: 0 for level 0, otherwise the midpoint of the level's count range.
_LEVEL_LOWER_BOUNDS = np.ceil(GROWTH ** np.arange(MAX_LEVEL + 1))
LEVEL_MIDPOINTS = np.concatenate(
    [[0], (_LEVEL_LOWER_BOUNDS[:-1] + _LEVEL_LOWER_BOUNDS[1:] - 1) / 2]
)


def count_to_level(count: Column) -> Column:
    """Convert a count to its logarithmic level. A count of 0 maps to level 0."""
    return F.when(count > 0, F.floor(F.log(GROWTH, count)) + 1).otherwise(0).cast("int")


def quantise_count(count: Column) -> Column:
    """Quantise a count to the midpoint of its level, matching the filter's estimate."""
    return F.get(F.lit(LEVEL_MIDPOINTS.tolist()), count_to_level(count))


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A broadcast bit array of equal-sized segments. All probes for a key use the same segment."""

    bits: Broadcast

    def levels(
        self, keys: np.ndarray, max_levels: np.ndarray | int = MAX_LEVEL
    ) -> np.ndarray:
        """Look up the level of each key, probing no higher than `max_levels`."""
        bits = self.bits.value
        max_levels = np.broadcast_to(max_levels, keys.shape)
        levels = np.zeros(len(keys), np.int16)
        level, active = 0, np.flatnonzero(max_levels)
        segment_offsets = keys % (len(bits) // _SEGMENT_WORDS) * _SEGMENT_WORDS
        while active.size:
            level += 1
            word_indices, masks = _probe_positions(keys[active], level)
            active = active[
                bits[segment_offsets[active] + word_indices] & masks == masks
            ]
            levels[active] = level
            active = active[max_levels[active] > level]
        return levels


def build_filter(entries: DataFrame, insertions: int) -> LogFrequencyFilter:
    """Build a filter of each bigint `key`'s `level`, sized for `insertions` (the sum of levels).

    Segments are built on the executors and fetched one partition at a time, so the driver holds
    only one copy of the bit array before broadcasting it.
    """
    n_segments = max(1, math.ceil(insertions * BYTES_PER_INSERTION / SEGMENT_BYTES))
    bucketed_df = entries.select(
        "key", "level", F.pmod("key", F.lit(n_segments)).alias("segment")
    )
    segments_df = repartition_and_group(bucketed_df, ["segment"]).applyInArrow(
        _build_segment, "segment bigint, bits binary"
    )
    bits = np.zeros((n_segments, _SEGMENT_WORDS), np.uint64)
    for segment, segment_bytes in checkpoint(segments_df).toLocalIterator():
        bits[segment] = np.frombuffer(segment_bytes, np.uint64)
    return LogFrequencyFilter(entries.sparkSession.sparkContext.broadcast(bits.ravel()))


def _build_segment(entries: pa.Table) -> pa.Table:
    keys = entries["key"].to_numpy()
    levels = entries["level"].to_numpy()
    bits = np.zeros(_SEGMENT_WORDS, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        np.bitwise_or.at(bits, *_probe_positions(keys[levels >= level], level))
    return pa.table({"segment": entries["segment"][:1], "bits": [bits.tobytes()]})


def _probe_positions(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its segment and its bitmask at the given level."""
    hashes = splitmix64(keys, level).view(np.int64)
    masks = _TWO_BIT_MASKS[hashes & 0xFFF]
    for shift in (12, 24, 36):
        masks |= _TWO_BIT_MASKS[hashes >> shift & 0xFFF]
    return hashes >> 48 & (_SEGMENT_WORDS - 1), masks
