"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit is labelled with a non-zero binary vector of length `radius + 1`. Each such vector defines
a mask of the bits whose labels have an odd dot product with it. Any `radius` labels are orthogonal
to some vector, whose mask excludes their bits, so every pair within the radius shares a bucket.

Oversized buckets are neither truncated nor compared pairwise. Their members can differ only in the
free bits (those the mask excludes), so they are rebucketed on those until all buckets are small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.frames import union_by_name
from beatwatch.operators.joins import join_lookup
from beatwatch.workspace import checkpoint

MAX_RADIUS = 7
MAX_BUCKET_MEMBERS = 1024

_BUCKET_KEYS = ["free", "agreed"]


def build_covering_family(free_mask: int, radius: int) -> list[int]:
    """Build signed submasks of `free_mask` such that any `radius` of its bits share a submask."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [
        1 << pos if pos < 63 else -(1 << 63)
        for pos in range(64)
        if free_mask >> pos & 1
    ]
    labelled_bits = list(zip(bits, cycle(vectors)))
    submasks = {
        sum(
            bit for bit, label in labelled_bits if (label & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    }
    return sorted(submasks)


def find_near_duplicate_edges(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return edges (`source`, `target`) spanning the connected components of distinct fingerprints.

    Two `fingerprint` values are adjacent if their Hamming distance is at most `radius`. Each bucket
    emits at most one edge per member.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS} bits")
    members_df, free_masks, bucket_dfs = (
        fingerprints_df.selectExpr("fingerprint", "-1L AS free"),
        {-1},
        [],
    )
    while free_masks:
        families = {
            free_mask: build_covering_family(free_mask, radius)
            for free_mask in free_masks
        }
        members_df = _assign_buckets(members_df, families)
        bucket_sizes_df = members_df.groupBy(_BUCKET_KEYS).count()
        oversized_df = checkpoint(
            bucket_sizes_df.filter(F.col("count") > max(MAX_BUCKET_MEMBERS, 2**radius))
        )
        if oversized_df.isEmpty():
            within_limit_df, free_masks = members_df, set()
        else:
            joined_df = join_lookup(members_df, oversized_df, _BUCKET_KEYS, "left")
            within_limit_df = joined_df.filter("count IS NULL")
            members_df = joined_df.filter("count IS NOT NULL")
            free_masks = {
                row.free for row in oversized_df.select("free").distinct().collect()
            }
        bucket_dfs.append(
            within_limit_df.groupBy(_BUCKET_KEYS).agg(
                F.collect_list("fingerprint").alias("members")
            )
        )

    candidates_df = (
        union_by_name(bucket_dfs)
        .filter("size(members) > 1")
        .select(F.sort_array("members"))
    )
    edges_df = candidates_df.mapInArrow(
        partial(_build_spanning_edges, radius=radius), "source bigint, target bigint"
    )
    return edges_df.distinct()


def _assign_buckets(members_df: DataFrame, families: dict[int, list[int]]) -> DataFrame:
    """Bucket each fingerprint by every `free` mask in its family and the other bits (`agreed`)."""
    entries = (
        f"{free_mask}L, array({'L, '.join(map(str, submasks))}L)"
        for free_mask, submasks in families.items()
    )
    exploded_df = members_df.selectExpr(
        "fingerprint", f"explode(map({', '.join(entries)})[free]) AS free"
    )
    # Deduplicate because different oversized buckets can produce the same free-bit mask.
    exploded_df = exploded_df if len(families) == 1 else exploded_df.distinct()
    return exploded_df.selectExpr("*", "fingerprint & ~free AS agreed")


def _build_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each bucket member to the root (first member) of its connected component."""
    for batch in batches:
        members = batch[0].flatten().to_numpy()
        buckets = np.split(members, np.cumsum(batch[0].value_lengths().to_numpy())[:-1])
        roots = np.concatenate(
            [bucket[_find_component_roots(bucket, radius)] for bucket in buckets]
        )
        is_non_root = members != roots
        yield pa.record_batch(
            {"source": members[is_non_root], "target": roots[is_non_root]}
        )


def _find_component_roots(bucket: np.ndarray, radius: int) -> np.ndarray:
    adjacency = np.bitwise_count((bucket[:, None] ^ bucket).view(np.uint64)) <= radius
    roots = np.arange(len(bucket))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots
