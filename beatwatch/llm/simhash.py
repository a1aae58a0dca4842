"""Near-duplicate detection with SimHash (Charikar, 2002), finding all pairs within the radius.

Exact duplicates share a fingerprint, so fingerprints are deduplicated before any comparison.
Covering hashing finds the edges between them, and each connected component is a group.
"""

from __future__ import annotations

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from beatwatch.llm.covering import find_near_duplicate_edges
from beatwatch.llm.documents import doc_key, pack_unique_rows, checkpoint_to_parquet
from beatwatch.operators.components import connected_components
from beatwatch.operators.joins import salted_join
from beatwatch.workspace import checkpoint

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000


def simhash(text_col: str, shingle_size: int = 3) -> Column:
    """Compute a bigint fingerprint, setting each bit set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Text with fewer than `shingle_size`
    words is treated as a single shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text.as_py() or b"", shingle_size) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return F.arrow_udf(compute_fingerprints, "bigint")(F.col(text_col).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc` key, `fingerprint` and its group's canonical document (`first`).

    Fingerprints within Hamming distance `max_distance` are linked. Fingerprint 0 is not special, so
    all null and empty texts share a group. The canonical document has the smallest id, nulls last.
    Duplicate rows get the same result, other columns are ignored, and empty input produces empty
    output.
    """
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    doc_fingerprints = checkpoint_to_parquet(
        docs.select(doc_key(), fingerprint), "fingerprints"
    )
    distinct_df = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    linked_df = checkpoint(
        distinct_df.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    canonical_docs = linked_df.groupBy("component").agg(F.min("first").alias("first"))
    merged_df = salted_join(
        linked_df.drop("first"), canonical_docs, ["component"]
    ).drop("component")
    groups = (
        distinct_df.unionByName(merged_df)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return salted_join(doc_fingerprints, groups, ["fingerprint"]).select(
        "doc", "fingerprint", "first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row for the canonical document of each group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_size, max_distance)
    canonical_docs = groups.filter("doc = first").select("doc").distinct()
    return (
        pack_unique_rows(docs).join(canonical_docs, "doc", "left_semi").select("row.*")
    )


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8), bitorder="little")
        votes += 2 * bits.reshape(-1, 64).sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little"), "little", signed=True
    )
