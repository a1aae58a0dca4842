"""Exact unigram and bigram counts for a corpus.

A text is tokenized into words, with A-Z lower-cased, followed by an end token that also serves as
the first word's context. Null text is treated as empty. Tokens are keyed by their 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from beatwatch.llm.documents import checkpoint_to_parquet
from beatwatch.llm.words import slice_batch, run_starts, splitmix64, split_words
from beatwatch.session import shuffle_partitions

END_TOKEN = b" "
TEXT_BYTES_PER_BUCKET = 8_000_000
MAX_UNMERGED_PAIRS = 1_500_000

_PAIR_COLUMNS = ("context", "word", "count")


class Tokens(NamedTuple):
    """A tokenized batch: vocabulary hash `keys`, plus each token's vocabulary id and text row."""

    keys: np.ndarray
    ids: np.ndarray
    rows: np.ndarray

    def pair_codes(self) -> np.ndarray:
        """Encode each token's bigram as `previous_id * len(keys) + id`."""
        return np.roll(self.ids, 1) * len(self.keys) + self.ids


@dataclass(frozen=True)
class TokenCounts:
    """Unigram and bigram counts for a corpus.

    `words` has each token's `key`, `count` and number of distinct next tokens (`followers`).
    `pairs` has the `context`, `word`, `key` and `count` of each bigram that occurs more than once.
    Singleton bigrams still count towards their context's `followers`.
    """

    words: DataFrame
    pairs: DataFrame
    tokens: int
    distinct_tokens: int


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize a batch of texts, preserving token order."""
    words = split_words(texts)
    vocabulary = [
        *words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        END_TOKEN,
    ]
    keys = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).view(np.int64)
    ids = np.insert(words.ids, np.cumsum(words.per_text), len(keys) - 1)
    return Tokens(keys, ids, np.repeat(np.arange(len(texts)), words.per_text + 1))


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each pair of token keys into a single bigram key."""
    return splitmix64(splitmix64(contexts) ^ words.view(np.uint64)).view(np.int64)


def count_tokens(docs: DataFrame) -> TokenCounts:
    """Count unigrams and bigrams over the full `text` of every row, including duplicate rows.

    Tasks pre-aggregate their bigrams and partition them into buckets by the hash of the whole
    bigram, so frequent words do not cause skew. The number of buckets scales with corpus size.
    """
    texts = docs.select("text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
        shuffle_partitions(docs.sparkSession),
    )
    array_fields = ", ".join(f"{name} array<bigint>" for name in _PAIR_COLUMNS)
    partial_counts = texts.mapInArrow(
        partial(_partition_pairs, buckets=buckets), f"bucket int, {array_fields}"
    )
    by_bucket = partial_counts.repartitionById(buckets, "bucket").groupBy("bucket")
    totals = by_bucket.applyInArrow(
        _sum_bucket,
        "context bigint, word bigint, key bigint, count bigint, followers bigint",
    )
    totals = checkpoint_to_parquet(totals, "pair-counts")
    word_counts = (
        totals.filter("word IS NULL")
        .groupBy(F.col("context").alias("key"))
        .agg(F.sum("count").alias("count"), F.sum("followers").alias("followers"))
    )
    word_counts = checkpoint_to_parquet(word_counts, "word-counts")
    num_tokens, num_distinct_tokens = word_counts.agg(
        F.sum("count"), F.count("*")
    ).first()
    pair_counts = totals.filter("word IS NOT NULL").drop("followers")
    return TokenCounts(word_counts, pair_counts, num_tokens or 0, num_distinct_tokens)


def _partition_pairs(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch["text"]):
            tokens = tokenize(batch["text"][chunk])
            codes, counts = np.unique(tokens.pair_codes(), return_counts=True)
            contexts, words = (
                tokens.keys[ids] for ids in np.divmod(codes, len(tokens.keys))
            )
            bucket_ids = (pair_keys(contexts, words) % buckets).astype(np.int32)
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            starts = run_starts(bucket_ids[order])
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            columns = [
                pa.ListArray.from_arrays(offsets, x[order])
                for x in (contexts, words, counts)
            ]
            yield pa.record_batch(
                [bucket_ids[order[starts]], *columns], ["bucket", *_PAIR_COLUMNS]
            )


def _sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated bigram counts, then its per-context subtotals with a null `word`."""
    buffer, num_unmerged = [], 0
    for batch in batches:
        buffer.append([batch[name].flatten().to_numpy() for name in _PAIR_COLUMNS])
        num_unmerged += len(buffer[-1][0])
        if num_unmerged > MAX_UNMERGED_PAIRS:
            buffer = [_merge_pair_counts(buffer)]
            num_unmerged = 0
    contexts, words, counts = _merge_pair_counts(buffer)

    column_names = ["context", "word", "key", "count", "followers"]
    repeated = np.flatnonzero(counts > 1)
    repeated = repeated[np.argsort(contexts[repeated])]
    pair = (contexts[repeated], words[repeated])
    nulls = pa.nulls(len(repeated), pa.int64())
    yield pa.record_batch(
        [*pair, pair_keys(*pair), counts[repeated], nulls], column_names
    )

    contexts, ids, followers = np.unique(
        contexts, return_inverse=True, return_counts=True
    )
    counts = np.bincount(ids, counts).astype(np.int64)
    nulls = pa.nulls(len(contexts), pa.int64())
    yield pa.record_batch([contexts, nulls, nulls, counts, followers], column_names)


def _merge_pair_counts(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    contexts, words, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    keys = pair_keys(contexts, words)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return [
        contexts[order[starts]],
        words[order[starts]],
        np.add.reduceat(counts[order], starts),
    ]
