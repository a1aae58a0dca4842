"""Score texts with a bigram model whose counts are stored in a broadcast log-frequency Bloom filter.

The model discounts every count by one and redistributes that probability mass to the unigram model:

    P(w | v) = (c(v w) - 1 + (prior + followers(v)) * P(w)) / (prior + c(v))

Here `c(v w) - 1` is replaced by 0 for an unseen bigram, and `P(w)` is proportional to `c(w)`, with
out-of-vocabulary words counted once. Only the discounted counts need to be stored, so singletons
take no space. Because of quantisation, the probabilities sum to 1 only approximately.

The broadcast size is capped. When a corpus exceeds the cap, the most frequent entries are broadcast
and the rest are joined from an overflow table, so no count is dropped.

Both scorers return one row per document: duplicate rows are reported once, null texts are treated
as empty, null ids are kept, other columns are ignored, and empty input returns no rows. A model
fitted on an empty corpus assigns probability 1 to every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.llm.bloom import (
    BYTES_PER_INSERTION,
    LEVEL_MIDPOINTS,
    LogFrequencyFilter,
    build_filter,
    count_to_level,
    quantise_count,
)
from beatwatch.llm.documents import doc_key
from beatwatch.llm.token_counts import TokenCounts, Tokens, pair_keys, tokenize
from beatwatch.llm.words import slice_batch
from beatwatch.operators.joins import salted_join

# The lookup result for a batch: per-token values to sum by text, per-token join keys for the
# overflow table, and a mask of the keys that need the join.
LookupResult = tuple[list[np.ndarray], np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BloomModel:
    """A Bloom filter of counts, plus a `score` correction for each `key` that did not fit in it."""

    counts: LogFrequencyFilter
    overflow: DataFrame | None
    total: float
    prior: float


def fit_bloom_model(
    counts: TokenCounts, max_filter_bytes: int = 128_000_000, prior: float = 10.0
) -> BloomModel:
    """Quantise the counts into a Bloom filter sized to fit them, up to `max_filter_bytes`."""
    level = count_to_level(F.col("count") - 1)
    followers = F.bitwise_not("key"), count_to_level(F.col("followers") - 1)
    entries = (
        counts.words.select(level, F.stack(F.lit(2), "key", level, *followers))
        .union(counts.pairs.select(level, "key", level))
        .toDF("rank", "key", "level")
        .filter("level > 0")
    )
    cutoff, insertions = _find_rank_cutoff(
        entries, F.sum("level"), max_filter_bytes / BYTES_PER_INSERTION
    )
    total = 1 + (
        counts.words.agg(F.sum(_quantise_stored_count("count"))).first()[0] or 0
    )
    bloom = build_filter(entries.filter(F.col("rank") > cutoff), insertions)
    return BloomModel(
        bloom,
        _compute_overflow_corrections(counts, cutoff, total, prior) if cutoff else None,
        total,
        prior,
    )


def bloom_scores(docs: DataFrame, model: BloomModel) -> DataFrame:
    """Return each document's key `doc` and its `score`, the log10 probability of its full text."""
    lookup = partial(
        _probe_filter, bloom=model.counts, total=model.total, prior=model.prior
    )
    return _sum_by_document(docs, lookup, ["score"], model.overflow)


def unigram_scores(
    docs: DataFrame, counts: TokenCounts, max_broadcast_words: int = 2_000_000
) -> DataFrame:
    """Compute an exact add-one unigram baseline: `doc`, `n_tokens`, `n_known` and `base_score`."""
    words = counts.words.withColumn("rank", count_to_level(F.col("count")))
    cutoff, _ = _find_rank_cutoff(words, F.count("*"), max_broadcast_words)
    frequent = words.filter(F.col("rank") > cutoff).select("key", "count")
    table = docs.sparkSession.sparkContext.broadcast(
        _sorted_columns(frequent.toArrow())
    )
    rare = words.filter(F.col("rank") <= cutoff).selectExpr(
        "key", "0D AS n_tokens", "1D AS n_known", "log10(count + 1) AS log_counts"
    )
    sum_cols = ["n_tokens", "n_known", "log_counts"]
    sums = _sum_by_document(
        docs,
        partial(_look_up_unigrams, table=table),
        sum_cols,
        rare if cutoff else None,
    )
    log_total = F.log10(F.lit(counts.tokens + counts.distinct_tokens + 1))
    return sums.select(
        "doc",
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
    )


def _find_rank_cutoff(
    entries: DataFrame, cost: Column, budget: float
) -> tuple[int, int]:
    """Return the highest `rank` to exclude to fit `budget`, and the cost of the ranks above it."""
    total_cost = 0
    for rank, rank_cost in sorted(
        entries.groupBy("rank").agg(cost).collect(), reverse=True
    ):
        if total_cost + rank_cost > budget:
            return rank, total_cost
        total_cost += rank_cost
    return 0, total_cost


def _sorted_columns(table: pa.Table) -> list[np.ndarray]:
    """Return both columns sorted by the first. NumPy, unlike Arrow, frees memory immediately."""
    keys, values = (
        np.concatenate([np.zeros(0, np.int64), *column.chunks]) for column in table
    )
    order = np.argsort(keys)
    return [keys[order], values[order]]


def _quantise_stored_count(count_col: str) -> Column:
    return 1 + quantise_count(F.col(count_col) - 1)


def _compute_overflow_corrections(
    counts: TokenCounts, cutoff: int, total: float, prior: float
) -> DataFrame:
    """Compute the score correction for each rare word or bigram that was scored as unseen.

    The log probability decomposes into word, context and bigram terms, and every token occurs once
    as a word and once as a context, so the corrections are additive.
    """
    count = _quantise_stored_count("count")
    backoff_mass = prior + _quantise_stored_count("followers")
    is_rare = count_to_level(F.col("count") - 1).between(1, cutoff)
    words = counts.words.filter(is_rare).select(
        "key", F.log10(count * backoff_mass / (prior + count))
    )
    contexts = counts.words.select(
        F.col("key").alias("context"), backoff_mass.alias("spare")
    )
    unigram_probs = counts.words.select(
        F.col("key").alias("word"), (count / total).alias("chance")
    )
    pairs = salted_join(counts.pairs.filter(is_rare), contexts, ["context"])
    pairs = salted_join(pairs, unigram_probs, ["word"])
    correction = F.log10(1 + (count - 1) / (F.col("spare") * F.col("chance")))
    return words.union(pairs.select("key", correction)).toDF("key", "score")


def _probe_filter(
    tokens: Tokens, bloom: LogFrequencyFilter, total: float, prior: float
) -> LookupResult:
    levels = bloom.levels(tokens.keys)
    counts = 1 + LEVEL_MIDPOINTS[levels]
    backoff_mass = prior + 1 + LEVEL_MIDPOINTS[bloom.levels(~tokens.keys, levels)]

    codes, pair_ids = np.unique(tokens.pair_codes(), return_inverse=True)
    contexts, words = np.divmod(codes, len(tokens.keys))
    keys = pair_keys(tokens.keys[contexts], tokens.keys[words])
    # A bigram is no more frequent than either token. This bound reduces probes and false positives.
    discounted = LEVEL_MIDPOINTS[
        bloom.levels(keys, np.minimum(levels[contexts], levels[words]))
    ]
    probs = (discounted + backoff_mass[contexts] * counts[words] / total) / (
        prior + counts[contexts]
    )
    return (
        [np.log10(np.minimum(probs, 1))[pair_ids]],
        np.column_stack([tokens.keys[tokens.ids], keys[pair_ids]]),
        np.column_stack([levels[tokens.ids] == 0, discounted[pair_ids] == 0]),
    )


def _look_up_unigrams(tokens: Tokens, table: Broadcast) -> LookupResult:
    keys, frequencies = table.value
    counts = np.zeros(len(tokens.keys))
    if len(keys):
        indices = np.searchsorted(keys, tokens.keys).clip(max=len(keys) - 1)
        counts = np.where(keys[indices] == tokens.keys, frequencies[indices], 0)
    is_known = counts[tokens.ids] > 0
    values = [np.ones(len(is_known)), is_known, np.log10(counts + 1)[tokens.ids]]
    return values, tokens.keys[tokens.ids, None], ~is_known[:, None]


def _sum_by_document(
    docs: DataFrame,
    lookup: Callable[[Tokens], LookupResult],
    sum_cols: list[str],
    overflow: DataFrame | None,
) -> DataFrame:
    """Sum the `lookup` values per document, adding the `overflow` values for keys it misses."""
    has_overflow = overflow is not None

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch["text"]):
                tokens = tokenize(batch["text"][part])
                values, keys, needs_join = lookup(tokens)
                needs_join &= has_overflow
                ends = np.cumsum(np.bincount(tokens.rows, needs_join.sum(axis=1)))
                join_keys = pa.ListArray.from_arrays(
                    np.append(0, ends).astype(np.int32), keys[needs_join]
                )
                sums = [np.bincount(tokens.rows, value) for value in values]
                yield pa.record_batch(
                    [batch["doc"][part], join_keys, *sums], ["doc", "keys", *sum_cols]
                )

    texts = docs.select(doc_key(), "text")
    schema = f"doc {texts.dtypes[0][1]}, keys array<bigint>, {' double, '.join(sum_cols)} double"
    partial_sums = texts.mapInArrow(score_batches, schema)
    if not has_overflow:
        return partial_sums.groupBy("doc").agg(
            *(F.max(name).alias(name) for name in sum_cols)
        )

    # Pass the partial sums through the join under a per-document key, so texts are scanned once.
    keys = F.posexplode(F.array_prepend("keys", F.xxhash64("doc"))).alias(
        "place", "key"
    )
    doc_sums = F.when(F.col("place") == 0, F.struct(*sum_cols)).alias("own")
    exploded = partial_sums.select("doc", *sum_cols, keys).select(
        "doc", "key", doc_sums
    )
    joined = exploded.join(
        overflow.select("key", F.struct(*sum_cols).alias("more")), "key", "left"
    )
    terms = F.coalesce("own", "more")
    sums = ((F.sum(terms[name]) / F.count("own")).alias(name) for name in sum_cols)
    return joined.filter(terms.isNotNull()).groupBy("doc").agg(*sums)
