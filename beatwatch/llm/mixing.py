"""Mix sources to target weights, in shards that are each representative of the full mixture.

Each source's documents are concatenated in random order and repeated until its target word count is
reached. That sequence is split into blocks, and each document belongs to the block in which it
starts. A splitting tree assigns the blocks to shards, and each shard shuffles its own documents.
Only ids and sizes are sorted; texts are not shuffled until the mixture is written.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwatch.llm.documents import WORD_PATTERN, doc_key, pack_unique_rows
from beatwatch.llm.splitting_tree import deal_blocks
from beatwatch.operators.running import with_running_aggregates
from beatwatch.session import shuffle_partitions
from beatwatch.sources.tables import create_small_df
from beatwatch.workspace import checkpoint

MAX_SOURCES = 100_000


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixed corpus.

    `documents` has each `doc` with its `source`, `size`, `source_size` and source `target`.
    `draws` has one row per use of a `doc`, with its `epoch`, `size`, words `taken` and `shard`.
    """

    documents: DataFrame
    draws: DataFrame
    seed: int


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `volume` times the corpus word count, using texts up to `max_epochs` times.

    `weights` is either a mapping from source to weight (0 if missing) or a sequence cycled over the
    sources in code point order, null last. Each source contributes its target, rounded to a whole
    word, so its last document may be truncated. The same rows and `seed` always give the same plan.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled.
    Duplicate rows count once, under the source that sorts first. Null ids are kept, other columns
    are ignored, and empty input gives an empty plan. Exceeding `MAX_SOURCES` raises `ValueError`.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        doc_key(), F.col("source").cast("string"), size.alias("size")
    )
    doc_sizes = checkpoint(
        doc_sizes.groupBy("doc", "size").agg(F.min("source").alias("source"))
    )

    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mixture can have at most {MAX_SOURCES} sources")
    names = sorted(totals, key=lambda name: (name is None, name))
    sizes = [totals[name] for name in names]
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in names]
    targets = allocate_targets(
        sizes, list(islice(cycle(weights), len(names))), volume, max_epochs
    )
    quotas = [round(target) for target in targets]
    sources = create_small_df(
        spark,
        zip(names, range(len(names)), sizes, map(float, targets), quotas, strict=True),
        "name string, source_no bigint, source_size bigint, target double, quota bigint",
    )
    documents = doc_sizes.join(F.broadcast(sources), F.expr("source <=> name"))

    block_counts = np.array([-(-quota // block_words) for quota in quotas], np.int64)
    num_shards = math.ceil(block_counts.sum() / shard_blocks)
    num_partitions = max(1, min(num_shards, shuffle_partitions(spark)))
    shard_assignments = spark.range(
        num_shards, numPartitions=num_partitions
    ).mapInArrow(
        partial(deal_blocks, quotas=block_counts, shards=num_shards, seed=seed),
        "shard bigint, source_no bigint, block bigint",
    )
    draws = _assign_blocks(documents, max_epochs, block_words, seed).join(
        shard_assignments, ["source_no", "block"]
    )
    return Mixture(
        documents.select("doc", "source", "size", "source_size", "target"),
        draws.select("doc", "epoch", "size", "taken", "shard"),
        seed,
    )


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[Fraction]:
    """Allocate word targets by weight, redistributing any source's shortfall to the others."""
    if len(weights) != len(sizes) or min([volume, *weights]) < 0 or max_epochs < 1:
        raise ValueError(
            "A mixture needs weights and a volume of at least 0, and at least 1 epoch"
        )
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        fair_share = remaining_words * weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def build_mixed_corpus(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mixed corpus: `shard`, `position`, `doc_id`, `source`, `epoch`, `taken`, `text`."""
    texts = pack_unique_rows(docs.select("doc_id", "source", "text"))
    words = F.split("row.text", r"(?<=\S)(?=\s)")
    truncated_text = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    sampled = texts.join(mixture.draws, "doc").select(
        "shard", "doc", "row.source", "epoch", "taken", text.alias("text")
    )
    sort_key = F.xxhash64("epoch", "doc", F.lit(mixture.seed))
    position = F.row_number().over(
        Window.partitionBy("shard").orderBy(sort_key, "doc", "epoch")
    )
    return sampled.select(
        "shard",
        position.alias("position"),
        "doc.doc_id",
        "source",
        "epoch",
        "taken",
        "text",
    )


def _assign_blocks(
    documents: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return a row per use of a document within its source's quota, with its starting `block`."""
    non_empty = documents.filter("size > 0").selectExpr(
        "doc", "size", "source_no", "source_size", "quota", "size AS words_so_far"
    )
    sort_keys = [F.xxhash64(F.lit(seed), "doc"), "doc"]
    return (
        with_running_aggregates(non_empty, ["source_no"], sort_keys, words_so_far=F.sum)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.expr("epoch * source_size + words_so_far - size"))
        .filter("start < quota")
        .selectExpr(
            "*",
            "least(size, quota - start) AS taken",
            f"start div {block_words} AS block",
        )
    )
