"""Detect benchmark contamination in documents with spaced-seed hashing, in pure Spark SQL.

A seed is the hash of the words at the `#` positions of a mask applied to a text; words at `-`
positions are ignored. The masks are chosen so that, for any placement of substitutions within a
window, at least one mask avoids them all. Joining documents to benchmark items on their seeds
therefore finds every overlap, and each hit is verified against the surrounding words. An item
shorter than every mask has a single seed, the hash of all its words.

Document seeds are never shuffled in bulk. They are prefiltered with a fixed-size bitmap of the
benchmark seeds, and only the remaining candidates and their short contexts reach the join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.llm.documents import doc_key, pack_rows, checkpoint_to_parquet
from beatwatch.operators.joins import salted_join

log = logging.getLogger(__name__)

# The bitmap has at most 2**BITMAP_ROW_BITS rows of 64 bits each.
BITMAP_ROW_BITS = 21
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words with at most `substitutions` mismatches.

    Items with fewer than `min_item_words` words are skipped, since one like "the end" would flag
    texts that merely share a phrase. Set it to 1 to search for every item that contains a word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    min_item_words: int = 3

    def __post_init__(self) -> None:
        if not all(mask[:1] == mask[-1:] == "#" for mask in self.masks):
            raise ValueError("A mask must begin and end with #")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placements):
                raise ValueError(
                    f"The masks miss a window whose words {changed} are substituted"
                )
        if not 1 <= self.min_item_words <= self.shortest_mask:
            raise ValueError(
                "min_item_words must be from 1 to the length of the shortest mask"
            )

    @property
    def shortest_mask(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the `#` positions in each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each overlap's `doc`, `item_id`, and 1-based `first_word` and `last_word` in the doc.

    Words are lowercased runs of letters and digits. An item too short for the rule must match
    exactly and in full. Items shorter than the rule's `min_item_words` are skipped, and their count
    is logged as a warning. Items with identical words are reported under the smallest `item_id`.
    Null and empty texts never match.
    """
    lengths, skipped = _summarise_short_items(benchmark, rule)
    if skipped:
        log.warning(
            "Skipped %d benchmark items of under %d words", skipped, rule.min_item_words
        )
    items = benchmark.groupBy(_extract_words().alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    min_matches = F.least(F.size("words"), F.lit(rule.window - rule.substitutions))
    item_seeds = _explode_seeds(items, rule, lengths, only_whole=True).select(
        "seed",
        "item_id",
        F.col("place").alias("item_place"),
        _seed_context(rule).alias("item_words"),
        min_matches.alias("needed"),
    )
    item_seeds = checkpoint_to_parquet(item_seeds, "benchmark-seeds")

    row = F.shiftrightunsigned("seed", 64 - BITMAP_ROW_BITS)
    bit = F.expr("shiftleft(1L, int(seed & 63))")
    bitmap = F.broadcast(
        item_seeds.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    )
    in_bitmap = (row == F.col("row")) & (bit.bitwiseAND(F.col("bits")) != 0)
    doc_seeds = _explode_seeds(
        docs.select(doc_key(), _extract_words().alias("words")), rule, lengths
    )
    candidates = doc_seeds.join(bitmap, in_bitmap, "left_semi")
    candidates = checkpoint_to_parquet(
        candidates.select("seed", "doc", "place", _seed_context(rule).alias("words")),
        "hits",
    )

    hits = salted_join(candidates, item_seeds, ["seed"])
    return (
        _verify_hits(hits, rule)
        .groupBy(
            "doc", "item_id", (F.col("place") - F.col("item_place")).alias("shift")
        )
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .drop("shift")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, count of matched `items`, and `overlaps`.

    Duplicate rows get the same result, null ids are kept and other columns are ignored. An empty
    benchmark flags nothing, and an empty corpus returns no rows.
    """
    spans = F.sort_array(F.collect_set(F.struct("first_word", "last_word", "item_id")))
    doc_overlaps = (
        find_overlaps(docs, benchmark, rule).groupBy("doc").agg(spans.alias("overlaps"))
    )
    overlaps = F.coalesce("overlaps", F.array())
    return (
        docs.select(doc_key())
        .join(doc_overlaps, "doc", "left")
        .select(
            "doc.doc_id",
            F.isnotnull("overlaps").alias("contaminated"),
            F.size(F.array_distinct(overlaps["item_id"])).alias("items"),
            overlaps.alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, preserving all columns."""
    contaminated = find_overlaps(docs, benchmark, rule).select("doc").distinct()
    return pack_rows(docs).join(contaminated, "doc", "left_anti").select("row.*")


def count_skipped_items(benchmark: DataFrame, rule: OverlapRule = OverlapRule()) -> int:
    """Count the benchmark rows that are too short to search for, including null and empty texts."""
    return _summarise_short_items(benchmark, rule)[1]


def _summarise_short_items(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[list[int], int]:
    """Return the lengths to search for and the skipped count for items shorter than every mask."""
    sizes = benchmark.select(
        F.coalesce(F.array_size(_extract_words()), F.lit(0)).alias("size")
    )
    counts = (
        sizes.filter(F.col("size") < rule.shortest_mask)
        .groupBy("size")
        .count()
        .collect()
    )
    lengths = sorted(size for size, _ in counts if size >= rule.min_item_words)
    return lengths, sum(count for size, count in counts if size < rule.min_item_words)


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _explode_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    lengths: Sequence[int],
    only_whole: bool = False,
) -> DataFrame:
    """Explode `words` into one row per `seed`, with its start position in `place`.

    In addition to the spaced seeds, every n-gram whose length is in `lengths` produces a seed. With
    `only_whole`, an n-gram does so only if it spans the entire text.
    """

    def hash_seed(mask_id: int, offsets: Sequence[int]) -> Column:
        word_hashes = [F.get("hashes", F.col("place") + offset) for offset in offsets]
        return F.when(
            word_hashes[-1].isNotNull(), F.xxhash64(F.lit(mask_id), *word_hashes)
        )

    def hash_ngram(length: int) -> Column:
        seed = hash_seed(-length, range(length))
        return F.when(F.size("hashes") == length, seed) if only_whole else seed

    spaced_seeds = [
        hash_seed(mask_id, offsets) for mask_id, offsets in enumerate(rule.offsets)
    ]
    # An inner explode would make Spark tokenize every text a second time to filter out empty ones.
    return (
        texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .select("*", F.posexplode_outer("hashes").alias("place", "hash"))
        .withColumn(
            "seed", F.explode(F.array(*spaced_seeds, *map(hash_ngram, lengths)))
        )
        .filter("seed IS NOT NULL")
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the words of all windows that can contain the seed at `place`, padded with nulls."""
    offsets = range(-rule.reach, rule.window)
    return F.array(*(F.get("words", F.col("place") + offset) for offset in offsets))


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each window around a hit with enough matching words, with its first and last match."""

    def matches_in_window(start: int) -> Column:
        return F.filter("agreeing", lambda i: i.between(start, start + rule.window - 1))

    offsets = F.sequence(F.lit(0), F.lit(rule.reach + rule.window - 1))
    matches = F.filter(offsets, lambda i: F.get("words", i) == F.get("item_words", i))
    context_start = F.col("place") - rule.reach + 1
    return (
        hits.select(
            "doc", "item_id", "place", "item_place", "needed", matches.alias("agreeing")
        )
        .withColumn(
            "window", F.explode(F.array(*map(matches_in_window, range(rule.reach + 1))))
        )
        .filter("size(window) >= needed")
        .withColumn("first_word", context_start + F.array_min("window"))
        .withColumn("last_word", context_start + F.array_max("window"))
    )
