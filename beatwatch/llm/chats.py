"""Deduplicate cumulative chat log snapshots and render them for training, using only Spark SQL.

A service that logs the full history on every request stores many snapshots of each conversation.
A rolling hash over the turns identifies every prefix of every conversation. A conversation whose
full hash matches a proper prefix of another is a snapshot, and is removed with an anti-join.

Deduplication uses only hashes; the text is shuffled once, for rendering. Very long conversations
are hashed and rendered in parts, each starting from one summary row per preceding part, so a
conversation never has to fit into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PART_TURNS = 4096

# Each prefix is identified by two independent 64-bit hashes, making collisions negligible.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `separator`, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def find_maximal_conversations(
    turns_df: DataFrame, turns_per_part: int = PART_TURNS
) -> DataFrame:
    """Return `conv_id`, `n_turns` and the `copies` count of each conversation no other extends.

    Conversations are compared by role and text, ordered by `turn`. Among identical conversations,
    the smallest id is kept. Duplicate rows count once. Distinct rows with the same `turn` are all
    kept in a deterministic order, and a null `turn` sorts last. Null roles become `unknown`, null
    texts become empty, and rows with a null `conv_id` are dropped. Each task processes
    `turns_per_part` consecutive turn numbers at a time; this does not affect the result.
    """
    terms_df = _hash_terms(_normalise_turns(turns_df, turns_per_part))
    aggregates = [
        F.max("n_turns").alias("n_turns"),
        *(F.bit_xor(h).alias(h) for h in _HASH_HALVES),
    ]
    section_hashes_df = terms_df.groupBy("section").agg(*aggregates)
    conversation_hashes_df = section_hashes_df.groupBy("section.conv_id").agg(
        *aggregates
    )

    start_hashes_df = _aggregate_preceding_sections(
        section_hashes_df, **{f"{half}_start": F.bit_xor(half) for half in _HASH_HALVES}
    )
    preceding_window = _preceding_rows_window(
        Window.partitionBy("section").orderBy("n_turns")
    )

    def compute_prefix_hash(half: str) -> Column:
        section_prefix_hash = F.zeroifnull(F.bit_xor(half).over(preceding_window))
        return section_prefix_hash.bitwiseXOR(F.zeroifnull(f"{half}_start")).alias(half)

    prefix_hashes_df = (
        terms_df.join(start_hashes_df, "section", "left")
        .select(
            (F.col("n_turns") - 1).alias("n_turns"),
            *map(compute_prefix_hash, _HASH_HALVES),
        )
        .filter("n_turns > 0")
    )
    # Deduplicate both sides by hash to avoid join skew: a third of all chats may share a prefix.
    join_keys = ["n_turns", *_HASH_HALVES]
    return (
        conversation_hashes_df.groupBy(join_keys)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
        .join(prefix_hashes_df.distinct(), join_keys, "left_anti")
        .select("conv_id", "n_turns", "copies")
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = PART_TURNS,
) -> DataFrame:
    """Render maximal conversations as `conv_id`, `part`, `n_turns`, `copies`, `text`, `trained`.

    Each part covers `turns_per_part` consecutive turn numbers, so most conversations have only
    part 0. Turns with a null `turn` form a final part whose `part` is null. `trained` lists the
    zero-based `start` and `end` character offsets of the trained role's messages, including the
    closing token. Special tokens inside a role or text are escaped by inserting a space.

    Nulls and duplicates are handled as in `find_maximal_conversations`. Extra columns are ignored,
    and empty input produces empty output.
    """
    normalised_df = _normalise_turns(turns_df, turns_per_part)
    sections_df = (
        normalised_df.select("section").distinct().select("section", "section.conv_id")
    )
    maximal_sections_df = sections_df.join(
        find_maximal_conversations(turns_df, turns_per_part), "conv_id"
    ).drop("conv_id")

    turn_window = Window.partitionBy("section").orderBy("place")
    header = F.concat(
        F.lit(template.opening),
        _escape_special_tokens("role", template),
        F.lit(template.separator),
    )
    body = F.concat(_escape_special_tokens("text", template), F.lit(template.closing))
    rendered_turns_df = (
        normalised_df.join(maximal_sections_df, "section")
        .withColumn("place", _turn_sort_key())
        .withColumn(
            "is_repeat", F.col("place").eqNullSafe(F.lag("place").over(turn_window))
        )
        .filter("NOT is_repeat")
        .withColumns({"piece": F.concat(header, body), "said": F.length(body)})
        .withColumn("end", F.sum(F.length("piece")).over(turn_window))
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"], ""
    )
    span = F.struct((F.col("end") - F.col("said")).alias("start"), "end")
    trained_spans = F.sort_array(
        F.collect_list(F.when(F.col("role") == template.trained_role, span))
    )
    return (
        rendered_turns_df.groupBy("section", "n_turns", "copies")
        .agg(text.alias("text"), trained_spans.alias("trained"))
        .select("section.*", "n_turns", "copies", "text", "trained")
    )


def _normalise_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Normalise rows to `turn`, `role`, `text` and a `section` key of conversation id and part."""
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    return turns_df.filter("conv_id IS NOT NULL").selectExpr(
        f"struct(conv_id, turn div {turns_per_part} AS part) AS section",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )


def _turn_sort_key() -> Column:
    """Build the sort key for turns within a section. Only duplicate rows share a key."""
    hashes = (
        F.xxhash64(F.lit(half), "role", "text").alias(half) for half in _HASH_HALVES
    )
    return F.struct("turn", *hashes)


def _hash_terms(turns_df: DataFrame) -> DataFrame:
    """Return each distinct turn's `section`, running count `n_turns` and two rolling hash terms."""
    sections_df = turns_df.groupBy("section").agg(
        F.sort_array(F.collect_set(_turn_sort_key())).alias("places")
    )
    offsets_df = _aggregate_preceding_sections(
        sections_df, offset=F.sum(F.size("places"))
    )
    indexed_df = sections_df.join(offsets_df, "section", "left").select(
        "section", "offset", F.posexplode("places").alias("index", "place")
    )
    n_turns = F.zeroifnull("offset") + F.col("index") + 1
    terms = (F.xxhash64(n_turns, f"place.{half}").alias(half) for half in _HASH_HALVES)
    return indexed_df.select("section", n_turns.alias("n_turns"), *terms)


def _aggregate_preceding_sections(
    sections_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Aggregate over the sections preceding each `section`, omitting each conversation's first."""
    section_window = Window.partitionBy("section.conv_id").orderBy(
        F.asc_nulls_last("section.part")
    )
    columns = (
        agg.over(_preceding_rows_window(section_window)).alias(name)
        for name, agg in aggregates.items()
    )
    return sections_df.select("section", *columns).dropna()


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _escape_special_tokens(column: str, template: ChatTemplate) -> Column:
    text = F.col(column)
    for token in (template.opening.strip(), template.closing.strip()):
        if len(token) > 1:
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return text
