"""Deduplicate runs of lines with content-defined chunking, in pure Spark SQL.

A rolling hash is computed over a text's line hashes, with a chunk boundary after each local
minimum. Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it
appears, except for a few lines at each end. A short passage has no such stable interior, so the
shortest runs above a word threshold that start or end at each line are also chunks. These runs
overlap and are independent of the surrounding lines. Chunks are first matched by hash, and only
those with a duplicate hash have their bytes shuffled and compared.

Chunks can be heavily skewed (one may appear in a third of all documents), so occurrences are never
joined on the chunk. They are aggregated to the first occurrence, which is then joined back to its
document.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwatch.llm.documents import (
    WORD_PATTERN,
    doc_key,
    let,
    pack_rows,
    checkpoint_to_parquet,
)
from beatwatch.operators.frames import with_columns_no_pushdown


def dedup_line_chunks(
    docs: DataFrame,
    window: int = 2,
    min_lines: int = 2,
    long_line_words: int | None = 50,
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence by document id and then line number.

    For each input row, return its `doc_id`, the remaining `text`, the original `n_lines`, the
    `removed_lines` count, the `removed` spans (1-based first line and length), and the input `row`.
    The rolling hash covers `window` lines. A chunk has at least `min_lines` lines, typically about
    twice that. Unless `long_line_words` is None, any run of one or more whole lines with more words
    than that is also removed if it occurs earlier, except for leading and trailing blank lines.
    Overlapping spans are merged. A periodic text can shrink to a single period, but the first
    occurrence of a line is always kept.

    Lines are split on line feeds and compared byte for byte. Null and empty texts, texts too short
    for a chunk and whitespace-only chunks are left unchanged. Duplicate rows count as one document
    and get the same result. Null ids sort last, other columns are preserved, and empty input
    returns no rows.
    """
    if not 1 <= window <= 64 or min_lines < 1:
        raise ValueError("The window must have 1 to 64 lines, and a chunk at least 1")
    if long_line_words is not None and long_line_words < 0:
        raise ValueError("The number of words in a long line cannot be negative")
    lines = F.col("lines")
    spans = F.filter(
        chunk_spans(lines, window, min_lines), lambda span: span.length >= min_lines
    )
    if long_line_words is not None:
        spans = _deduplicate_spans(
            F.concat(spans, passage_spans(lines, long_line_words))
        )
    duplicate_spans = _find_duplicate_spans(docs, _find_candidate_spans(docs, spans))
    joined = _with_lines(docs, duplicate_spans, "left")
    removed = F.coalesce("removed", F.array())
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        _remove_spans("lines", "removed")
    )
    removed_line_count = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["length"]
    )
    return joined.select(
        "doc.doc_id",
        text.alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        removed_line_count.alias("removed_lines"),
        removed.alias("removed"),
        "row",
    )


def drop_repeated_lines(
    docs: DataFrame,
    window: int = 2,
    min_lines: int = 2,
    long_line_words: int | None = 50,
) -> DataFrame:
    """Remove duplicate chunks and drop any documents that become blank as a result.

    All columns are preserved. If `n_chars` is present, it is recomputed where the text changes.
    """
    cleaned = dedup_line_chunks(docs, window, min_lines, long_line_words)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("removed_lines") > 0, row).otherwise(F.col("row"))
    remaining = cleaned.filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.select(row.alias("row")).select("row.*")


def chunk_spans(lines: Column, window: int, min_lines: int) -> Column:
    """Chunk an array of lines and return each chunk's 1-based `first` line and `length`."""
    n_lines = F.size(lines)

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(_: Column, i: Column) -> Column:
            rotated = (
                _rotate_bits(F.get(hashes, i - lag), lag) for lag in range(window)
            )
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        return F.transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            neighbours = (
                pos - 1 + offset for offset in range(1 - min_lines, min_lines) if offset
            )
            is_lower = (
                F.get(rolling_hashes, pos - 1) < F.get(rolling_hashes, i)
                for i in neighbours
            )
            is_local_min = reduce(
                operator.and_, is_lower, pos.between(min_lines, n_lines - min_lines)
            )
            return (pos == 0) | (pos == n_lines) | is_local_min

        return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)

    def build_spans(boundaries: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            return F.struct(
                (start + 1).alias("first"), (boundaries[i + 1] - start).alias("length")
            )

        return F.transform(F.slice(boundaries, 1, F.size(boundaries) - 1), build_span)

    return let(
        let(
            let(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_boundaries,
        ),
        build_spans,
    )


def passage_spans(lines: Column, word_threshold: int) -> Column:
    """Return short spans of more than `word_threshold` words.

    Any passage above the threshold is fully covered by the spans within it. The spans are the
    shortest runs starting and ending at each non-blank line, plus any two long lines with the blank
    lines between them, which no shortest run covers.
    """

    def repeat_line_number(line: Column, i: Column) -> Column:
        count = F.least(
            F.regexp_count(line, F.lit(WORD_PATTERN)), F.lit(word_threshold + 1)
        )
        return F.array_repeat(i + 1, count)

    def build_spans(word_to_line: Column) -> Column:
        def get_line_no(word_index: Column) -> Column:
            return F.get(word_to_line, word_index)

        def build_span(first_word: Column, last_word: Column) -> Column:
            length = get_line_no(last_word) - get_line_no(first_word) + 1
            return F.struct(
                get_line_no(first_word).alias("first"), length.alias("length")
            )

        def spans_at_line_break(after: Column) -> Column:
            before = after - 1
            ending = build_span(before - word_threshold, before)
            starting = build_span(after, after + word_threshold)
            crossing = build_span(before, after)
            is_gap = (
                (crossing["length"] > 2)
                & (ending["length"] == 1)
                & (starting["length"] == 1)
            )
            return F.array(ending, F.when(is_gap, crossing), starting)

        positions = F.sequence(F.lit(0), F.array_size(word_to_line))
        line_breaks = F.filter(
            positions, lambda i: ~get_line_no(i).eqNullSafe(get_line_no(i - 1))
        )
        spans = F.flatten(F.transform(line_breaks, spans_at_line_break))
        return F.filter(spans, lambda span: span["length"].isNotNull())

    return let(F.flatten(F.transform(lines, repeat_line_number)), build_spans)


def chunk_hash(chunk: Column) -> Column:
    """Hash a chunk to find candidate duplicates before comparing bytes."""
    return F.xxhash64(chunk)


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate spans, packing them as integers to avoid Spark's pairwise struct comparison."""

    def unpack_span(packed: Column) -> Column:
        first = F.shiftright(packed, 32).cast("int")
        length = (packed % 2**32).cast("int")
        return F.struct(first.alias("first"), length.alias("length"))

    packed_spans = F.transform(
        spans, lambda span: span["first"] * 2**32 + span["length"]
    )
    return F.transform(F.array_distinct(packed_spans), unpack_span)


def _find_candidate_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """For each `doc`, collect the `spans` of its `lines` with a non-unique hash into `suspects`."""
    texts = with_columns_no_pushdown(
        docs.select(doc_key(), "text"), lines=_split_lines("text")
    )
    # Exploding a plain column uses codegen, which avoids copying the lines for each span.
    texts = with_columns_no_pushdown(texts, spans=spans)
    chunks = texts.select("doc", "lines", F.explode("spans").alias("span"))
    chunks = with_columns_no_pushdown(chunks, chunk=_chunk_text()).filter(
        F.col("chunk").rlike(r"\S")
    )
    hashed = chunks.select("doc", "span", chunk_hash(F.col("chunk")).alias("hash"))
    hashed = checkpoint_to_parquet(hashed, "line-chunks")
    agg_exprs = F.min(F.struct("doc", "span")).alias("place"), F.count("*").alias(
        "places"
    )
    unique = (
        hashed.groupBy("hash").agg(*agg_exprs).filter("places = 1").select("place.*")
    )
    candidates = hashed.join(unique, ["doc", "span"], "left_anti")
    return candidates.groupBy("doc").agg(F.collect_set("span").alias("suspects"))


def _find_duplicate_spans(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each `doc`, collect the sorted spans that duplicate earlier content into `removed`."""
    candidates = checkpoint_to_parquet(candidates, "suspect-chunks")
    chunks = _with_lines(docs, candidates, "inner").withColumn(
        "span", F.explode("suspects")
    )
    first_occurrences = (
        chunks.select(
            _chunk_text().alias("chunk"), F.struct("doc", "span").alias("place")
        )
        .groupBy("chunk")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    spans = candidates.select("doc", F.explode("suspects").alias("span"))
    duplicates = spans.join(first_occurrences, ["doc", "span"], "left_anti")
    removed = F.sort_array(F.collect_list("span")).alias("removed")
    return _merge_overlapping_spans(duplicates).groupBy("doc").agg(removed)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each `doc`."""
    doc_window = Window.partitionBy("doc").orderBy("span")
    first = F.col("span.first")
    end = F.col("span.first") + F.col("span.length")
    max_prev_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_span = F.struct(
        F.min(first).alias("first"), (F.max(end) - F.min(first)).alias("length")
    )
    return (
        spans.withColumn("opens", first >= max_prev_end)
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy("doc", "stretch")
        .agg(merged_span.alias("span"))
    )


def _with_lines(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each `row` to the spans of its `doc`, and split its text into `lines`.

    Both callers use the full row and a sort-merge join, so Spark reuses one shuffle of the corpus.
    """
    joined = pack_rows(docs).join(spans.hint("merge"), "doc", how)
    return with_columns_no_pushdown(
        joined, lines=let(F.col("row"), lambda row: _split_lines(row["text"]))
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _chunk_text() -> Column:
    return F.array_join(
        F.slice("lines", F.col("span.first"), F.col("span.length")), "\n"
    )


def _rotate_bits(value: Column, bits: int) -> Column:
    rotated = F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )
    return F.coalesce(rotated, F.lit(0))


def _remove_spans(lines: str, removed: str) -> Column:
    """Rebuild the text from the lines outside the removed spans."""
    starts = F.array_prepend(
        F.transform(removed, lambda span: span["first"] + span["length"]), 1
    )
    ends = F.array_append(F.col(removed)["first"], F.size(lines) + 1)
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start, end - start)
    )
    return F.array_join(F.flatten(segments), "\n")
