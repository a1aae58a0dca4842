"""Tests for line-chunk deduplication against a pure-Python reference implementation."""

import random
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from beatwatch.llm import line_chunks
from beatwatch.llm.line_chunks import dedup_line_chunks, drop_repeated_lines
from tests.checking import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
)

PASSAGE = [random_text(seed, 6) for seed in range(1000, 1030)]


def random_lines(seed, count):
    return [random_text(f"{seed}/{line}", 6) for line in range(count)]


def split_into_chunks(text):
    lines = text.split("\n")
    windows = pairwise([0, *(xxh64_intdigest(line.encode(), 42) for line in lines)])
    hashes = [
        (curr ^ (prev << 1 | prev >> 63) ^ 2**63) % 2**64 for prev, curr in windows
    ]
    boundaries = [
        n for n in range(2, len(lines) - 1) if hashes[n - 2] > hashes[n - 1] < hashes[n]
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def find_repeated_passage_lines(lines, seen):
    """Yield line indices of repeated passages with over 50 words and non-blank first and last lines."""
    for start, end in combinations(range(len(lines) + 1), 2):
        passage = tuple(lines[start:end])
        if (
            passage[0].strip()
            and passage[-1].strip()
            and len(" ".join(passage).split()) > 50
        ):
            if passage in seen:
                yield from range(start, end)
            seen.add(passage)


def reference_dedup(texts):
    seen_chunks, seen_passages = set(), set()
    for doc_id, text in enumerate(texts):
        lines, start = text.split("\n"), 0
        removed = set(find_repeated_passage_lines(lines, seen_passages))
        for chunk in split_into_chunks(text):
            if chunk in seen_chunks and len(chunk) >= 2 and "".join(chunk).strip():
                removed.update(range(start, start + len(chunk)))
            seen_chunks.add(chunk)
            start += len(chunk)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def make_overlapping_texts():
    rng, texts = random.Random(1), []
    for n in range(60):
        start = rng.randrange(20)
        segments = [
            random_lines(n, n % 5),
            PASSAGE[start : start + rng.randrange(25)],
            [""] * (n % 3),
        ]
        texts.append(
            "\n".join(
                line for segment in rng.choices(segments, k=4) for line in segment
            )
        )
    return [*texts, "same line", "same line", "\n \n", "\n \n", "a\nb", "A\nb", "a\nb"]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_removes_exact_duplicate_chunks_after_first_occurrence(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            line_chunks, "chunk_hash", lambda chunk: F.length(chunk) % 2
        )
    deduped = dedup_line_chunks(documents(spark, make_overlapping_texts()))
    expected = list(reference_dedup(make_overlapping_texts()))
    assert_rows(deduped.select("doc_id", "text", "removed_lines"), expected)
    assert sum(removed for *_, removed in expected) > 300


def test_removes_entire_duplicate_passage_of_few_lines_at_any_offset(spark):
    even = [[51 // n + (line < 51 % n) for line in range(n)] for n in range(2, 9)]
    uneven = [[60, 1], [1, 60], [2, 45, 10, 1, 1], [60, 0, 0, 60], [30, 0, 30]]
    texts, expected = [], []
    for counts in even + uneven:
        passage = [
            random_text(f"{counts}/{line}", count) for line, count in enumerate(counts)
        ]
        for offset, tail in product(range(9), (0, 3)):
            n = len(texts)
            before = random_lines(n, offset)
            after = random_lines(-n - 1, tail)
            texts.append("\n".join(before + passage + after))
            deduped_row = "\n".join(before + after), [(offset + 1, len(passage))]
            expected.append(deduped_row if offset or tail else (texts[n], []))
    deduped = dedup_line_chunks(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.text, row.removed) for row in deduped] == expected


def test_overlapping_passages_match_brute_force(spark):
    rng = random.Random(2)
    pool = [
        random_text(count, count) for count in (0, 1, 2, 10, 24, 25, 26, 49, 50, 51, 70)
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(150)]
    texts.append("\n".join(random_lines("refrain", 2) * 12))
    deduped = dedup_line_chunks(documents(spark, texts))
    assert_rows(
        deduped.select("doc_id", "text", "removed_lines"), reference_dedup(texts)
    )


@pytest.mark.parametrize("min_lines", [1, 2])
def test_long_line_in_removed_chunk_is_counted_once(spark, min_lines):
    text = "\n".join(random_text(line, 60 if line % 3 else 6) for line in range(20))
    deduped = dedup_line_chunks(documents(spark, [text, text]), min_lines=min_lines)
    assert_rows(
        deduped.select("doc_id", "text", "removed_lines"), [(0, text, 0), (1, "", 20)]
    )


def test_drops_emptied_documents_and_updates_n_chars(spark):
    texts = ["\n".join(PASSAGE), "\n".join(PASSAGE), "\n".join([*PASSAGE, "more"]), ""]
    docs = documents(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    deduped = drop_repeated_lines(docs)
    assert deduped.dtypes == docs.dtypes
    length_checks = deduped.selectExpr(
        "doc_id", "n_chars = length(text)", "n_chars > 500"
    )
    assert_rows(length_checks, [(0, True, True), (2, True, False), (3, True, False)])


def test_edge_case_rows_without_repeated_lines_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert_rows(drop_repeated_lines(docs), docs.collect())
    assert dedup_line_chunks(documents(spark, [])).isEmpty()


def test_duplicate_rows_get_same_result_and_null_id_sorts_last(spark):
    long_text = EDGE_CASE_ROWS[5][1]
    docs = documents(
        spark, [(None, long_text), *[(5, long_text)] * 2, *[(6, long_text)] * 2]
    )
    removed = dedup_line_chunks(docs).select("doc_id", "removed_lines")
    assert_rows(removed, [(5, 0), (5, 0), (6, 5000), (6, 5000), (None, 5000)])
