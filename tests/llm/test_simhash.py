"""Tests for SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from beatwatch.llm import covering
from beatwatch.llm.covering import build_covering_family, find_near_duplicate_edges
from beatwatch.llm.simhash import drop_near_duplicates, simhash
from beatwatch.sources.tables import create_small_df
from tests.checking import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_words,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def plain_fingerprint(text):
    words = split_words(text)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def is_within_hamming_radius(a, b, radius=2):
    return ((a ^ b) % 2**64).bit_count() <= radius


def reference_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    ("free", "radius"), [(-1, 0), (-1, 1), (-1, 2), (-1, 3), (0xF0F0F1, 2)]
)
def test_masks_cover_every_bit_difference_within_radius(free, radius):
    family = build_covering_family(free, radius)
    assert len(family) == 2 ** (radius + 1) - 1 and free not in family
    for bits in combinations([1 << n for n in range(64) if free >> n & 1], radius):
        assert any(sum(bits) & ~ignore_mask == 0 for ignore_mask in family)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        "a b",
        "a b c",
        "a b c d",
        " A\tb\nC a b c a b c ",
    ]
    actual = documents(spark, texts).select("doc_id", simhash("text"))
    assert_rows(actual, enumerate(map(plain_fingerprint, texts)))
    assert plain_fingerprint("A  b") == spark.sql("SELECT xxhash64('a b')").first()[0]


@pytest.mark.parametrize("max_members", [6, 1024])
def test_oversized_buckets_preserve_connected_components(
    spark, monkeypatch, max_members
):
    monkeypatch.setattr(covering, "MAX_BUCKET_MEMBERS", max_members)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    free_bits = [*range(0, 64, 4), 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(free_bits, n % 8)) for n in range(500)
    )
    hashes = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    edges = find_near_duplicate_edges(
        create_small_df(spark, zip(hashes), "fingerprint bigint"), 2
    ).collect()
    expected = reference_component_labels(
        hashes, (p for p in combinations(hashes, 2) if is_within_hamming_radius(*p))
    )
    assert reference_component_labels(hashes, edges) == expected
    assert 10 < len(set(expected.values())) < len(hashes) - 100


def test_deduplicates_empty_texts_and_identical_rows(spark):
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (None, "One")]))
    dropped = [(2, ""), EDGE_CASE_ROWS[2], (None, "One")]
    assert_rows(
        drop_near_duplicates(docs),
        {row for row in docs.collect() if row[:2] not in dropped},
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
