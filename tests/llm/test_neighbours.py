"""Tests for multi-index hashing and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from beatwatch.llm import neighbours
from beatwatch.llm.multi_index import BinaryEncoder, MultiIndex, hamming_distances
from beatwatch.llm.neighbours import build_index, exact_search, measure_recall, search
from beatwatch.sources.tables import create_small_df
from tests.checking import assert_rows
from tests.llm.corpus import with_conflicting_columns

POINTS = (
    np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32).astype(float)
)


def make_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id bigint, embedding array<float>")


def exact_neighbours(points, step):
    for query in range(0, len(points), step):
        distances = np.linalg.norm(points - points[query], axis=1).tolist()
        ranked = sorted(
            (d, neighbour)
            for neighbour, d in enumerate(distances)
            if neighbour != query
        )
        yield from (
            (query, rank, neighbour, d)
            for rank, (d, neighbour) in enumerate(ranked[:10], 1)
        )


@pytest.fixture(scope="module")
def cloud(spark):
    vectors = make_vectors_df(spark, enumerate(POINTS.tolist()))
    return build_index(vectors, max_sample=600), vectors.filter("vec_id % 50 = 0")


@pytest.mark.parametrize("size", [1, 40, 3000])
@pytest.mark.parametrize("radius", [0, 3, 31, 50, 128])
def test_multi_index_radius_search_matches_brute_force(size, radius):
    rng = np.random.default_rng(size)
    bits = rng.random((size, 128)) < rng.random((size, 1)) ** 2
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes, radius)
    for code in codes[:20]:
        expected = np.flatnonzero(hamming_distances(codes, code) <= radius)
        assert np.array_equal(index.within_radius(code), expected)


def test_learned_rotation_quantises_better_than_random_rotation():
    learned_rotation = BinaryEncoder.learn(POINTS, 64, seed=0).projection
    random_rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 24))).Q.T
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(24), abs=1e-9)
    assert (
        np.abs(POINTS @ learned_rotation).sum() > np.abs(POINTS @ random_rotation).sum()
    )


def test_recall_against_brute_force(cloud):
    index, queries = cloud
    codes = index.coder.encode(POINTS)
    assert (
        index.size == len(POINTS)
        and (hamming_distances(codes, codes[0]) <= index.radius).mean() < 1 / 3
    )
    assert_rows(exact_search(index, queries), exact_neighbours(POINTS, 50))
    assert measure_recall(index, queries) >= 0.95


def test_results_are_independent_of_shard_and_block_size(cloud, monkeypatch):
    expected = search(*cloud).collect()
    monkeypatch.setattr(neighbours, "MAX_TASK_COMPONENTS", 24 * 12)
    assert_rows(search(*cloud), expected)


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = [
        (0, [1, 0]),
        (5, [0, 1]),
        (4, [0, -1]),
        (3, [1, 0]),
        (3, [1, 0]),
        (6, [-2, 0]),
    ]
    invalid = [None, [], [0, -0.0], [1, None], [math.nan, 1], [-math.inf, 1], [1, 0, 0]]
    vectors = make_vectors_df(
        spark, [*valid, (6, [9, 9]), (None, [1, 0]), *enumerate(invalid, 10)]
    )
    vectors = with_conflicting_columns(vectors)
    actual = search(
        build_index(vectors, k=1), vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(
        actual, [(0, 1, 3, 0.0), (0, 2, 4, 2**0.5), (0, 3, 5, 2**0.5), (0, 4, 6, 3.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_search_is_empty_with_fewer_than_two_vectors(spark, rows):
    rows = make_vectors_df(spark, rows)
    assert search(build_index(rows), rows).isEmpty()
