"""Tests for target allocation, the splitting tree and the resulting mixed corpus."""

from collections import Counter

import numpy as np
import pytest

from beatwatch.llm import mixing
from beatwatch.llm.mixing import build_mixed_corpus, plan_mixture, allocate_targets
from beatwatch.llm.splitting_tree import (
    sample_hypergeometric,
    permute_indices,
    allocate_shard_blocks,
)
from beatwatch.sources.tables import create_small_df
from tests.checking import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
    split_words,
)

COLUMNS = "doc_id bigint, text string, source string"
SOURCES = ["big", "big", "big", "big", "Small", None]
ROWS = [(n, random_text(n, 5 + n % 40), SOURCES[n % 6]) for n in range(300)]
SETTINGS = dict(weights=(3, 1, 2), volume=1.5, block_words=20, shard_blocks=100)


def test_redistributes_shortfall_of_capped_sources():
    assert allocate_targets([10, 1000, 100], [3, 1, 2], 1.0, 2) == [20, 890, 200]
    assert allocate_targets([100, 100, 0], [3, 1, 2], 1.0, 2) == [150, 50, 0]
    assert allocate_targets([10, 10], [1, 0], 5.0, 2) == [20, 0]
    with pytest.raises(ValueError, match="weights"):
        allocate_targets([10], [-1], 1.0, 2)


@pytest.mark.parametrize("quotas", [[5, 0, 17, 101], [3 * 10**10, 7 * 10**9, 1]])
def test_splitting_tree_meets_quotas_and_balances_shards(quotas):
    allocations = [
        allocate_shard_blocks(np.array(quotas), 7, shard, seed=1) for shard in range(7)
    ]
    offsets, counts = map(np.array, zip(*allocations, strict=True))
    assert counts.sum(axis=0).tolist() == quotas and np.ptp(counts.sum(axis=1)) <= 1
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)


def test_split_has_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(1)
    samples = np.array(
        [sample_hypergeometric(rng, np.array([10, 30, 60]), 40) for _ in range(4000)]
    )
    probs = np.array([0.1, 0.3, 0.6])
    assert samples.mean(axis=0) == pytest.approx(40 * probs, rel=0.03)
    assert samples.var(axis=0) == pytest.approx(
        40 * probs * (1 - probs) * 60 / 99, rel=0.1
    )


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_contains_each_block_once(size):
    blocks = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    ).tolist()
    assert sorted(blocks) == list(range(size)) and (
        size < 4 or blocks != sorted(blocks)
    )


def test_mixed_corpus_meets_targets_in_shuffled_shards(spark):
    docs = create_small_df(spark, ROWS, COLUMNS)
    mixture = plan_mixture(docs, **SETTINGS)
    corpus = build_mixed_corpus(docs, mixture).orderBy("shard", "position").collect()

    available_words = Counter()
    sampled_words = Counter()
    for _, text, source in ROWS:
        available_words[source] += len(split_words(text))
    for row in corpus:
        assert len(split_words(row.text)) == row.taken and ROWS[row.doc_id][
            1
        ].startswith(row.text)
        sampled_words[row.source] += row.taken
    capped = {"Small": 2 * available_words["Small"], None: 2 * available_words[None]}
    assert sampled_words == {
        **capped,
        "big": round(1.5 * available_words.total() - sum(capped.values())),
    }
    assert len({(row.doc_id, row.epoch) for row in corpus}) == len(corpus)
    assert {row.epoch for row in corpus} == {0, 1}

    for shard in {row.shard for row in corpus}:
        rows = [row for row in corpus if row.shard == shard]
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert {row.source for row in rows[: len(rows) // 2]} == set(SOURCES)

    replanned = plan_mixture(
        create_small_df(spark, ROWS[::-1], COLUMNS).repartition(5), **SETTINGS
    )
    assert_rows(replanned.draws, mixture.draws.collect())


def test_deduplicates_edge_case_rows_and_excludes_unweighted_sources(spark):
    rows = [*((*row, "a") for row in EDGE_CASE_ROWS), (30, "left out", "b")]
    docs = with_conflicting_columns(create_small_df(spark, rows, COLUMNS))
    corpus = build_mixed_corpus(docs, plan_mixture(docs, {"a": 1}, max_epochs=1))
    expected = [row for row in set(EDGE_CASE_ROWS) if split_words(row[1])]
    assert_rows(corpus.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_yields_empty_corpus(spark, rows):
    docs = create_small_df(spark, rows, COLUMNS)
    mixture = plan_mixture(docs, (1,))
    assert (
        mixture.documents.count() == len(rows)
        and build_mixed_corpus(docs, mixture).isEmpty()
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mixture(create_small_df(spark, ROWS, COLUMNS), (1,))
