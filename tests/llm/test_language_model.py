"""Tests comparing the language model with a dictionary-based reference implementation."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from beatwatch.llm import token_counts
from beatwatch.llm.bloom import (
    BYTES_PER_INSERTION,
    GROWTH,
    SEGMENT_BYTES,
    LEVEL_MIDPOINTS,
    build_filter,
)
from beatwatch.llm.language_model import bloom_scores, fit_bloom_model, unigram_scores
from beatwatch.llm.token_counts import count_tokens
from tests.checking import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
    split_words,
)

BOUNDARY_TOKEN = " "
PHRASE = "the quick brown fox jumps over the lazy dog"
TRAINING_TEXTS = [
    *(random_text(seed) for seed in range(60)),
    *[PHRASE] * 30,
    None,
    "",
    "ÉMILE One one",
]
SCORING_ROWS = dict.fromkeys([*EDGE_CASE_ROWS, (20, PHRASE), (21, random_text(99))])


def extract_bigrams(text):
    return list(pairwise([BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN]))


BIGRAM_COUNTS = Counter(
    pair for text in TRAINING_TEXTS for pair in extract_bigrams(text)
)
UNIGRAM_COUNTS = Counter(word for _, word in BIGRAM_COUNTS.elements())
DISTINCT_FOLLOWER_COUNTS = Counter(context for context, _ in BIGRAM_COUNTS)


def as_stored(count):
    return 1 + (
        LEVEL_MIDPOINTS[1 + int(math.log(count - 1, GROWTH))] if count > 1 else 0
    )


def reference_scores():
    total = 1 + sum(map(as_stored, UNIGRAM_COUNTS.values()))

    def bigram_probability(context, word):
        backoff = (
            (10 + as_stored(DISTINCT_FOLLOWER_COUNTS[context]))
            * as_stored(UNIGRAM_COUNTS[word])
            / total
        )
        return (as_stored(BIGRAM_COUNTS[context, word]) - 1 + backoff) / (
            10 + as_stored(UNIGRAM_COUNTS[context])
        )

    return [
        sum(
            math.log10(min(bigram_probability(*pair), 1))
            for pair in extract_bigrams(text)
        )
        for _, text in SCORING_ROWS
    ]


@pytest.fixture(scope="module")
def counts(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "MAX_UNMERGED_PAIRS", 10)
        return count_tokens(documents(spark, TRAINING_TEXTS))


def test_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    entries = spark.range(60_000).selectExpr(
        "xxhash64(id) AS key", "int(id % 5 + 1) AS level"
    )
    bloom = build_filter(entries, insertions=180_000)
    expected = entries.toArrow()
    errors = bloom.levels(expected["key"].to_numpy()) - expected["level"].to_numpy()
    assert errors.min() == 0 and (errors > 0).mean() < 0.01
    assert (bloom.levels(np.arange(60_000)) > 0).mean() < 0.01
    padding_bytes = (
        build_filter(entries, 900_000).bits.value.nbytes - 900_000 * BYTES_PER_INSERTION
    )
    assert 0 <= padding_bytes < SEGMENT_BYTES


def test_counts_are_exact(counts):
    assert (counts.tokens, counts.distinct_tokens) == (
        UNIGRAM_COUNTS.total(),
        len(UNIGRAM_COUNTS),
    )
    assert_rows(
        counts.words.drop("key"),
        [(n, DISTINCT_FOLLOWER_COUNTS[word]) for word, n in UNIGRAM_COUNTS.items()],
    )
    assert_rows(
        counts.pairs.select("count"), [(n,) for n in BIGRAM_COUNTS.values() if n > 1]
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 50, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark, counts, max_broadcast_words
):
    def build_expected_row(doc_id, text):
        freqs = [UNIGRAM_COUNTS[word] for _, word in extract_bigrams(text)]
        score = sum(
            math.log10((n + 1) / (UNIGRAM_COUNTS.total() + len(UNIGRAM_COUNTS) + 1))
            for n in freqs
        )
        return doc_id, len(freqs), sum(n > 0 for n in freqs), score

    scores = unigram_scores(
        make_edge_case_documents(spark), counts, max_broadcast_words
    )
    actual_df = scores.select(
        "doc.doc_id", "n_tokens", "n_known", "base_score"
    ).orderBy("base_score")
    assert_rows(
        actual_df,
        sorted(
            (build_expected_row(*row) for row in set(EDGE_CASE_ROWS)),
            key=lambda row: row[3],
        ),
    )


@pytest.mark.parametrize("max_filter_bytes", [600, 10**6])
def test_bloom_scores_match_reference_with_and_without_overflow(
    spark, counts, max_filter_bytes
):
    model = fit_bloom_model(counts, max_filter_bytes)
    assert (model.overflow is None) == (max_filter_bytes > 600)
    scores = bloom_scores(documents(spark, [*SCORING_ROWS, *EDGE_CASE_ROWS]), model)
    assert sorted(row.score for row in scores.collect()) == pytest.approx(
        sorted(reference_scores())
    )


def test_shuffling_words_lowers_score(spark, counts):
    shuffled_text = " ".join(random.Random(1).sample(PHRASE.split(), 9))
    scores = bloom_scores(
        documents(spark, [PHRASE, shuffled_text]), fit_bloom_model(counts)
    )
    original_row, shuffled_row = scores.orderBy("doc").collect()
    assert 0 > original_row.score > shuffled_row.score + 5


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    counts = count_tokens(empty_df)
    model = fit_bloom_model(counts)
    assert_rows(
        bloom_scores(documents(spark, ["a b"]), model).select("score"), [(0.0,)]
    )
    assert_rows(
        unigram_scores(documents(spark, ["a b"]), counts).drop("doc"), [(3, 0, 0.0)]
    )
    assert bloom_scores(empty_df, model).isEmpty()
