"""Tests for text features, the additive model and held-out classification. Low-quality text is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from beatwatch.llm.additive_model import fit_additive_model
from beatwatch.llm.documents import sample_labelled_docs
from beatwatch.llm.quality import drop_low_quality, fit_quality_model, quality_score
from beatwatch.llm.text_features import FEATURES, extract_text_features
from beatwatch.llm.words import slice_batch
from tests.checking import assert_rows
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_documents,
    random_text,
)

TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:6] for _ in range(9)),
]


def example(n):
    text = random_text(n, 20 + n % 90)
    return TEXT_CORRUPTIONS[n % 3](text.split()) if n % 4 == 0 else text


@pytest.fixture(scope="module")
def model(spark):
    labels = [*(int(n % 4 > 0) for n in range(400)), 0, None, 1]
    texts = [*map(example, range(400)), None, "unlabelled"]
    return fit_quality_model(documents(spark, texts), make_labels_df(spark, labels))


def test_short_text_features_are_independent_of_adjacent_rows():
    features = extract_text_features(
        pa.array(["no", "No no no | 1234", None, "", "1234"])
    )
    actual = dict(zip(FEATURES, features[1], strict=True))
    assert {name: value for name, value in actual.items() if value} == pytest.approx(
        dict(
            symbol_share=1 / 15,
            lower_case_share=5 / 15,
            upper_case_share=1 / 15,
            digit_share=4 / 15,
            space_share=4 / 15,
            log_words=math.log(6),
            log_mean_word_length=math.log(1 + 11 / 5),
            short_word_share=4 / 5,
            letterless_word_share=2 / 5,
            distinct_word_share=3 / 5,
            commonest_word_share=3 / 5,
            stutter_share=2 / 5,
            repeated_pair_share=1 / 5,
        )
    )
    assert (
        not features[2:4].any()
        and not extract_text_features(pa.nulls(2, pa.string())).any()
    )


def test_slice_batch_does_not_split_texts():
    texts = pa.array(["a" * 6, "b" * 25, None, "c" * 4, "d" * 9])
    assert list(slice_batch(texts, max_bytes=10)) == [slice(0, 2), slice(2, 5)]
    assert not list(slice_batch(texts[:0]))


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, size=(3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    baseline, pairwise_model = (
        fit_additive_model(features[:2000], labels[:2000], pairs) for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        (pairwise_model.chances(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.85
    assert ((baseline.chances(features[2000:]) > 0.5) == labels[2000:]).mean() < 0.6


def test_drops_only_low_quality_held_out_documents(spark, model):
    docs = documents(spark, [(n, example(n)) for n in range(1000, 1200)])
    filtered = drop_low_quality(docs, model, threshold=0.3).select("doc_id")
    assert_rows(filtered, [(n,) for n in range(1000, 1200) if n % 4])


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = make_edge_case_documents(spark)
    scores = dict(docs.select("text", quality_score("text", model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert_rows(drop_low_quality(docs, model, threshold=0), docs.collect())
    assert drop_low_quality(documents(spark, []), model, threshold=0).isEmpty()


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.5), ([0] * 8, 0.1), ([1] * 8, 0.9)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, share):
    model = fit_quality_model(
        documents(spark, ["words"] * len(marks)), make_labels_df(spark, marks)
    )
    assert_rows(
        documents(spark, [None]).select(quality_score("text", model)), [(share,)]
    )


def test_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, map(str, range(50)))
    labels = make_labels_df(spark, [0, 1, None, 7] * 100)
    sample = sample_labelled_docs(docs, labels, max_examples=10).collect()
    assert len(sample) == 10 and {row.label for row in sample} == {0, 1}
    assert_rows(
        sample_labelled_docs(docs.repartition(5), labels, max_examples=10), sample
    )
