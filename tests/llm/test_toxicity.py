"""Tests for the string kernel against its definition and the toxicity classifier on held-out texts.

Toxic examples are generated by inserting insults into synthetic text.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from beatwatch.llm.sentence_labels import label_sentences
from beatwatch.llm.sentences import split_sentences
from beatwatch.llm.solvers import fit_linear_svm
from beatwatch.llm.string_kernel import SubsequenceKernel
from beatwatch.llm.toxicity import fit_toxicity_model, toxicity_scores
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_labels_df,
    make_edge_case_documents,
    random_text,
)

INSULTS = ["nitwit", "blockhead", "scoundrel", "numbskull"]
KERNEL = SubsequenceKernel()


def make_text_with_insults(seed, *insults):
    words = random_text(seed).split()
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def example(n):
    return (
        make_text_with_insults(n, INSULTS[n // 5 % 4]) if n % 5 == 0 else random_text(n)
    )


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in sorted(toxicity_scores(documents(spark, texts), model).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(example, range(300)), None, "", "unlabelled"]
    labels = [*(int(n % 5 == 0) for n in range(300)), 1, 0, None, 1]
    return fit_toxicity_model(documents(spark, texts), make_labels_df(spark, labels))


def test_kernel_matrix_and_lookup_table_match_reference():
    def subsequence_features(word):
        padded, occurrences = f" {word} ", []
        for length in KERNEL.lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    skips := positions[-1] - positions[0] + 1 - length
                ) <= KERNEL.max_skips:
                    occurrences.append(
                        ("".join(padded[p] for p in positions), KERNEL.decay**skips)
                    )
        features = Counter()
        for subsequence, weight in occurrences:
            features[subsequence] += weight / math.hypot(*(w for _, w in occurrences))
        return features

    words = ["nitwit", "nitxwit", "twin", "banana", "é", ""]
    vectors = [subsequence_features(word) for word in words]
    expected = np.array(
        [[sum(a[u] * b[u] for u in a) for b in vectors] for a in vectors]
    )
    words, weights = pa.array(words), np.arange(6.0)
    assert KERNEL.matrix(words, words) == pytest.approx(expected, abs=1e-6)
    assert KERNEL.apply(words, KERNEL.fold(words, weights)) == pytest.approx(
        expected @ weights
    )


def test_linear_svm_maximises_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    labels = np.array([-1, -1, 1, 1])
    weights, bias = fit_linear_svm(points, labels, np.full(4, 1e6))
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_splits_sentences_at_punctuation_newlines_and_document_boundaries():
    texts = pa.array(["A b, a! C-c\nd", None, " ".join(map(str, range(17)))])
    vocabulary, ids, starts, rows = split_sentences(texts)
    sentences = [
        set(vocabulary.take(part).to_pylist()) for part in np.split(ids, starts[1:])
    ]
    assert sentences[:3] == [{"a", "b"}, {"cc"}, {"d"}] and sentences[4:] == [{"16"}]
    assert rows.tolist() == [0, 0, 0, 2, 2]


def test_labels_only_insulting_sentences_as_toxic(spark):
    labels = make_labels_df(spark, [int(n % 5 == 0) for n in range(200)])
    examples = documents(spark, map(example, range(200))).join(labels, "doc_id")
    toxic = label_sentences(examples).filter("label = 1").collect()
    assert sum(row.cue in INSULTS for row in toxic) == 40 and len(toxic) < 50


def test_classifies_held_out_documents(spark, model):
    scores = collect_scores(spark, model, map(example, range(1000, 1200)))
    assert sum((score >= 0.3) != (n % 5 == 0) for n, score in enumerate(scores)) <= 2


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "BLOCKHEAD!!",
        "n.i.t.w.i.t",
        "n u m b s k u l l",
        "scounddrel",
        "blockxhead",
    ]
    texts = [
        *(make_text_with_insults(2000, insult) for insult in obfuscated),
        f"{LONG_TEXT}\nyou nitwit",
    ]
    *toxic_scores, clean_score = collect_scores(
        spark, model, [*texts, random_text(2000)]
    )
    assert min(toxic_scores) >= 0.3 > clean_score


def test_edge_case_rows_get_low_scores(spark, model):
    invalid_utf8 = spark.sql("SELECT 99L AS doc_id, string(X'41FF42') AS text")
    docs = make_edge_case_documents(spark).unionByName(
        invalid_utf8, allowMissingColumns=True
    )
    rows = toxicity_scores(docs, model).collect()
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert scores[1] == scores[2] == min(scores.values())
    assert collect_scores(spark, model, [None]) == [scores[1]] and not collect_scores(
        spark, model, []
    )


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.5), ([0] * 8, 0.1), ([1] * 8, 0.9)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, share):
    model = fit_toxicity_model(
        documents(spark, ["a few words"] * len(marks)), make_labels_df(spark, marks)
    )
    assert collect_scores(spark, model, ["a few words", None]) == pytest.approx(
        [share] * 2, abs=0.01
    )
