"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel of two sentences is the sum of their word kernels, so an insult is recognised even when
it is inflected, elongated or has letters inserted. It is approximated with the Nystrom method, using
insults and similar benign words as landmarks. A text's score is that of its most toxic sentence.

Spark labels the sentences and mines all non-toxic ones for hard negatives. The SVM is trained on the
driver on those few thousand examples, then compiled into a fixed-size lookup table for scoring.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.llm.documents import sample_labelled_docs, checkpoint_to_parquet
from beatwatch.llm.sentence_labels import label_sentences
from beatwatch.llm.sentences import normalise_text, split_sentences
from beatwatch.llm.solvers import fit_linear_svm, fit_platt_scale
from beatwatch.llm.string_kernel import SubsequenceKernel
from beatwatch.llm.words import slice_batch

MINING_PASSES = 2
# Sample weight of a standalone cue, with or without an inserted character, relative to a sentence.
VARIANT_WEIGHT = 0.3
MIN_EIGENVALUE = 1e-3


@dataclass(frozen=True)
class SentenceClassifier:
    """Kernel SVM whose sentence margin is `bias` plus a weighted sum of word-landmark kernels."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def word_weights(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        table = self.kernel.fold(
            pa.array(self.landmarks, pa.string()), self.coefficients
        )
        return self.kernel.apply(words, table)

    def sentence_margins(self, sentences: pa.Array) -> pa.Array:
        """Return the margin of each tokenised sentence."""
        words = sentences.flatten().dictionary_encode()
        weights = self.word_weights(words.dictionary)[words.indices.to_numpy()]
        sentence_indices = pc.list_parent_indices(sentences).to_numpy()
        return pa.array(
            self.bias + np.bincount(sentence_indices, weights, len(sentences))
        )

    def text_margins(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum sentence margin, floored at that of an empty sentence."""
        max_sums = np.zeros(len(texts))
        for batch_slice in slice_batch(texts):
            vocabulary, word_ids, starts, row_indices = split_sentences(
                texts[batch_slice]
            )
            sums = np.add.reduceat(self.word_weights(vocabulary)[word_ids], starts)
            np.maximum.at(max_sums[batch_slice], row_indices, sums)
        return pa.array(self.bias + max_sums.round(9))


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and the Platt scaling parameters that map text margins to log odds."""

    machine: SentenceClassifier
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train on at most `max_examples` documents, or single sentences, with a `label` of 0 or 1.

    Null labels and labels without a matching document are ignored. Unless both toxic and non-toxic
    sentences are present, every text scores roughly the fraction of toxic examples, or 0.5 if there
    are no examples at all.
    """
    examples = checkpoint_to_parquet(
        sample_labelled_docs(docs, labels, max_examples), "toxicity-examples"
    )
    classifier = fit_sentence_classifier(label_sentences(examples))
    margins = examples.groupBy("doc_id", "label").agg(
        F.max(_text_margin(classifier)).alias("margin")
    )
    pairs = np.array(sorted(margins.select("margin", "label").collect())).reshape(-1, 2)
    return ToxicityModel(classifier, *fit_platt_scale(*pairs.T))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, its full text's toxicity probability, with no shuffle.

    Null and empty texts score the same as the least toxic text. Duplicate rows and null ids are
    scored normally, other columns are ignored, and empty input gives empty output.
    """
    log_odds = model.slope * _text_margin(model.machine) + model.intercept
    return docs.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def fit_sentence_classifier(
    sentences: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_sentences: int = 8000,
    max_landmarks: int = 720,
    cost: float = 2.0,
) -> SentenceClassifier:
    """Train on at most `max_sentences` sentences from the output of `label_sentences`.

    The first pass samples negatives at random. Each later pass adds hard negatives, those that the
    current classifier scores as most toxic, and uses their highest-weighted words as new landmarks.
    """
    num_passes = MINING_PASSES + 1
    positives = sentences.filter("label = 1").select("words", "cue")
    positives = _take_distinct(
        positives, F.xxhash64("words", "cue"), max_sentences // 2
    )
    cues = [
        cue
        for cue, _ in Counter(row.cue for row in positives).most_common(
            max_landmarks // 2
        )
    ]
    variants = [
        [f"{cue[:i]}_{cue[i:]}".strip("_")] for cue in cues for i in range(len(cue))
    ]

    classifier = SentenceClassifier(kernel, cues, np.zeros(len(cues)), 0.0)
    candidates, sort_key, negatives = (
        sentences.filter("label = 0").select("words"),
        F.xxhash64("words"),
        {},
    )
    for _ in range(num_passes if positives else 0):
        hard_negatives = [
            tuple(row.words)
            for row in _take_distinct(
                candidates, sort_key, max_sentences // 2 // num_passes
            )
        ]
        if not hard_negatives:
            break
        negatives |= dict.fromkeys(hard_negatives)
        landmarks = _extend_landmarks(
            classifier, hard_negatives, max_landmarks // 2 // num_passes
        )
        groups = [row.words for row in positives], variants, list(negatives)
        sizes = [len(group) for group in groups]
        labels = np.repeat([1, 1, -1], sizes)
        costs = cost * np.repeat([1, VARIANT_WEIGHT, 1], sizes)
        classifier = _fit_nystrom_svm(
            kernel, landmarks, pa.array(chain(*groups)), labels, costs
        )
        sort_key = -F.arrow_udf(classifier.sentence_margins, "double")("words")
    return classifier


def _text_margin(classifier: SentenceClassifier) -> Column:
    return F.arrow_udf(classifier.text_margins, "double")(normalise_text("text"))


def _take_distinct(sentences: DataFrame, sort_key: Column, limit: int) -> list:
    distinct = sentences.withColumn("words", F.array_sort("words")).distinct()
    return (
        distinct.withColumn("lot", sort_key)
        .orderBy("lot", *sentences.columns)
        .take(limit)
    )


def _extend_landmarks(
    classifier: SentenceClassifier, sentences: list[tuple], limit: int
) -> list[str]:
    existing = set(classifier.landmarks)
    words = [word for word in dict.fromkeys(chain(*sentences)) if word not in existing]
    weights = classifier.word_weights(pa.array(words, pa.string()))
    return [
        *classifier.landmarks,
        *(words[i] for i in np.argsort(-weights, kind="stable")[:limit]),
    ]


def _fit_nystrom_svm(
    kernel: SubsequenceKernel,
    landmarks: list[str],
    sentences: pa.ListArray,
    labels: np.ndarray,
    costs: np.ndarray,
) -> SentenceClassifier:
    """Fit a linear SVM on Nystrom features: landmark kernels whitened by the landmark Gram matrix."""
    landmark_array = pa.array(landmarks, pa.string())
    eigvals, eigvecs = np.linalg.eigh(
        kernel.matrix(landmark_array, landmark_array).astype(float)
    )
    whitening = eigvecs[:, eigvals > MIN_EIGENVALUE] / np.sqrt(
        eigvals[eigvals > MIN_EIGENVALUE]
    )

    words = sentences.flatten().dictionary_encode()
    word_kernels = kernel.matrix(words.dictionary, landmark_array)
    word_ids = words.indices.to_numpy()
    spans = pairwise(sentences.offsets.to_pylist())
    sentence_kernels = np.array(
        [word_kernels[word_ids[start:end]].sum(axis=0) for start, end in spans]
    )
    weights, bias = fit_linear_svm(
        sentence_kernels @ whitening.astype(np.float32), labels, costs
    )
    return SentenceClassifier(kernel, landmarks, whitening @ weights, bias)
