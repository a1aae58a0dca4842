"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables: one per binned feature, plus a few for feature pairs.
Cyclic boosting adds a shallow tree to each table in turn, with one split per feature, so every
feature is updated equally often and each table can be interpreted as that feature's effect.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from beatwatch.llm.solvers import sigmoid

BINS, PAIR_BINS = 128, 16
LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup `table` of log odds with one axis for each of its `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        axes = zip(self.features, self.edges, strict=True)
        bin_indices = [
            np.searchsorted(bin_edges, values[:, feature])
            for feature, bin_edges in axes
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are the `intercept` plus the sum of its `terms`."""

    intercept: float
    terms: list[Term]

    def chances(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        effects = (term.table.ravel()[term.cells(values)] for term in self.terms)
        return sigmoid(sum(effects, np.full(len(values), self.intercept)))


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    max_pairs: int = 6,
    n_rounds: int = 80,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost main effects for `n_rounds`, then the top `max_pairs` interactions by residual gain.

    If either class is missing, return an intercept-only model using the smoothed log odds.
    """
    n_positives = int(labels.sum())
    intercept = math.log((n_positives + 1) / (len(labels) - n_positives + 1))
    if not 0 < n_positives < len(labels):
        return AdditiveModel(intercept, [])

    features = range(values.shape[1])
    logits = np.full(len(labels), intercept)
    fine_edges = [_compute_bin_edges(column, BINS) for column in values.T]
    main_effects = [Term.blank((feature,), fine_edges) for feature in features]
    _boost(main_effects, values, labels, logits, n_rounds, learning_rate)

    coarse_edges = [_compute_bin_edges(column, PAIR_BINS) for column in values.T]
    probabilities = sigmoid(logits)
    interactions = [
        Term.blank(pair, coarse_edges) for pair in combinations(features, 2)
    ]
    interactions.sort(
        key=lambda term: -_fit_tree(term, term.cells(values), labels, probabilities)[0]
    )
    _boost(
        interactions[:max_pairs], values, labels, logits, n_rounds // 2, learning_rate
    )
    return AdditiveModel(intercept, main_effects + interactions[:max_pairs])


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges between values: half at quantiles, half evenly spaced to catch wide gaps."""
    distinct = np.unique(column)
    fractions = np.linspace(0, 1, n_bins // 2)
    candidates = np.append(
        np.quantile(column, fractions), distinct[0] + fractions * np.ptp(distinct)
    )
    upper_indices = np.unique(np.searchsorted(distinct, candidates, "right"))
    upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating `logits` and each term's lookup table in place."""
    indices_by_term = [term.cells(values) for term in terms]
    for _ in range(n_rounds):
        for term, cell_indices in zip(terms, indices_by_term, strict=True):
            step = (
                learning_rate
                * _fit_tree(term, cell_indices, labels, sigmoid(logits))[1]
            )
            term.table[...] += step
            logits += step.ravel()[cell_indices]


def _fit_tree(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per axis and return its gain and per-cell Newton step."""
    shape = term.table.shape
    gradients, hessians = (
        _leaf_sums(np.bincount(cell_indices, weights, term.table.size).reshape(shape))
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    )
    steps = gradients / (hessians + LEAF_PENALTY)
    gains = (gradients * steps).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), shape)
    leaf_indices = (
        (np.arange(size) > split).astype(int)
        for size, split in zip(shape, splits, strict=True)
    )
    return (
        gains[splits],
        steps[:, *splits].reshape([2] * len(shape))[np.ix_(*leaf_indices)],
    )


def _leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Compute each leaf's histogram sum for every combination of split points."""
    leaves = [histogram]
    for axis in range(histogram.ndim):
        left_sums = (leaf.cumsum(axis) for leaf in leaves)
        leaves = [
            child
            for left in left_sums
            for child in (left, left.take([-1], axis) - left)
        ]
    return np.array(leaves)
