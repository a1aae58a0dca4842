"""Newton solvers for small, dense problems on training examples already sampled by Spark."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_linear_svm(
    features: np.ndarray, signed_labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised, weighted squared hinge loss."""
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.diag([*np.ones(features.shape[1] - 1), 0.1])
    support = np.ones(len(signed_labels), bool)
    for _ in range(MAX_STEPS):
        sqrt_weights = np.sqrt(sample_weights[support]).astype(features.dtype)
        scaled = features[support] * sqrt_weights[:, None]
        solution = np.linalg.solve(
            scaled.T @ scaled + penalty,
            (sqrt_weights * signed_labels[support]) @ scaled,
        )
        prev_support = support
        support = signed_labels * (features @ solution.astype(features.dtype)) < 1
        if np.array_equal(prev_support, support):
            break
    return solution[:-1], float(solution[-1])


def fit_platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using Platt's smoothed targets."""
    num_pos = labels.sum()
    num_neg = len(labels) - num_pos
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(MAX_STEPS):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, (targets - probs) @ inputs)
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
