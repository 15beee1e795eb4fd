"""Cumulative-link ordinal regression on sparse binary features.

The probability that a row's grade exceeds k is ``sigmoid(score - thresholds[k])``. The score is the
sum of the weights of the row's features, and the weights are shared across all thresholds.
"""

from __future__ import annotations

import numpy as np

from docflock.llm.adam import Adam

_MIN_GAP = 1e-3


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return ``P(grade > k)`` for each row and each threshold k."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - thresholds) / 2)


def fit(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    width: int,
    l1_penalty: float,
    steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``width`` weights and ordered thresholds by maximising the L1-penalised likelihood.

    ``row_indices`` and ``feature_indices`` are the coordinates of the ones in the design matrix.
    ``grades`` are numbered from 0, and every grade must occur. Weights are constrained to be
    non-negative, so adding a feature never lowers a score.
    """
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    weights = np.zeros(width)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    optimiser = Adam([weights, thresholds], rate=0.3, steps=steps)
    gap_offsets = _MIN_GAP * np.arange(len(thresholds))
    for _ in range(steps):
        scores = np.bincount(row_indices, weights[feature_indices], len(grades))
        score_grads, threshold_grads = compute_gradients(scores, thresholds, grades)
        optimiser.step(
            [
                np.bincount(feature_indices, score_grads[row_indices], width)
                + l1_penalty,
                threshold_grads,
            ]
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - gap_offsets) + gap_offsets
    return weights, thresholds


def compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    exceedance_probs = compute_exceedance_probabilities(scores, cutpoints)
    row_indices = np.arange(len(grades))
    prob_below = 1 - exceedance_probs[row_indices, grades]
    prob_above = exceedance_probs[row_indices, grades + 1]
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    cutpoint_grads = np.bincount(grades, prob_below + gap_term, len(cutpoints))
    cutpoint_grads -= np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    return prob_above - prob_below, cutpoint_grads[1:-1]
