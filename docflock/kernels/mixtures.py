"""Infer topic mixtures for one batch of word counts, given fixed topics."""

from __future__ import annotations

import numpy as np

from docflock.kernels.blocks import SparseBlock

_DOCUMENTS_PER_CHUNK = 256

# A mixture has converged when no weight changes by more than the tolerance over this many steps.
_CONVERGENCE_CHECK_INTERVAL = 4
_TOLERANCE = 5e-3

# Prior pseudocount for each topic in each document.
_TOPIC_PRIOR = 0.1


def infer_mixtures(
    counts: SparseBlock, topics: np.ndarray, expected_counts: np.ndarray | None = None
) -> np.ndarray:
    """Return one row of topic weights per document, estimated by expectation-maximization.

    ``topics`` has one row of word probabilities per topic. Each step computes the topic
    responsibilities for every word and re-estimates the weights from them, until convergence. The
    final count-weighted responsibilities are added in place to ``expected_counts``, which has the
    same shape as ``topics``.
    """
    mixtures = np.full((len(topics), len(counts.sizes)), 1 / len(topics))
    nonempty_rows = np.flatnonzero(counts.sizes)
    for start in range(0, len(nonempty_rows), _DOCUMENTS_PER_CHUNK):
        rows = active_rows = nonempty_rows[start : start + _DOCUMENTS_PER_CHUNK]
        while len(active_rows):
            chunk = counts.take(active_rows)
            weights = mixtures[:, active_rows]
            likelihoods = topics.take(chunk.dims, axis=1)
            for _ in range(_CONVERGENCE_CHECK_INTERVAL):
                resp = _compute_responsibilities(chunk, weights, likelihoods)
                weights = np.add.reduceat(resp, chunk.starts, axis=1) + _TOPIC_PRIOR
            weights /= weights.sum(axis=0)
            unconverged = (
                np.abs(weights - mixtures[:, active_rows]).max(axis=0) > _TOLERANCE
            )
            mixtures[:, active_rows], active_rows = weights, active_rows[unconverged]
        if expected_counts is not None:
            chunk = counts.take(rows)
            resp = _compute_responsibilities(
                chunk, mixtures[:, rows], topics.take(chunk.dims, axis=1)
            )
            for topic_counts, topic_resp in zip(expected_counts, resp):
                np.add.at(topic_counts, chunk.dims, topic_resp)
    return mixtures.T


def _compute_responsibilities(
    chunk: SparseBlock, weights: np.ndarray, likelihoods: np.ndarray
) -> np.ndarray:
    resp = np.repeat(weights, chunk.sizes, axis=1) * likelihoods
    resp *= chunk.values / resp.sum(axis=0)
    return resp
