"""Convert documents to hashed TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.operators.features import (
    IdfWeights,
    apply_idf,
    fit_idf,
    compute_term_counts,
    to_dense,
    to_sparse,
)
from docflock.storage.scratch import materialize

# Wider vectors are mostly zeros, so they are stored as sparse maps instead of dense arrays.
MAX_DENSE_WIDTH = 1024


@dataclass(frozen=True)
class Corpus:
    """Documents with their ``features``, and the IDF weights fitted on them."""

    vectors: DataFrame
    weights: IdfWeights


def apply_idf_weights(term_counts: DataFrame, weights: IdfWeights) -> DataFrame:
    """Replace term ``counts`` with TF-IDF ``features``, dense or sparse depending on the width."""
    weighted = apply_idf(term_counts, weights)
    return (
        to_dense(weighted) if weights.width <= MAX_DENSE_WIDTH else to_sparse(weighted)
    )


def build_corpus_from_counts(
    term_counts: DataFrame, width: int = DEFAULT_WIDTH
) -> Corpus:
    """Fit and apply IDF weights on materialised ``counts``. This scans ``term_counts`` twice."""
    weights = fit_idf(term_counts, width)
    return Corpus(apply_idf_weights(term_counts, weights), weights)


def vectorize(documents: DataFrame, width: int = DEFAULT_WIDTH) -> Corpus:
    """Replace ``content`` with ``features``, using IDF weights fitted on these documents.

    The text is read once. Its term counts are materialised along with all other columns, so
    select only the required columns beforehand.
    """
    return build_corpus_from_counts(
        materialize(compute_term_counts(documents, width), "counts"), width
    )


def vectorize_with(documents: DataFrame, weights: IdfWeights) -> DataFrame:
    """Replace ``content`` with ``features`` using pre-fitted IDF weights. Supports streaming."""
    return apply_idf_weights(compute_term_counts(documents, weights.width), weights)
