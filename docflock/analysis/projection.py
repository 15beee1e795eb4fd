"""Project the corpus to two dimensions with PCA, for plotting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH, is_nonzero
from docflock.kernels.blocks import directions
from docflock.operators.sums import sum_over_partitions


def compute_principal_axes(
    vectors: DataFrame, count: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the L2-normalized vectors and their top ``count`` principal axes as rows.

    The Gram matrix is computed in one scan. Appending a column of ones makes it also yield the mean
    and the row count. Each axis is oriented so that its largest-magnitude component is positive.
    """
    shape = (width + 1, width + 1)

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_gram = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [directions(batch["features"], width), np.ones(len(batch))]
            )
            partial_gram += augmented.T @ augmented
        return partial_gram

    gram = sum_over_partitions(vectors.select("features"), compute_partial_gram, shape)
    moments = gram / max(gram[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    axes = eigenvectors.T[::-1][:count]
    max_abs_indices = np.abs(axes).round(12).argmax(axis=1)
    return mean, axes * np.sign(axes[np.arange(count), max_abs_indices])[:, None]


def project_to_2d(vectors: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Drop zero vectors and add the first two principal components as ``x`` and ``y``."""
    vectors = vectors.filter(is_nonzero("features"))
    mean, axes = compute_principal_axes(vectors, 2, width)

    def project_onto(axis: np.ndarray) -> Column:
        def project_batch(features: pa.Array) -> pa.Array:
            return pa.array((directions(features, width) - mean) @ axis)

        return F.arrow_udf(project_batch, "double")("features")

    return vectors.withColumns({"x": project_onto(axes[0]), "y": project_onto(axes[1])})
