"""Exact top-k inner product search over a vector approximation file (VA-file).

The file stores each page of vectors twice, in separate columns: at full precision, and quantised to
the grid cell index of each component. A search scans only the quantised cells, which give a lower
and an upper bound on every score. Each query then reads the few pages that can still contain a
result, and scores their exact vectors in descending order of upper bound until its top k is final.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docflock.llm.documents import materialize_and_release_shuffle
from docflock.llm.expressions import quoted_col
from docflock.operators.ranking import top_rows

# Approximate maximum number of queries and pages that one task compares.
BLOCK_QUERIES = 2048
BLOCK_PAGES = 64

_QUERY_BATCH_SIZE = 128
_PAGE_SCHEMA = "width int, marks binary, cells binary, ids binary, vectors binary"


@dataclass(frozen=True)
class VectorFile:
    """The materialized ``pages`` of an index, and whether their vectors have an integer type."""

    pages: DataFrame
    integral: bool


def build_vector_file(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 6,
    page_rows: int = 2048,
) -> VectorFile:
    """Quantise every vector to ``bits`` per component, in one pass without a shuffle.

    Each page uses its own quantiles as cell boundaries, so no sampling or training is needed.
    Rows are dropped if the id or vector is null, or a component is null or not finite. Shorter
    vectors, including empty ones, are treated as zero-padded. Duplicate rows are kept.
    """
    if not 1 <= bits <= 8 or page_rows < 1:
        raise ValueError("bits must be between 1 and 8, and page_rows positive")
    integral = _is_integral(vectors, vector_col)
    pack_pages = partial(_pack_pages, bits=bits, page_rows=page_rows)
    pages = _select_valid_vectors(vectors, id_col, vector_col, integral).mapInArrow(
        pack_pages, _PAGE_SCHEMA
    )
    # Page ids only need to be unique, and are materialized before anything depends on them.
    pages = pages.withColumn("page", F.monotonically_increasing_id())
    return VectorFile(materialize_and_release_shuffle(pages, "vector-file"), integral)


def search(
    file: VectorFile,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller ``vec_id``. Integer vectors get exact integer scores, which
    saturate at the range of a long. Invalid queries are dropped by the same rules as indexed rows.
    Queries are deduplicated, and an id with several vectors gets a ranking for each.
    """
    if k < 1:
        raise ValueError("k must be positive")
    integral = file.integral and _is_integral(queries, vector_col)
    query_df = _select_valid_vectors(queries, id_col, vector_col, integral).distinct()
    query_df = materialize_and_release_shuffle(
        query_df.withColumn("query", F.struct("id", F.xxhash64("vector"))), "queries"
    )

    bounds = materialize_and_release_shuffle(
        _scan_cells(file, query_df, k, skip_own_id), "bounds"
    )
    top_lower_bounds = top_rows(
        bounds.filter(F.isnull("page")), ["query"], [F.desc("bound")], k
    )
    thresholds = top_lower_bounds.filter(F.col("rank") == k).select(
        "query", F.col("bound").alias("floor")
    )
    candidates = (
        bounds.filter(F.isnotnull("page"))
        .join(
            query_df.join(thresholds, "query", "left").fillna({"floor": -math.inf}),
            "query",
        )
        .filter(F.col("bound") >= F.col("floor"))
    )
    score_page = partial(
        _compute_exact_scores,
        k=k,
        skip_own_id=skip_own_id,
        stored_integral=file.integral,
    )
    score_type = "long" if integral else "double"
    scored = _cogroup_with_pages(
        materialize_and_release_shuffle(candidates, "visits"), file.pages
    ).applyInArrow(
        score_page,
        f"query struct<id: long, col2: long>, vec_id long, score {score_type}",
    )
    top_k = top_rows(scored, ["query"], [F.desc("score"), "vec_id"], k)
    return top_k.select(F.col("query.id").alias("query_id"), "rank", "vec_id", "score")


def _is_integral(table: DataFrame, vector_col: str) -> bool:
    return isinstance(table.schema[vector_col].dataType.elementType, IntegralType)


def _select_valid_vectors(
    table: DataFrame, id_col: str, vector_col: str, integral: bool
) -> DataFrame:
    rows = table.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col)
        .cast("array<long>" if integral else "array<double>")
        .alias("vector"),
    )
    return rows.filter(F.isnotnull("id") & F.forall("vector", is_finite))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def _explode_range(count: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count) - 1))


def _scan_cells(
    file: VectorFile, query_df: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Compute score bounds for every pair of query block and page block, from the cells only.

    A row with a ``page`` is an upper bound on the query's scores in that page. A row with a null
    ``page`` is a lower bound on the score of one vector.
    """
    num_pages = file.pages.count()
    parallelism = query_df.sparkSession.sparkContext.defaultParallelism
    num_page_blocks = max(
        1, math.ceil(num_pages / BLOCK_PAGES), min(num_pages, parallelism)
    )
    num_query_blocks = max(1, math.ceil(query_df.count() / BLOCK_QUERIES))
    left = query_df.select(
        "*",
        F.pmod(F.xxhash64("query"), F.lit(num_query_blocks)).alias("query_block"),
        _explode_range(num_page_blocks).alias("page_block"),
    )
    right = file.pages.drop("vectors").select(
        "*",
        _explode_range(num_query_blocks).alias("query_block"),
        F.pmod(F.xxhash64("page"), F.lit(num_page_blocks)).alias("page_block"),
    )
    block_keys = ["query_block", "page_block"]
    return (
        left.groupBy(*block_keys)
        .cogroup(right.groupBy(*block_keys))
        .applyInArrow(
            partial(_compute_score_bounds, k=k, skip_own_id=skip_own_id),
            "query struct<id: long, col2: long>, page long, bound double",
        )
    )


def _cogroup_with_pages(candidates: DataFrame, pages: DataFrame):
    """Cogroup each candidate page with its queries, salting hot pages to limit skew."""
    salt_counts = candidates.groupBy("page").agg(
        F.ceil(F.count("*") / BLOCK_QUERIES).alias("shares")
    )
    left = candidates.join(salt_counts, "page").withColumn(
        "share", F.pmod(F.xxhash64("query"), "shares")
    )
    right = pages.join(salt_counts, "page").withColumn(
        "share", _explode_range(F.col("shares"))
    )
    return left.groupBy("page", "share").cogroup(
        right.drop("shares").groupBy("page", "share")
    )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(lengths), max(width or 1, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _pack_pages(
    batches: Iterator[pa.RecordBatch], bits: int, page_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, page_rows):
            rows = batch.slice(start, page_rows)
            matrix = _to_matrix(rows["vector"])
            columns = matrix.T.astype(np.float64)
            ranks = np.linspace(
                0, len(matrix) - 1, min(2**bits, len(matrix)) + 1
            ).astype(int)
            boundaries = np.sort(columns, axis=1)[:, ranks]
            cells = [
                np.searchsorted(edges[1:-1], column)
                for edges, column in zip(boundaries, columns)
            ]
            arrays = {
                "marks": boundaries,
                "cells": np.array(cells, np.uint8),
                "ids": rows["id"].to_numpy(),
                "vectors": matrix,
            }
            packed = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch(
                {"width": pa.array([len(boundaries)], pa.int32()), **packed}
            )


def _compute_page_bounds(
    page: dict, queries: pa.Table, skip_own_id: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query batch's vectors, and the lower and upper score bounds of each page row.

    Both bounds are negative infinity for rows that a query skips. They allow for rounding error.
    """
    width = page["width"]
    ids = np.frombuffer(page["ids"], np.int64)
    boundaries = np.frombuffer(page["marks"]).reshape(width, -1)
    cells = np.frombuffer(page["cells"], np.uint8).reshape(width, -1).astype(np.intp)
    low, high = (
        np.take_along_axis(boundaries, cells + offset, axis=1) / 2 for offset in (0, 1)
    )
    centres = high + low
    radii = high - low + 1e-15 * (width + 4) * (abs(low) + abs(high))
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        vectors = _to_matrix(batch["vector"], width)
        estimate = vectors @ centres
        max_error = abs(vectors.astype(np.float64)) @ radii
        lower, upper = estimate - max_error, estimate + max_error
        if vectors.dtype.kind == "i":
            lower, upper = (
                np.clip(bound, -(2.0**63), 2.0**63) for bound in (lower, upper)
            )
        if skip_own_id:
            is_self_match = batch["id"].to_numpy()[:, None] == ids
            lower[is_self_match] = upper[is_self_match] = -np.inf
        yield vectors, lower, upper


def _compute_score_bounds(
    queries: pa.Table, pages: pa.Table, *, k: int, skip_own_id: bool
) -> pa.Table:
    lower_bounds = np.full((queries.num_rows, k), -np.inf)
    upper_bounds = np.empty((queries.num_rows, pages.num_rows))
    for page_index, page in enumerate(pages.to_pylist()):
        offset = 0
        for _, lower, upper in _compute_page_bounds(page, queries, skip_own_id):
            rows = slice(offset, offset := offset + len(lower))
            lower_bounds[rows] = np.partition(
                np.hstack([lower_bounds[rows], lower]), -k
            )[:, -k:]
            upper_bounds[rows, page_index] = upper.max(axis=1)
    upper_bounds[upper_bounds < lower_bounds.min(axis=1, keepdims=True)] = -np.inf
    bounds = np.hstack([upper_bounds, lower_bounds])
    rows, columns = np.nonzero(bounds > -np.inf)
    page = pages["page"].take(pa.array(columns, mask=columns >= pages.num_rows))
    return pa.table(
        {
            "query": queries["query"].take(rows),
            "page": page,
            "bound": bounds[rows, columns],
        }
    )


def _scores(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute inner products independently of row position, so that duplicates tie exactly."""
    if (
        vector.dtype.kind == "i"
        and (abs(rows * 1.0) @ abs(vector * 1.0)).max(initial=0) > 2**62
    ):
        exact_scores = rows.astype(object) @ vector.astype(object)
        return np.clip(exact_scores, -(2**63), 2**63 - 1).astype(np.int64)
    return (rows * vector).sum(axis=1)


def _compute_exact_scores(
    visitors: pa.Table,
    pages: pa.Table,
    *,
    k: int,
    skip_own_id: bool,
    stored_integral: bool,
) -> pa.Table:
    (page,) = pages.to_pylist()
    ids = np.frombuffer(page["ids"], np.int64)
    page_vectors = np.frombuffer(
        page["vectors"], np.int64 if stored_integral else np.float64
    )
    page_vectors = page_vectors.reshape(len(ids), -1)
    thresholds = iter(visitors["floor"].to_pylist())
    results = []
    for vectors, _, upper in _compute_page_bounds(page, visitors, skip_own_id):
        for vector, bounds, threshold in zip(vectors, upper, thresholds):
            pending = np.flatnonzero((bounds >= threshold) & (bounds > -np.inf))
            pending = pending[np.argsort(-bounds[pending])]
            rows = pending[:0]
            scores = vector[:0]
            batch_size = k
            while len(pending) and (len(rows) < k or bounds[pending[0]] >= scores[-1]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 2 * batch_size
                rows = np.append(rows, batch)
                scores = np.append(scores, _scores(page_vectors[batch], vector))
                top_k = np.lexsort((~ids[rows], scores))[::-1][:k]
                rows, scores = rows[top_k], scores[top_k]
            results.append((ids[rows], scores))
    result_ids, scores = zip(*results)
    query_indices = np.repeat(np.arange(len(result_ids)), list(map(len, result_ids)))
    return pa.table(
        {
            "query": visitors["query"].take(query_indices),
            "vec_id": np.concatenate(result_ids),
            "score": np.concatenate(scores),
        }
    )
