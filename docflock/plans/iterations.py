"""K-means iteration loops that fit any number of runs at once.

Both loops yield one step per iteration: a table with one row per non-empty cluster. While a run is
active, ``centroid`` is the updated mean used by the next iteration. In the run's final step
(``finished``), it is the centroid that was used for the assignment. The steps therefore contain a
fit's history, its result, and all the state needed to resume it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import DISTANCE_EPSILON, is_sparse
from docflock.kernels.blocks import DenseBlock, SparseBlock, to_block, group_rows
from docflock.kernels.codebook import Codebook, CentroidAccumulator
from docflock.operators.assignment import (
    assign_clusters,
    validate_tie_break,
    ensure_row_numbers,
)
from docflock.operators.centroids import (
    centroid_shift,
    get_default_tolerance,
    update_centroids,
)
from docflock.operators.sums import sum_over_partitions
from docflock.settings import temporarily

# Above this many runs, vectors are first repartitioned by run to keep blocks large.
_MAX_SCATTERED_RUNS = 256

_VECTORS_PER_BLOCK = 2048

# Each row is a whole block, so Spark's default would produce 64 MB Arrow batches. Smaller batches
# let both the JVM and the Python worker reuse their buffers.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**20}


@dataclass(frozen=True)
class FitRules:
    """Stopping criteria for a run, and the tie-breaking rule for equidistant centroids.

    A run has converged when no cluster became empty and no coordinate moved by more than ``tol``.
    By default, ``tol`` is 0.01 for 49 or more dimensions, while lower-dimensional vectors must
    reach a fixed point. Reaching ``max_iter`` is not an error.
    """

    max_iter: int = 100
    tie: str = "last"
    tol: float | None = None

    def __post_init__(self) -> None:
        validate_tie_break(self.tie)
        if self.max_iter < 1:
            raise ValueError(f"max_iter must be at least 1, not {self.max_iter}")
        if self.tol is not None and not self.tol >= 0:
            raise ValueError(f"tol must not be negative, not {self.tol}")

    def tolerance(self, width: int) -> float:
        if self.tol is None:
            return get_default_tolerance(width)
        return max(self.tol, get_default_tolerance(1))


def iterate_with_broadcast(
    vectors: DataFrame,
    initial_centroids: pa.Table,
    width: int,
    rules: FitRules,
    last_iteration: int,
) -> Iterator[pa.Table]:
    """Iterate with centroids that fit the broadcast limit, starting after ``last_iteration``.

    The vectors are cached once as binary blocks. Each iteration is then a single scan in which
    every task multiplies its blocks by the centroids and emits partial sums, without shuffling
    any vectors.
    """
    block_cls = SparseBlock if is_sparse(vectors, "features") else DenseBlock
    run_ids, run_indices, cluster_ids, centroids = Codebook.arrays(
        initial_centroids, "run_id", width
    )
    codebook = Codebook(run_ids, run_indices, cluster_ids, centroids)
    blocks = _pack_vector_blocks(vectors, codebook, width).persist()
    try:
        partitions = blocks.rdd.getNumPartitions()
        iteration = last_iteration
        while len(centroids):
            iteration += 1
            start_time = time.perf_counter()
            totals = _compute_cluster_totals(
                blocks, partitions, block_cls, codebook, rules.tie
            )
            non_empty = totals.size > 0
            means = totals.sums / np.maximum(totals.size, 1)[:, None]
            shift = np.abs(means - centroids).max(axis=1)
            not_converged = ~non_empty | (shift > rules.tolerance(width))
            converged = (np.bincount(codebook.run_of, not_converged) == 0)[
                codebook.run_of
            ]
            finished = converged | (iteration >= rules.max_iter)
            step = {
                "run_id": run_ids.take(codebook.run_of),
                "iteration": np.full(len(non_empty), iteration, np.int32),
                "cluster_id": codebook.cluster_ids,
                "cluster_size": totals.size.astype(np.int64),
                "n_undefined": totals.n_undefined.astype(np.int64),
                "sse": totals.sse,
                "shift": np.where(shift < DISTANCE_EPSILON, 0.0, shift),
                "converged": converged,
                "finished": finished,
                "seconds": np.full(len(non_empty), time.perf_counter() - start_time),
                "centroid": block_cls.to_arrow(
                    np.where(finished[:, None], centroids, means)
                ),
            }
            yield pa.table(step).filter(non_empty)
            active = non_empty & ~finished
            centroids = means[active]
            codebook = Codebook(
                run_ids,
                codebook.run_of[active],
                codebook.cluster_ids[active],
                centroids,
            )
    finally:
        blocks.unpersist()


def _pack_vector_blocks(
    vectors: DataFrame, codebook: Codebook, width: int
) -> DataFrame:
    """Pack vectors into one (run, buffers) row per block. A null run means all runs use the block."""
    has_run_id = "run_id" in vectors.columns
    if has_run_id and len(codebook.runs) > _MAX_SCATTERED_RUNS:
        id_cols = [name for name in vectors.columns if name != "features"]
        vectors = vectors.repartitionByRange("run_id", F.xxhash64(*id_cols))
    vectors = (
        vectors.select("run_id", "features")
        if has_run_id
        else vectors.select("features")
    )
    if has_run_id:
        vectors = vectors.sortWithinPartitions("run_id")
    schema = pa.schema({"run": pa.int32(), "buffers": pa.list_(pa.binary())})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_block(batch["features"], width)
            groups = [(None, np.arange(len(batch)))]
            if has_run_id:
                groups = group_rows(codebook.locate(batch["run_id"]))
            packed = [
                {
                    "run": run,
                    "buffers": block.take(
                        rows[start : start + _VECTORS_PER_BLOCK]
                    ).pack(),
                }
                for run, rows in groups
                for start in range(0, len(rows), _VECTORS_PER_BLOCK)
            ]
            yield pa.RecordBatch.from_pylist(packed, schema)

    return vectors.mapInArrow(pack_partition, "run int, buffers array<binary>")


def _compute_cluster_totals(
    blocks: DataFrame, partitions: int, block_cls: type, codebook: Codebook, tie: str
) -> CentroidAccumulator:
    """Assign each vector to its nearest centroid and aggregate the totals per cluster."""
    active_runs = np.unique(codebook.run_of).tolist()

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        accumulator = CentroidAccumulator(codebook)
        for batch in batches:
            for run, buffers in zip(batch["run"].to_pylist(), batch["buffers"]):
                block = block_cls.unpack([buffer.as_buffer() for buffer in buffers])
                for run_index in active_runs if run is None else [run]:
                    accumulator.add(run_index, block, tie)
        return accumulator.cells

    if len(active_runs) < len(codebook.runs):
        blocks = blocks.filter(
            f"run IS NULL OR run IN ({', '.join(map(str, active_runs))})"
        )
    totals = CentroidAccumulator(codebook)
    with temporarily(blocks.sparkSession, _SMALL_ARROW_BATCH_CONF):
        totals.cells += sum_over_partitions(
            blocks, aggregate_partition, totals.cells.shape, partitions
        )
    return totals


def iterate_with_join(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int,
    rules: FitRules,
    last_iteration: int,
) -> Iterator[DataFrame]:
    """Iterate with any number of centroids, keeping them in a distributed DataFrame throughout.

    The vectors are materialized once before the first iteration, with unused columns dropped.
    """
    run_cols = ["run_id"] if "run_id" in vectors.columns else []
    vectors = ensure_row_numbers(vectors.select(*run_cols, "features"))
    iteration = last_iteration
    while not centroids.isEmpty():
        iteration += 1
        start_time = time.perf_counter()
        means = update_centroids(
            assign_clusters(vectors, centroids, width, tie=rules.tie), width
        )
        shifts = centroid_shift(means, centroids, rules.tolerance(width))
        finished = F.col("converged") | F.lit(iteration >= rules.max_iter)
        step = shifts.filter(F.col("mean").isNotNull()).select(
            "run_id",
            F.lit(iteration).alias("iteration"),
            "cluster_id",
            "cluster_size",
            "n_undefined",
            "sse",
            "shift",
            "converged",
            finished.alias("finished"),
            F.lit(time.perf_counter() - start_time).alias("seconds"),
            F.when(finished, F.col("centroid"))
            .otherwise(F.col("mean"))
            .alias("centroid"),
        )
        yield step
        centroids = step.filter(~F.col("finished"))
