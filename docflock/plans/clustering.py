"""K-means with cosine distance, unnormalised means and caller-supplied initial centroids.

``pyspark.ml.clustering.KMeans`` is not a substitute: it does not accept initial centroids,
normalises its means, rejects zero vectors, and fits only one run at a time.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH, is_sparse
from docflock.operators.assignment import assign_clusters, add_cluster_labels
from docflock.operators.seeding import (
    init_centroids_from_first,
    seed_centroids,
    drop_redundant_centroids,
)
from docflock.operators.sizing import (
    get_broadcast_limit,
    collect_if_small,
    estimate_vector_bytes,
)
from docflock.plans.iterations import (
    FitRules,
    iterate_with_broadcast,
    iterate_with_join,
)
from docflock.storage import files
from docflock.storage.scratch import make_scratch_path
from docflock.storage.versions import VersionStore

logger = logging.getLogger(__name__)

SINGLE_RUN_RULES = FitRules(max_iter=100, tie="last")
SWEEP_RULES = FitRules(max_iter=200, tie="first")

# Above this many initial centroids, dropping redundant duplicates is worth the cost.
_MAX_LOCAL_INITIAL_CENTROIDS = 500

_STEP_ROW_BYTES = 128


@dataclass(frozen=True)
class IterationProgress:
    """Progress event passed to the listener after each iteration has been recorded."""

    iteration: int
    seconds: float
    some_run_finished: bool


@dataclass(frozen=True)
class Clustering:
    """The result of one or more runs: the final assignments and the centroids that produced them."""

    vectors: DataFrame
    steps: DataFrame
    width: int
    rules: FitRules

    @property
    def clusters(self) -> DataFrame:
        """One row per run and non-empty cluster, with its size, error metrics and centroid."""
        final_steps = self.steps.filter("finished").withColumnRenamed(
            "iteration", "iterations"
        )
        return final_steps.drop("shift", "finished", "seconds")

    @property
    def centroids(self) -> DataFrame:
        return self.clusters.select("run_id", "cluster_id", "cluster_size", "centroid")

    @cached_property
    def assignments(self) -> DataFrame:
        """The input columns plus ``run_id``, ``cluster_id`` and ``distance``."""
        return self.assign(self.vectors)

    @cached_property
    def labels(self) -> DataFrame:
        """One row per vector, with its cluster for each run in ``labels``."""
        return add_cluster_labels(
            self.vectors, self.centroids, self.width, tie=self.rules.tie
        )

    @property
    def scores(self) -> DataFrame:
        """One row of metrics per run. Errors are aggregated during the fit, so no vectors are read."""
        return self.clusters.groupBy("run_id").agg(
            F.count("*").cast("int").alias("n_clusters"),
            F.max("iterations").alias("iterations"),
            F.bool_and("converged").alias("converged"),
            F.sum("sse").alias("sse"),
            F.sum("n_undefined").alias("n_undefined"),
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign ``vectors`` to the nearest fitted centroids."""
        return assign_clusters(vectors, self.centroids, self.width, tie=self.rules.tie)

    def with_outcome(self, df: DataFrame) -> DataFrame:
        """Add the ``iterations`` and ``converged`` columns of a single-run fit to ``df``."""
        outcome = self.clusters.select("iterations", "converged").first()
        iterations, converged = outcome or (0, False)
        return df.withColumns(
            {"iterations": F.lit(iterations), "converged": F.lit(converged)}
        )


def iteration_history(clustering: Clustering) -> DataFrame:
    """Return one row per run and iteration. Runs iterate together, so they share ``seconds``."""
    return clustering.steps.groupBy("run_id", "iteration").agg(
        F.count("*").cast("int").alias("n_clusters"),
        F.max("shift").alias("max_shift"),
        F.bool_and("converged").alias("converged"),
        F.max("seconds").alias("seconds"),
    )


class _InMemoryStepStore:
    """Stores steps in memory. Resuming is not supported, so only final centroids are kept."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema
        self.steps = []

    def add(self, iteration: int, step: pa.Table) -> None:
        finished_indices = pa.array(
            np.arange(step.num_rows), mask=~step["finished"].to_numpy()
        )
        final_centroids = step["centroid"].take(finished_indices)
        self.steps.append(
            step.drop_columns("centroid").append_column("centroid", final_centroids)
        )

    def read(self) -> DataFrame:
        rows = pa.concat_tables(self.steps).combine_chunks() if self.steps else []
        return self.spark.createDataFrame(rows, self.schema)


class _PersistentStepStore:
    """Checkpoints steps to a folder, committing each one atomically."""

    def __init__(self, spark: SparkSession, schema: str, folder: str):
        self.spark = spark
        self.schema = schema
        self.versions = VersionStore(spark, folder)

    def add(self, iteration: int, step: pa.Table | DataFrame) -> None:
        with self.versions.commit(iteration) as staging_path:
            if isinstance(step, DataFrame):
                step.write.parquet(staging_path)
            else:
                files.write_small_table(self.spark, staging_path, step)

    def read(self, *iterations: int) -> DataFrame:
        paths = map(self.versions.path, iterations or self.versions.numbers())
        return self.spark.read.schema(self.schema).parquet(*paths)


def _build_step_schema(vectors: DataFrame, initial_centroids: DataFrame) -> str:
    run_id_type = initial_centroids.schema["run_id"].dataType.simpleString()
    centroid_type = (
        "map<int, double>" if is_sparse(vectors, "features") else "array<double>"
    )
    return (
        f"run_id {run_id_type}, iteration int, cluster_id bigint, cluster_size bigint, n_undefined bigint, "
        "sse double, shift double, converged boolean, finished boolean, seconds double, "
        f"centroid {centroid_type}"
    )


def _any_run_finished(step: pa.Table | DataFrame) -> bool:
    if isinstance(step, DataFrame):
        return not step.filter("finished").isEmpty()
    return bool(step["finished"].to_numpy().any())


def fit_runs(
    vectors: DataFrame,
    initial_centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
    checkpoint_dir: str | None = None,
    listener: Callable[[IterationProgress], None] | None = None,
) -> Clustering:
    """Fit every run in ``initial_centroids``, a table of (run_id, cluster_id, centroid).

    All runs share each scan of the data but stop independently. If ``vectors`` has a ``run_id``
    column, each run clusters its own vectors. Otherwise every run clusters all of them.

    If ``checkpoint_dir`` is set, each iteration is saved there, and a later call with the same
    directory resumes after the last saved iteration.
    """
    spark = vectors.sparkSession
    schema = _build_step_schema(vectors, initial_centroids)
    step_store = _PersistentStepStore(
        spark, schema, checkpoint_dir or make_scratch_path(spark, "iterations")
    )
    last_iteration = step_store.versions.latest() or 0
    if last_iteration:
        logger.info("resuming after iteration %d", last_iteration)
        initial_centroids = step_store.read(last_iteration).filter(~F.col("finished"))
    initial_centroids = initial_centroids.select(
        "run_id", F.col("cluster_id").cast("bigint"), "centroid"
    )

    local_centroids = collect_if_small(initial_centroids, estimate_vector_bytes(width))
    if (
        local_centroids is None
        or local_centroids.num_rows > _MAX_LOCAL_INITIAL_CENTROIDS
    ):
        initial_centroids = drop_redundant_centroids(initial_centroids)
        local_centroids = collect_if_small(
            initial_centroids, estimate_vector_bytes(width)
        )
    if local_centroids is None:
        steps = iterate_with_join(
            vectors, initial_centroids, width, rules, last_iteration
        )
    else:
        steps = iterate_with_broadcast(
            vectors, local_centroids, width, rules, last_iteration
        )
        history_bytes = local_centroids.num_rows * rules.max_iter * _STEP_ROW_BYTES
        if checkpoint_dir is None and history_bytes <= get_broadcast_limit(spark):
            step_store = _InMemoryStepStore(spark, schema)

    with closing(steps):
        start_time = time.perf_counter()
        for iteration, step in enumerate(steps, last_iteration + 1):
            step_store.add(iteration, step)
            elapsed_seconds = time.perf_counter() - start_time
            logger.info("iteration %d took %.3f seconds", iteration, elapsed_seconds)
            if listener:
                listener(
                    IterationProgress(
                        iteration, elapsed_seconds, _any_run_finished(step)
                    )
                )
            start_time = time.perf_counter()
    return Clustering(vectors, step_store.read(), width, rules)


def fit_clusters(
    vectors: DataFrame,
    seed_ids: DataFrame,
    order_by: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
) -> Clustering:
    """Fit a single run on ``vectors``, initialised from the documents listed in ``seed_ids``.

    ``order_by`` breaks ties between seeds that share a ``doc_id``.
    """
    return fit_runs(
        vectors, seed_centroids(vectors, seed_ids, order_by, width), width, rules
    )


def fit_from_first_vectors(
    vectors: DataFrame,
    count: int,
    order_by: str,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
) -> Clustering:
    """Cluster ``vectors``, initialised from the first ``count`` rows (per ``run_id``, if present)."""
    return fit_runs(
        vectors, init_centroids_from_first(vectors, count, order_by), width, rules
    )
