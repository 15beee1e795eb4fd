"""Parameter sweeps: cluster one corpus with different k and seeds, sharing scans across runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.operators.seeding import (
    lookup_run_seeds,
    sample_centroids,
    seed_centroids_strict,
)
from docflock.operators.sizing import join_lookup
from docflock.plans.clustering import (
    SWEEP_RULES,
    Clustering,
    IterationProgress,
    fit_runs,
    iteration_history,
)
from docflock.plans.iterations import FitRules
from docflock.sources.config import validate_runs


@dataclass(frozen=True)
class Sweep:
    """The configured ``runs``, their initial ``seeds``, and the fitted ``clustering``."""

    runs: DataFrame
    seeds: DataFrame
    clustering: Clustering

    @property
    def scores(self) -> DataFrame:
        return self._labelled(self.clustering.scores)

    @property
    def history(self) -> DataFrame:
        return self._labelled(iteration_history(self.clustering))

    @property
    def assignments(self) -> DataFrame:
        """One row per fitted run and document, labelled with the run's ``k``."""
        clusters = self.clustering.clusters
        run_sizes = self._labelled(
            clusters.groupBy("run_id").agg(F.sum("cluster_size").alias("_rows"))
        )
        assignments = self.clustering.assignments
        joined = join_lookup(
            assignments, run_sizes, ["run_id"], "_rows", ["doc_id"], expect_few=True
        )
        return joined.drop("_rows")

    @property
    def rejected(self) -> DataFrame:
        """The configuration lines that were not fitted, each with a ``reason``."""
        unmatched_seeds = (
            self.seeds.filter(F.col("centroid").isNull())
            .groupBy("run_id")
            .agg(F.min_by("doc_id", "cluster_id").alias("unknown_id"))
        )
        reason = F.when(F.col("status") == "invalid", "invalid line").otherwise(
            F.concat(F.lit("unknown document "), "unknown_id")
        )
        return (
            self.runs.join(unmatched_seeds, "run_id", "left")
            .select(
                "run_id", "file_name", "line_no", "line_text", reason.alias("reason")
            )
            .filter(F.col("reason").isNotNull())
        )

    def _labelled(self, table: DataFrame) -> DataFrame:
        return self.runs.select("run_id", "k").join(table, "run_id")


def sweep_seeds(
    documents: DataFrame, runs: DataFrame, seed: int = 0, strict: bool = False
) -> DataFrame:
    """Look up the seed documents of runs that list them, and sample seeds for the random runs.

    In ``strict`` mode, an invalid line or an unknown id raises an error.
    """
    if strict:
        validate_runs(runs)
    documents = documents.select("doc_id", "features")
    seeds = (seed_centroids_strict if strict else lookup_run_seeds)(documents, runs)
    random_runs = runs.filter(F.col("status") == "random")
    if random_runs.isEmpty():
        return seeds
    sampled_seeds = sample_centroids(documents, random_runs, seed)
    return seeds.unionByName(sampled_seeds.withColumn("accepted", F.lit(True)))


def fit_sweep(
    documents: DataFrame,
    runs: DataFrame,
    seeds: DataFrame,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SWEEP_RULES,
    checkpoint_dir: str | None = None,
    listener: Callable[[IterationProgress], None] | None = None,
) -> Sweep:
    """Fit the runs accepted by ``sweep_seeds``; see ``fit_runs`` for checkpointing and resuming."""
    accepted_seeds = seeds.filter("accepted")
    return Sweep(
        runs,
        seeds,
        fit_runs(documents, accepted_seeds, width, rules, checkpoint_dir, listener),
    )


def sweep_clusters(
    documents: DataFrame,
    runs: DataFrame,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SWEEP_RULES,
    seed: int = 0,
    strict: bool = False,
) -> Sweep:
    """Cluster documents with unique ids once per run. Each result matches a standalone fit."""
    return fit_sweep(
        documents, runs, sweep_seeds(documents, runs, seed, strict), width, rules
    )
