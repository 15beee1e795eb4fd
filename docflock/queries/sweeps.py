"""Queries that run parameter sweeps over the vector table to evaluate k and the seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.analysis import agreement
from docflock.functions.text import extract_site_from_doc_id
from docflock.plans.sweep import Sweep, sweep_clusters
from docflock.queries import inputs
from docflock.sinks.clusters import write_sweep
from docflock.storage import files
from docflock.storage.scratch import store


def _run_sweep(spark: SparkSession, folder: str, chosen: Column) -> Sweep:
    runs = inputs.load_sweep_runs(spark, folder).filter(chosen)
    return sweep_clusters(
        inputs.materialize_latest_vectors(spark, folder).drop("vec_row"), runs
    )


def _run_explicit_seed_sweep(spark: SparkSession, folder: str) -> Sweep:
    return _run_sweep(spark, folder, F.col("status") != "random")


def sweep_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and score every sweep run that has explicit seeds.

    Writes ``assignments``, ``centroids``, ``scores`` and ``rejected_runs`` under ``output``.
    """
    output = inputs.resolve_output_folder(spark, output, "sweep")
    sweep = _run_explicit_seed_sweep(spark, folder)
    with files.publish(spark, output) as staging_path:
        write_sweep(sweep.assignments, f"{staging_path}/assignments")
        sweep.clustering.centroids.write.parquet(f"{staging_path}/centroids")
        sweep.scores.write.parquet(f"{staging_path}/scores")
        sweep.rejected.write.parquet(f"{staging_path}/rejected_runs")
    return spark.read.schema(sweep.scores.schema).parquet(f"{output}/scores")


def iteration_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the convergence history of each explicitly seeded run.

    The table written to ``output`` also includes the durations.
    """
    output = inputs.resolve_output_folder(spark, output, "history")
    history = store(_run_explicit_seed_sweep(spark, folder).history, output)
    return history.select(
        "run_id", "iteration", "k", "n_clusters", "max_shift", "converged"
    )


def random_start_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit runs that specify only k. ``seed_no`` records the sampled seeds for reproducibility."""
    sweep = _run_sweep(spark, folder, F.col("status") == "random")
    sampled_seeds = sweep.seeds.select(
        "run_id", "doc_id", F.col("cluster_id").alias("seed_no")
    )
    assignments = sweep.assignments.join(sampled_seeds, ["run_id", "doc_id"], "left")
    return assignments.select(
        "run_id", "doc_id", "k", "seed_no", "cluster_id", "distance"
    )


def best_run_per_k(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best run for each number of clusters, and flag the elbow of the error curve."""
    return agreement.select_best_runs(
        _run_explicit_seed_sweep(spark, folder).clustering.scores
    )


def sweep_site_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well each explicitly seeded run's clusters match the documents' source sites."""
    assignments = _run_explicit_seed_sweep(spark, folder).clustering.assignments
    return agreement.compute_label_agreement(
        assignments.withColumn("site", extract_site_from_doc_id("doc_id")), "site"
    )


def consensus_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of documents that share a cluster in every explicitly seeded run."""
    return agreement.compute_consensus_clusters(
        _run_explicit_seed_sweep(spark, folder).clustering.labels
    )
