"""The single-run job: cluster a folder of XML dumps, initialized from given seed documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.jobs.ingest import POST_ORDER, run_corpus_stage
from docflock.jobs.workspace import Workspace, fingerprint_table, run_concurrently
from docflock.operators.features import IdfWeights, validate_width
from docflock.operators.seeding import seed_centroids
from docflock.plans.clustering import (
    SINGLE_RUN_RULES,
    IterationProgress,
    fit_runs,
    iteration_history,
)
from docflock.plans.iterations import FitRules
from docflock.plans.model import Model
from docflock.sinks.clusters import write_clusters
from docflock.sources.config import read_seed_ids
from docflock.storage import files


def single_run_job(
    spark: SparkSession,
    seeds_path: str,
    data: str,
    output: str,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
    text: bool = False,
    strict: bool = False,
    listener: Callable[[IterationProgress], None] | None = None,
) -> None:
    """Cluster the posts under ``data``, initialized from the documents listed in ``seeds_path``.

    ``data`` contains dumps or the output of ``vectorize_job``. Creates ``output`` with:

    - ``clusters/centroids`` and ``clusters/members``: every post with its vector and cluster
    - ``model``: the weights and centroids that the streaming jobs use to assign new posts
    - ``seeds``, ``history``: the initial centroids, and each iteration's shift and duration
    - ``corpus``: the output of ``vectorize_job``, including the list of rejected files
    - ``text``, if requested: one line per cluster

    Progress is checkpointed after every iteration, so an interrupted job resumes when it is rerun
    with the same arguments. In ``strict`` mode a malformed file fails the job.
    """
    validate_width(width)
    files.require_path_exists(spark, data, "the data folder")
    seed_ids = read_seed_ids(spark, seeds_path)
    workspace = Workspace(spark, output)

    corpus_dir = run_corpus_stage(workspace, data, width, strict)
    vectors = spark.read.parquet(f"{corpus_dir}/vectors")
    resolve_seeds = partial(seed_centroids, vectors, seed_ids, POST_ORDER, width)
    inputs = {"seeds": fingerprint_table(seed_ids), **asdict(rules)}
    initial_centroids = spark.read.parquet(
        workspace.table("seeds", resolve_seeds, **inputs)
    )
    result = fit_runs(
        vectors,
        initial_centroids,
        width,
        rules,
        workspace.path("_progress/iterations"),
        listener,
    )

    def make_writer(output_format: str) -> Callable[[str], None]:
        return lambda path: write_clusters(
            result.assignments, result.clusters, path, output_format, POST_ORDER
        )

    load_weights = partial(IdfWeights.load, spark, f"{corpus_dir}/weights", width)
    run_concurrently(
        spark,
        lambda: workspace.stage("clusters", make_writer("parquet")),
        lambda: workspace.stage("model", Model(load_weights(), result.centroids).write),
        lambda: workspace.table("history", lambda: iteration_history(result)),
    )
    if text:
        workspace.stage("text", make_writer("text"))
    workspace.finish()
