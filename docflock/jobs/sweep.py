"""The sweep job: cluster a folder of XML dumps once per configuration line."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.jobs.ingest import POST_ORDER, run_corpus_stage
from docflock.jobs.workspace import Workspace, fingerprint_table, run_concurrently
from docflock.operators.documents import distinct_documents
from docflock.operators.features import validate_width
from docflock.plans.clustering import SWEEP_RULES, IterationProgress
from docflock.plans.iterations import FitRules
from docflock.plans.sweep import fit_sweep, sweep_seeds
from docflock.sinks.clusters import read_sweep_assignments, write_sweep
from docflock.sources.config import read_runs
from docflock.storage import files
from docflock.storage.scratch import materialize

logger = logging.getLogger(__name__)


def sweep_job(
    spark: SparkSession,
    input_dir: str,
    output: str,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SWEEP_RULES,
    seed: int = 0,
    text: bool = False,
    strict: bool = False,
    listener: Callable[[IterationProgress], None] | None = None,
) -> None:
    """Cluster the posts under ``input_dir/data`` once per line of ``input_dir/configuration``.

    Posts are deduplicated by id, keeping the last one. Runs without seed ids are initialized from
    documents sampled with ``seed``. Creates ``output`` with:

    - ``assignments``: each run's k and the member ids of its clusters
    - ``seeds``, ``centroids``: each run's initial and final centroids
    - ``scores``, ``history``: each run's error and iteration count, and each iteration's duration
    - ``rejected_runs``: invalid lines and runs that reference an unknown document
    - ``corpus``: the output of ``vectorize_job``, including the list of rejected files
    - ``text``, if requested: one line ``(k,(id,id),(id,...))`` per run

    The sampled seeds and every iteration are checkpointed, so an interrupted job resumes when it is
    rerun with the same arguments. In ``strict`` mode any rejection fails the job.
    """
    validate_width(width)
    data = f"{input_dir}/data"
    files.require_path_exists(spark, data, "the data folder")
    runs = read_runs(spark, f"{input_dir}/configuration", strict)
    workspace = Workspace(spark, output)

    corpus_dir = run_corpus_stage(workspace, data, width, strict)
    deduplicated = distinct_documents(
        spark.read.parquet(f"{corpus_dir}/vectors"), *POST_ORDER
    )
    documents = materialize(deduplicated.select("doc_id", "features"), "documents")
    select_seeds = partial(sweep_seeds, documents, runs, seed, strict)
    inputs = {"configuration": fingerprint_table(runs), "seed": seed, **asdict(rules)}
    seeds = spark.read.parquet(workspace.table("seeds", select_seeds, **inputs))
    checkpoint_dir = workspace.path("_progress/iterations")
    sweep = fit_sweep(documents, runs, seeds, width, rules, checkpoint_dir, listener)

    statuses = runs.select("run_id", "status")
    run_concurrently(
        spark,
        lambda: workspace.stage(
            "assignments", lambda path: write_sweep(sweep.assignments, path)
        ),
        lambda: workspace.table("centroids", lambda: sweep.clustering.centroids),
        lambda: workspace.table(
            "scores", lambda: statuses.join(sweep.scores, "run_id")
        ),
        lambda: workspace.table("history", lambda: sweep.history),
        lambda: workspace.table("rejected_runs", lambda: sweep.rejected),
    )
    if text:
        saved_assignments = read_sweep_assignments(spark, workspace.path("assignments"))
        workspace.stage(
            "text", lambda path: write_sweep(saved_assignments, path, "text")
        )
    n_rejected = (
        spark.read.schema("run_id bigint")
        .parquet(workspace.path("rejected_runs"))
        .count()
    )
    if n_rejected:
        logger.warning(
            "%d runs were not fitted; see the table rejected_runs", n_rejected
        )
    workspace.finish()
