"""Cluster large document collections on Spark: hashed TF-IDF and k-means under cosine distance."""

import sys

from pyspark import cloudpickle

from docflock.functions.vectors import cosine_distance
from docflock.jobs.ingest import ingest_job, validate_job, vectorize_job
from docflock.jobs.single_run import single_run_job
from docflock.jobs.sweep import sweep_job
from docflock.operators.assignment import assign_clusters
from docflock.operators.centroids import (
    centroid_shift,
    cluster_members,
    cluster_sse,
    update_centroids,
)
from docflock.operators.documents import (
    distinct_documents,
    document_ids,
    project_posts,
    strip_tags,
    to_documents,
)
from docflock.operators.features import (
    IdfWeights,
    apply_idf,
    fit_idf,
    hashed_tf,
    remove_stop_words,
    to_dense,
    tokenize,
)
from docflock.operators.seeding import (
    sample_centroids,
    seed_centroids,
    seed_centroids_strict,
)
from docflock.operators.vectors import usable_vectors
from docflock.plans.clustering import (
    Clustering,
    fit_clusters,
    fit_runs,
    iteration_history,
)
from docflock.plans.iterations import FitRules
from docflock.plans.model import Model
from docflock.plans.sweep import Sweep, sweep_clusters
from docflock.plans.vectorize import vectorize, vectorize_with
from docflock.sinks.clusters import write_clusters, write_sweep
from docflock.sources.config import number_runs, parse_runs, read_runs, read_seed_ids
from docflock.sources.dumps import read_posts

# Pickle this package by value so that executors do not need to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Clustering",
    "FitRules",
    "IdfWeights",
    "Model",
    "Sweep",
    "apply_idf",
    "assign_clusters",
    "centroid_shift",
    "cluster_members",
    "cluster_sse",
    "cosine_distance",
    "distinct_documents",
    "document_ids",
    "fit_idf",
    "fit_runs",
    "hashed_tf",
    "ingest_job",
    "iteration_history",
    "number_runs",
    "parse_runs",
    "project_posts",
    "read_posts",
    "read_runs",
    "read_seed_ids",
    "remove_stop_words",
    "sample_centroids",
    "seed_centroids",
    "seed_centroids_strict",
    "single_run_job",
    "strip_tags",
    "sweep_clusters",
    "sweep_job",
    "to_dense",
    "to_documents",
    "tokenize",
    "update_centroids",
    "usable_vectors",
    "validate_job",
    "vectorize",
    "vectorize_job",
    "vectorize_with",
    "write_clusters",
    "write_sweep",
]
