"""Queries that prepare vectors and select initial centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.analysis.neighbours import find_seed_neighbours
from docflock.functions.vectors import DEFAULT_WIDTH, norm
from docflock.operators import seeding
from docflock.operators.vectors import explode_vector, find_invalid_vectors
from docflock.queries import inputs
from docflock.sinks.clusters import write_seed_ids
from docflock.sources.tables import load_table
from docflock.storage.scratch import materialize


def distinct_vectors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Keep each document's latest valid vector; write invalid ones to ``output`` with a reason."""
    output = inputs.resolve_output_folder(spark, output, "unusable-vectors")
    find_invalid_vectors(load_table(spark, folder, "doc_vectors")).write.parquet(output)
    vector_norm = norm("features", DEFAULT_WIDTH).alias("norm")
    return inputs.load_latest_vectors(spark, folder).select(
        "doc_id", "vec_row", "n_versions", vector_norm
    )


def seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the seed list to initial centroids, with one row per centroid and dimension."""
    values = explode_vector(inputs.load_seed_centroids(spark, folder), "centroid")
    return values.select("cluster_id", "dim", "doc_id", "vec_row", "value")


def run_seed_lookup(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Resolve the seed ids listed by each sweep run, to detect unknown ids before fitting.

    In ``strict`` mode, an unknown id raises an error that includes the id.
    """
    lookup = seeding.seed_centroids_strict if strict else seeding.lookup_run_seeds
    seeds = lookup(
        inputs.load_latest_vectors(spark, folder), inputs.load_sweep_runs(spark, folder)
    )
    return seeds.select("run_id", "cluster_id", "k", "doc_id", "vec_row", "accepted")


def random_seed_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample seed documents for the sweep runs that specify only k."""
    runs = inputs.load_sweep_runs(spark, folder).filter(F.col("status") == "random")
    documents = inputs.vectors(spark, folder).select("doc_id").distinct()
    sampled_seeds = seeding.sample_centroids(materialize(documents, "documents"), runs)
    return sampled_seeds.select("run_id", "cluster_id", "k", "doc_id")


def farthest_first_seeds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Select six seeds by farthest-first traversal and write them to ``output`` as a seed list."""
    output = inputs.resolve_output_folder(spark, output, "seed-list")
    seeds = seeding.select_farthest_first_seeds(
        inputs.materialize_latest_vectors(spark, folder), 6, "vec_row"
    )
    write_seed_ids(seeds, output)
    seed_no = F.col("cluster_id").cast("int").alias("seed_no")
    return seeds.select(seed_no, "doc_id", "vec_row", "gap")


def seed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each seed's twenty nearest neighbours, to check a seed list before a long run."""
    seeds = inputs.load_seed_centroids(spark, folder)
    return find_seed_neighbours(inputs.load_latest_vectors(spark, folder), seeds)
