"""Helpers that load the standard tables and prepare them as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.operators.documents import distinct_documents, to_documents
from docflock.operators.features import IdfWeights, fit_idf, compute_term_counts
from docflock.operators.seeding import seed_centroids
from docflock.operators.sizing import spread
from docflock.operators.vectors import usable_vectors
from docflock.plans.clustering import Clustering, fit_clusters
from docflock.plans.vectorize import Corpus, vectorize
from docflock.sources.config import parse_runs
from docflock.sources.tables import load_table
from docflock.storage import files
from docflock.storage.scratch import materialize, make_scratch_path

# The stored centroid set used to assign new and updated posts.
SERVING_SET_NAME = "medium"


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    if output is None:
        return make_scratch_path(spark, label)
    files.require_path_absent(spark, output, "the output folder")
    return output


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "posts"), "post_row")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return spread(load_table(spark, folder, "post_feed"))


def load_post_texts(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Load each post's ``content`` along with ``extra_cols``."""
    return to_documents(posts(spark, folder)).select(*extra_cols, "content")


def build_post_corpus(
    spark: SparkSession, folder: str, *extra_cols: str, width: int = DEFAULT_WIDTH
) -> Corpus:
    """Vectorise all posts, keeping ``post_row`` and ``extra_cols``."""
    return vectorize(load_post_texts(spark, folder, "post_row", *extra_cols), width)


def fit_post_idf(spark: SparkSession, folder: str) -> IdfWeights:
    return fit_idf(compute_term_counts(load_post_texts(spark, folder)))


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid rows of ``doc_vectors``, including duplicate ids."""
    return usable_vectors(load_table(spark, folder, "doc_vectors"))


def load_latest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid vector for each document."""
    return distinct_documents(vectors(spark, folder), "vec_row")


def materialize_latest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the result of ``load_latest_vectors`` for queries that scan it repeatedly."""
    return materialize(
        load_latest_vectors(spark, folder).drop("n_versions"), "documents"
    )


def centroid_sets(spark: SparkSession, folder: str) -> DataFrame:
    return usable_vectors(load_table(spark, folder, "centroid_sets"), column="centroid")


def load_serving_centroids(spark: SparkSession, folder: str) -> DataFrame:
    centroids = centroid_sets(spark, folder).filter(
        F.col("set_name") == SERVING_SET_NAME
    )
    return centroids.withColumnRenamed("set_name", "run_id")


def load_seed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "center_lines").select(
        F.col("line_text").alias("doc_id")
    )


def load_seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Load the initial centroids by looking up the seed ids in ``doc_vectors``."""
    return seed_centroids(
        vectors(spark, folder), load_seed_ids(spark, folder), ["vec_row"]
    )


def fit_posts(spark: SparkSession, folder: str, corpus: Corpus) -> Clustering:
    """Cluster the post vectors, using the listed seed documents as initial centroids."""
    return fit_clusters(
        corpus.vectors, load_seed_ids(spark, folder), ["post_row"], corpus.weights.width
    )


def load_sweep_runs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_runs(load_table(spark, folder, "sweep_lines"))
