"""Queries that cluster the loaded posts and profile the resulting clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.analysis import agreement, profiles
from docflock.operators.features import hashed_tf, tokenize_documents
from docflock.plans.clustering import Clustering
from docflock.plans.model import Model
from docflock.plans.topics import fit_topics
from docflock.plans.variants import fit_widths
from docflock.plans.vectorize import build_corpus_from_counts
from docflock.queries import inputs
from docflock.queries.text import CANDIDATE_WIDTHS
from docflock.storage import files
from docflock.storage.scratch import materialize

NARROW_WIDTH = 32
VOCABULARY_WIDTH = 65_536


def _fit_posts_with_columns(
    spark: SparkSession, folder: str, *carry: str
) -> Clustering:
    return inputs.fit_posts(
        spark, folder, inputs.build_post_corpus(spark, folder, "doc_id", *carry)
    )


def cluster_posts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster loaded posts, from raw HTML bodies to cluster assignments.

    Writes the ``assignments``, ``centroids`` and IDF ``weights`` to ``output`` for downstream jobs.
    """
    output = inputs.resolve_output_folder(spark, output, "post-clusters")
    corpus = inputs.build_post_corpus(spark, folder, "doc_id")
    clustering = inputs.fit_posts(spark, folder, corpus)
    assignments = clustering.assignments.select(
        "post_row", "doc_id", "cluster_id", "distance"
    )
    with files.publish(spark, output) as staging_dir:
        Model(corpus.weights, clustering.centroids).write(staging_dir)
        assignments.write.parquet(f"{staging_dir}/assignments")
    return spark.read.schema(assignments.schema).parquet(f"{output}/assignments")


def exact_convergence_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster posts at width 32, where the tolerance is zero and the fit runs to a fixed point."""
    corpus = inputs.build_post_corpus(spark, folder, "doc_id", width=NARROW_WIDTH)
    clustering = inputs.fit_posts(spark, folder, corpus)
    return clustering.clusters.select(
        "cluster_id", "cluster_size", "sse", "iterations", "converged"
    )


def wide_vector_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster posts as sparse vectors of width 65,536 to reduce hash collisions."""
    corpus = inputs.build_post_corpus(spark, folder, "doc_id", width=VOCABULARY_WIDTH)
    clustering = inputs.fit_posts(spark, folder, corpus)
    assignments = clustering.with_outcome(clustering.assignments)
    return assignments.select("post_row", "cluster_id", "distance", "iterations")


def feature_width_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clusterings at widths 50, 75 and 100 by SSE and site purity."""
    texts = inputs.load_post_texts(spark, folder, "post_row", "doc_id", "site")
    clustering = fit_widths(
        texts, inputs.load_seed_ids(spark, folder), ["post_row"], CANDIDATE_WIDTHS
    )
    metrics = clustering.scores.join(
        agreement.compute_label_agreement(clustering.assignments, "site"), "run_id"
    )
    width = F.col("run_id").alias("width")
    return metrics.select(
        width, "n_clusters", "iterations", "converged", "sse", "purity"
    )


def cluster_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Label each cluster with its ten most distinctive terms relative to the whole corpus."""
    terms = tokenize_documents(
        inputs.load_post_texts(spark, folder, "post_row", "doc_id")
    )
    words = F.array_remove(F.array_distinct("terms"), "")
    term_counts = materialize(
        hashed_tf(terms).withColumn("words", words).drop("terms"), "counts"
    )
    return profiles.find_distinctive_terms(
        inputs.fit_posts(spark, folder, build_corpus_from_counts(term_counts))
    )


def cluster_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clusters with user-assigned tags, which are not used as features."""
    return profiles.find_top_tags(
        _fit_posts_with_columns(spark, folder, "tags").assignments
    )


def site_cluster_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate posts by site and cluster, showing the distribution in both directions."""
    return profiles.build_site_cluster_matrix(
        _fit_posts_with_columns(spark, folder, "site").assignments
    )


def cluster_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's share of new posts by month."""
    return profiles.compute_monthly_trend(
        _fit_posts_with_columns(spark, folder, "created_at")
    )


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's five most representative posts, for review or to seed another run."""
    exemplars = profiles.find_exemplars(
        _fit_posts_with_columns(spark, folder, "title").assignments
    )
    return exemplars.select(
        "cluster_id", "rank", "post_row", "doc_id", "title", "distance"
    )


def soft_topic_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Fit eight overlapping topics; return one row per post and topic, with the topic's top words.

    Each post's weights sum to 1.
    """
    topics = fit_topics(inputs.load_post_texts(spark, folder, "post_row", "doc_id"))
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    labels = topics.words.groupBy("topic_id").agg(
        F.array_join(ranked_terms, " ").alias("topic_words")
    )
    # Safe to broadcast: there is one label per topic, and the number of topics is fixed.
    labelled = topics.mixtures.join(F.broadcast(labels), "topic_id", "left")
    converged = F.lit(topics.converged).alias("converged")
    return labelled.select(
        "post_row", "doc_id", "topic_id", "weight", "topic_words", converged
    )
