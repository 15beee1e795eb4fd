"""Queries that apply and evaluate stored centroid sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.analysis import agreement, projection, quality
from docflock.operators import assignment, centroids
from docflock.operators.vectors import explode_vector
from docflock.plans.refresh import live_changes
from docflock.plans.vectorize import vectorize_with
from docflock.queries import inputs
from docflock.sources.tables import load_table

SET_NAME_COLUMN = "set_name"


def _load_vectors_and_centroid_sets(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.vectors(spark, folder), inputs.centroid_sets(spark, folder)


def _compute_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return assignment.assign_clusters(
        *_load_vectors_and_centroid_sets(spark, folder), key=SET_NAME_COLUMN
    )


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to its nearest centroid in each set, under both tie-breaking rules.

    For equidistant centroids, a single run picks the highest id and a sweep picks the lowest.
    """
    return assignment.find_nearest_centroids(
        *_load_vectors_and_centroid_sets(spark, folder), key=SET_NAME_COLUMN
    ).select(
        SET_NAME_COLUMN,
        "vec_row",
        F.col("last_id").alias("cluster_id"),
        F.col("first_id").alias("sweep_cluster_id"),
        "distance",
    )


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """List each cluster's sorted member ids, in pages of 1,000."""
    pages = centroids.cluster_members(
        _compute_assignments(spark, folder), ["doc_id", "vec_row"], key=SET_NAME_COLUMN
    )
    return pages.select(
        SET_NAME_COLUMN,
        "cluster_id",
        "page_no",
        F.size("members").alias("n_members"),
        "cluster_size",
        F.array_join("members.doc_id", ",").alias("member_ids"),
    )


def update_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Run one k-means iteration per set, recomputing each centroid as the mean of its members."""
    updated_centroids = centroids.update_centroids(
        _compute_assignments(spark, folder), key=SET_NAME_COLUMN
    )
    return explode_vector(updated_centroids, "centroid").select(
        SET_NAME_COLUMN, "cluster_id", "dim", "value", "cluster_size"
    )


def cluster_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Score each set by the sum of squared cosine distances from vectors to their centroids."""
    return centroids.cluster_sse(
        _compute_assignments(spark, folder), key=SET_NAME_COLUMN
    )


def centroid_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each centroid's shift after one iteration, and whether its set has converged."""
    updated_centroids = centroids.update_centroids(
        _compute_assignments(spark, folder), key=SET_NAME_COLUMN
    )
    shifts = centroids.centroid_shift(
        updated_centroids, inputs.centroid_sets(spark, folder), key=SET_NAME_COLUMN
    )
    converged = F.col("converged").alias("set_converged")
    return shifts.select(SET_NAME_COLUMN, "cluster_id", "shift", "settled", converged)


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact silhouette score per set and per cluster, using cosine distance."""
    return quality.compute_silhouette_scores(
        *_load_vectors_and_centroid_sets(spark, folder), "vec_row", key=SET_NAME_COLUMN
    )


def cluster_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cluster that each cluster overlaps most, as a hint to merge them or lower k."""
    return quality.compute_cluster_separation(
        *_load_vectors_and_centroid_sets(spark, folder), key=SET_NAME_COLUMN
    )


def clustering_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of centroid sets.

    A pair count that overflows a long is an error here;
    ``agreement.compute_adjusted_rand_index`` has no such limit.
    """
    vectors, centroid_sets = _load_vectors_and_centroid_sets(spark, folder)
    labelled_vectors = assignment.add_cluster_labels(
        vectors, centroid_sets, key=SET_NAME_COLUMN
    )
    rand_scores = agreement.compute_adjusted_rand_index(
        labelled_vectors, centroid_sets.select(SET_NAME_COLUMN)
    )
    pair_counts = {
        name: agreement.checked_cast_to_long(name) for name in agreement.PAIR_COUNTS
    }
    return rand_scores.withColumns(pair_counts).withColumnsRenamed(
        {"run_a": "set_a", "run_b": "set_b"}
    )


def ambiguous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List vectors that are almost as close to their second-nearest centroid as to the nearest."""
    ambiguous_vectors = quality.find_ambiguous_vectors(
        *_load_vectors_and_centroid_sets(spark, folder), key=SET_NAME_COLUMN
    )
    return ambiguous_vectors.select(
        SET_NAME_COLUMN,
        "vec_row",
        "doc_id",
        "cluster_id",
        "second_cluster_id",
        "margin",
    )


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List vectors whose distance is over three standard deviations above their cluster's mean."""
    outliers = quality.find_outliers(
        _compute_assignments(spark, folder), "vec_row", key=SET_NAME_COLUMN
    )
    return outliers.select(
        SET_NAME_COLUMN, "vec_row", "doc_id", "cluster_id", "distance", "threshold"
    )


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each cluster's radius: the median, 90th and 99th percentile of its distances."""
    return quality.compute_distance_quantiles(
        _compute_assignments(spark, folder), key=SET_NAME_COLUMN
    )


def feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cluster distribution drift from the corpus to new posts, to decide when to refit."""
    corpus = inputs.build_post_corpus(spark, folder)
    feed_vectors = vectorize_with(
        live_changes(load_table(spark, folder, "post_feed")), corpus.weights
    )
    return quality.compute_drift(
        corpus.vectors,
        feed_vectors,
        inputs.centroid_sets(spark, folder),
        key=SET_NAME_COLUMN,
    )


def cluster_map(spark: SparkSession, folder: str) -> DataFrame:
    """Project vectors onto the first two principal components, with cluster ids, for plotting."""
    projected_vectors = projection.project_to_2d(inputs.vectors(spark, folder))
    assignments = assignment.assign_clusters(
        projected_vectors, inputs.load_serving_centroids(spark, folder)
    )
    return assignments.select("vec_row", "cluster_id", "x", "y")
