"""Queries that update stored tables and fitted models from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.operators.documents import distinct_documents, to_documents
from docflock.operators.features import compute_term_counts
from docflock.plans.clustering import fit_runs
from docflock.plans.model import Model
from docflock.plans.refresh import (
    AssignmentTable,
    DocumentTable,
    FrequencyTable,
    compute_snapshot,
    count_cluster_migrations,
)
from docflock.plans.vectorize import build_corpus_from_counts
from docflock.queries import inputs
from docflock.sources.tables import load_table
from docflock.storage.scratch import materialize


def merge_post_feed(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Create a document table from the posts, merge the change feed, and return the documents."""
    document_table = DocumentTable(
        spark, inputs.resolve_output_folder(spark, output, "documents")
    )
    document_table.create(load_table(spark, folder, "posts"))
    document_table.merge_in_batches(load_table(spark, folder, "post_feed"), batches)
    return document_table.read()


def refresh_idf(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store per-bucket document frequencies, then update them incrementally from the feed."""
    frequency_table = FrequencyTable(
        spark, inputs.resolve_output_folder(spark, output, "frequencies")
    )
    frequency_table.create(inputs.posts(spark, folder))
    old_frequencies = frequency_table.weights().select(
        "bucket", F.col("doc_freq").alias("old_doc_freq")
    )
    frequency_table.merge(inputs.feed(spark, folder))
    return old_frequencies.join(frequency_table.weights(), "bucket")


def refresh_assignments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert assignments for changed posts without refitting, and return the cluster changes."""
    output = inputs.resolve_output_folder(spark, output, "assignments")
    corpus = inputs.build_post_corpus(spark, folder, "doc_id")
    assignment_table = AssignmentTable(
        spark, output, corpus.weights, inputs.load_serving_centroids(spark, folder)
    )
    assignment_table.create(corpus.vectors)
    assignment_table.merge(inputs.feed(spark, folder))
    return assignment_table.moves_since(0)


def warm_start_migration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refit on the refreshed corpus from the previous centroids, and count cluster migrations.

    The warm start keeps cluster ids comparable across fits. Term counts do not depend on the IDF
    weights, so each text is read only once. Writes ``old_model`` and ``new_model`` under
    ``output``. Cluster id -1 marks a document that is absent from one of the fits.
    """
    output = inputs.resolve_output_folder(spark, output, "migration")
    term_counts = materialize(
        compute_term_counts(inputs.load_post_texts(spark, folder, "post_row", "doc_id"))
    )
    old_corpus = build_corpus_from_counts(term_counts)
    old_fit = inputs.fit_posts(spark, folder, old_corpus)
    Model(old_corpus.weights, old_fit.centroids).save(f"{output}/old_model")

    feed_term_counts = compute_term_counts(to_documents(inputs.feed(spark, folder)))
    new_corpus = build_corpus_from_counts(
        materialize(compute_snapshot(term_counts, feed_term_counts, "counts"))
    )
    new_fit = fit_runs(
        new_corpus.vectors, Model.load(spark, f"{output}/old_model").centroids
    )
    Model(new_corpus.weights, new_fit.centroids).save(f"{output}/new_model")

    old_assignments = old_fit.assignments.select("doc_id", "post_row", "cluster_id")
    return count_cluster_migrations(
        distinct_documents(old_assignments, "post_row"), new_fit.assignments
    )
