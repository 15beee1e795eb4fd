"""Tables maintained incrementally from a change feed of inserted, updated and deleted posts.

For each document, the change with the latest ``changed_at`` wins, with ties going to the highest
``change_id``. Results are therefore independent of duplicates, delivery order and batch boundaries.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.operators.assignment import assign_clusters
from docflock.operators.documents import distinct_documents, to_documents
from docflock.operators.features import (
    IdfWeights,
    compute_document_frequencies,
    compute_term_counts,
    get_active_buckets,
)
from docflock.plans.vectorize import vectorize_with
from docflock.storage.keyed_table import KeyedTable
from docflock.storage.scratch import materialize

# Sentinel cluster id for a document that is not in the corpus.
ABSENT_CLUSTER_ID = -1

_CHANGE_SCHEMA = (
    "doc_id string, changed_at timestamp, change_id bigint, is_deleted boolean"
)


def _open_feed_table(
    spark: SparkSession, folder: str, payload_schema: str
) -> KeyedTable:
    schema = f"{_CHANGE_SCHEMA}, {payload_schema}"
    return KeyedTable(spark, folder, schema, ["doc_id"], ["changed_at", "change_id"])


def _build_initial_rows(posts: DataFrame, payload_col: str) -> DataFrame:
    """Return each document's latest post, with null change metadata so any change supersedes it."""
    latest = distinct_documents(
        posts.select("doc_id", "post_row", payload_col), "post_row"
    )
    return latest.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )


def live_changes(feed: DataFrame) -> DataFrame:
    """Return the feed's inserts and updates as documents, deduplicated to one per ``change_id``."""
    columns = ["change_id", "file_name", "post_id", "post_type", "body"]
    return to_documents(feed.filter(~F.col("is_deleted")).select(*columns).distinct())


def compute_snapshot(
    posts: DataFrame, changes: DataFrame, payload_col: str
) -> DataFrame:
    """Return each live document's ``payload_col`` after all changes, without a stored table."""
    versions = posts.select("doc_id", "post_row", payload_col).unionByName(
        changes.select("doc_id", "changed_at", "change_id", "is_deleted", payload_col),
        allowMissingColumns=True,
    )
    current = distinct_documents(versions, "changed_at", "change_id", "post_row")
    return current.filter(~F.col("is_deleted").eqNullSafe(True)).select(
        "doc_id", payload_col
    )


def split_by_time(table: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split a table into ``count`` equal intervals of a non-null timestamp column, oldest first."""
    micros = F.unix_micros(column)
    start, end = (
        bound or 0 for bound in table.agg(F.min(micros), F.max(micros)).first()
    )
    interval = (end - start) // count + 1
    bounds = [F.timestamp_micros(F.lit(start + i * interval)) for i in range(count + 1)]
    return [
        table.filter((F.col(column) >= a) & (F.col(column) < b))
        for a, b in pairwise(bounds)
    ]


class DocumentTable:
    """The current text of every document."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = _open_feed_table(spark, folder, "content string")

    def create(self, posts: DataFrame) -> None:
        self.table.create(_build_initial_rows(to_documents(posts), "content"))

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert and delete documents, and return the changes that were applied."""
        return self.table.merge(to_documents(feed))

    def merge_in_batches(self, feed: DataFrame, num_batches: int) -> None:
        """Merge a backlog in equal ``logged_at`` intervals, with one commit per batch."""
        for batch in split_by_time(feed, "logged_at", num_batches):
            self.merge(batch)

    def read(self) -> DataFrame:
        """Return (doc_id, content, change_id); ``change_id`` is null for unchanged documents."""
        return self.table.read().select("doc_id", "content", "change_id")


class FrequencyTable:
    """Incrementally maintained IDF weights that always match a full refit on the current documents.

    Each document's buckets are stored so that an update or delete can subtract the previous
    text's contribution. The weights are committed together with each table version.
    """

    def __init__(self, spark: SparkSession, folder: str, width: int = DEFAULT_WIDTH):
        self.spark, self.width = spark, width
        self.table = _open_feed_table(spark, folder, "buckets array<int>")

    def create(self, posts: DataFrame | None = None) -> None:
        """Initialise the table from ``posts``, or as an empty corpus if none are given."""

        def save_weights(staging_dir: str, rows: DataFrame) -> None:
            weights = compute_document_frequencies(
                rows, F.col("buckets"), F.lit(1), self.width
            )
            weights.save(self.spark, f"{staging_dir}/weights")

        rows = (
            None
            if posts is None
            else _build_initial_rows(self._with_buckets(posts), "buckets")
        )
        self.table.create(rows, also=save_weights)

    def merge(self, feed: DataFrame) -> DataFrame:
        old_weights = IdfWeights.load(self.spark, self.weights_path(), self.width)

        def save_weights(staging_dir: str, applied: DataFrame) -> None:
            added = applied.filter(~F.col("is_deleted")).select(
                "buckets", F.lit(1).alias("sign")
            )
            removed = applied.filter(F.col("replaced").isNotNull()).select(
                "replaced.buckets", F.lit(-1).alias("sign")
            )
            signed_rows = added.unionByName(removed)
            delta = compute_document_frequencies(
                signed_rows, F.col("buckets"), F.col("sign"), self.width
            )
            (old_weights + delta).save(self.spark, f"{staging_dir}/weights")

        return self.table.merge(
            self._with_buckets(feed), ["buckets"], also=save_weights
        )

    def weights_path(self, version: int | None = None) -> str:
        """Return the path of the current or a past version's weights, for ``IdfWeights.load``."""
        return f"{self.table.version_path(version)}/weights"

    def weights(self, version: int | None = None) -> DataFrame:
        return IdfWeights.table(self.spark, self.weights_path(version))

    def _with_buckets(self, posts: DataFrame) -> DataFrame:
        return compute_term_counts(to_documents(posts), self.width).withColumn(
            "buckets", get_active_buckets()
        )


class AssignmentTable:
    """Each document's cluster assignment, using fixed IDF weights and one run's centroids."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: IdfWeights,
        centroids: DataFrame,
    ):
        self.weights, self.centroids = weights, centroids
        self.table = _open_feed_table(spark, folder, "cluster_id bigint")

    def create(self, vectors: DataFrame) -> None:
        """Initialise the table from post vectors with columns (post_row, doc_id, features)."""
        self.table.create(_build_initial_rows(self._assign(vectors), "cluster_id"))

    def merge(self, feed: DataFrame) -> DataFrame:
        assigned = self._assign(vectorize_with(to_documents(feed), self.weights))
        return self.table.merge(materialize(assigned.drop("features"), "changes"))

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).select("doc_id", "cluster_id")

    def moves_since(self, version: int) -> DataFrame:
        """Diff the assignments at ``version`` against the current ones, with an ``outcome`` each."""
        old = F.col("old_cluster_id")
        new = F.col("new_cluster_id")
        outcome = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(old != new, "moved")
            .otherwise("stayed")
        )
        before = self.read(version).withColumnRenamed("cluster_id", "old_cluster_id")
        after = self.read().withColumnRenamed("cluster_id", "new_cluster_id")
        return before.join(after, "doc_id", "full").withColumn("outcome", outcome)

    def _assign(self, vectors: DataFrame) -> DataFrame:
        return assign_clusters(vectors, self.centroids, self.weights.width)


def count_cluster_migrations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count documents by old and new cluster, using ``ABSENT_CLUSTER_ID`` for a missing side."""
    old = before.select("doc_id", F.col("cluster_id").alias("old_cluster_id"))
    new = after.select("doc_id", F.col("cluster_id").alias("new_cluster_id"))
    pairs = old.join(new, "doc_id", "full").drop("doc_id").fillna(ABSENT_CLUSTER_ID)
    return pairs.groupBy("old_cluster_id", "new_cluster_id").agg(
        F.count("*").alias("n_docs")
    )
