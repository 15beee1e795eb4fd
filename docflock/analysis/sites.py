"""Treat sites as clusters to measure site similarity and detect off-topic posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.text import words
from docflock.functions.vectors import DEFAULT_WIDTH, quantize_for_ranking
from docflock.operators.assignment import assign_clusters, find_nearest_other_clusters
from docflock.operators.centroids import compute_mean_vectors
from docflock.operators.features import compute_term_counts
from docflock.operators.ranking import add_small_table_row_numbers, top_rows
from docflock.operators.sizing import join_lookup, estimate_vector_bytes
from docflock.operators.vectors import l2_normalize
from docflock.plans.model import Model
from docflock.plans.vectorize import build_corpus_from_counts, apply_idf_weights
from docflock.storage.scratch import materialize

CLASSIFIER_WIDTH = 2**15


def _select_site_names(
    centroids: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    return centroids.select(
        F.col("cluster_id").alias(id_column),
        F.col("site").alias(name_column),
        "cluster_size",
    )


def site_centroids(vectors: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Compute the mean vector per ``site``, as a single run with cluster ids in site name order."""
    means = compute_mean_vectors(vectors, ["site"], width)
    numbered = add_small_table_row_numbers(
        means, ["site"], "cluster_id", estimate_vector_bytes(width)
    )
    return numbered.withColumn("run_id", F.lit(0))


def compute_site_distances(
    centroids: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compute pairwise distances between ``site_centroids``, ranked nearest first for each site."""
    sites = centroids.select("site", F.col("centroid").alias("features"))
    # Treat each site as a single-centroid run, so that assignment yields every pair of sites.
    other_sites = centroids.select(
        F.col("site").alias("other_site"), F.lit(0).alias("cluster_id"), "centroid"
    )
    distances = (
        assign_clusters(sites, other_sites, width, key="other_site")
        .filter((F.col("site") != F.col("other_site")) & F.col("distance").isNotNull())
        .select("site", "other_site", "distance")
    )
    return top_rows(
        distances,
        ["site"],
        [quantize_for_ranking("distance"), "other_site"],
        centroids.count(),
    )


def find_off_topic_vectors(
    vectors: DataFrame, id_column: str, margin: float = 0.1, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return vectors closer to another site's centroid than to their own by over ``margin``."""
    centroids = site_centroids(vectors, width)
    site_cluster_ids = _select_site_names(centroids, "cluster_id", "site")
    members = join_lookup(
        vectors,
        site_cluster_ids,
        ["site"],
        "cluster_size",
        [id_column],
        expect_few=True,
    )
    off_topic = (
        find_nearest_other_clusters(
            members.drop("cluster_size"), centroids, width, tie="first", decimals=9
        )
        .filter(F.col("own_distance") - F.col("rival_distance") > margin)
        .withColumnRenamed("rival_distance", "best_distance")
    )
    site_names = _select_site_names(centroids, "rival_id", "best_site")
    joined = join_lookup(
        off_topic,
        site_names,
        ["rival_id"],
        "cluster_size",
        [id_column],
        expect_few=True,
    )
    return joined.select(
        id_column, "site", "best_site", "own_distance", "best_distance"
    )


@dataclass(frozen=True)
class SiteClassifier:
    """Nearest-centroid classifier that predicts a document's site.

    Features are based on word counts with punctuation removed. The vectors are wide to reduce hash
    collisions, and L2-normalized so that long posts do not dominate their site's centroid.
    """

    model: Model

    @classmethod
    def fit(cls, documents: DataFrame, width: int = CLASSIFIER_WIDTH) -> SiteClassifier:
        term_counts = compute_term_counts(
            documents.select("site", "content"), width, words
        )
        corpus = build_corpus_from_counts(materialize(term_counts, "counts"), width)
        return cls(
            Model(corpus.weights, site_centroids(l2_normalize(corpus.vectors), width))
        )

    def save(self, folder: str) -> None:
        self.model.save(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, width: int = CLASSIFIER_WIDTH
    ) -> SiteClassifier:
        return cls(Model.load(spark, folder, width))

    def predict(self, documents: DataFrame, id_column: str) -> DataFrame:
        """Replace ``content`` with ``predicted_site``; texts with no words get the first site."""
        weights = self.model.weights
        centroids = self.model.centroids
        vectors = apply_idf_weights(
            compute_term_counts(documents, weights.width, words), weights
        )
        assigned = assign_clusters(vectors, centroids, weights.width, tie="first")
        site_names = _select_site_names(centroids, "cluster_id", "predicted_site")
        passthrough_columns = [name for name in documents.columns if name != "content"]
        joined = join_lookup(
            assigned,
            site_names,
            ["cluster_id"],
            "cluster_size",
            [id_column],
            expect_few=True,
        )
        return joined.select(*passthrough_columns, "predicted_site")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count and the fraction that match the true ``site``."""
    is_correct = (F.col("site") == F.col("predicted_site")).cast("double")
    return predictions.agg(
        F.count("*").alias("n_predictions"), F.avg(is_correct).alias("accuracy")
    )
