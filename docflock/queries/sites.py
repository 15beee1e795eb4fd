"""Queries for similarity between sites and for classifying posts by site."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from docflock.analysis import sites
from docflock.plans.refresh import live_changes
from docflock.queries import inputs
from docflock.sources.tables import load_table
from docflock.storage.scratch import store

logger = logging.getLogger(__name__)


def site_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distances between site centroids, to help choose k and the sites to seed from."""
    vectors = inputs.build_post_corpus(spark, folder, "site").vectors
    return sites.compute_site_distances(sites.site_centroids(vectors))


def off_topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the posts that are clearly closer to another site's centroid than to their own."""
    return sites.find_off_topic_vectors(
        inputs.build_post_corpus(spark, folder, "site").vectors, "post_row"
    )


def site_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a site classifier on the existing posts and predict a site for each new post.

    Writes the ``model``, the ``predictions`` and their ``accuracy`` to ``output``.
    """
    output = inputs.resolve_output_folder(spark, output, "site-classifier")
    sites.SiteClassifier.fit(inputs.load_post_texts(spark, folder, "site")).save(
        f"{output}/model"
    )
    classifier = sites.SiteClassifier.load(spark, f"{output}/model")
    changes = live_changes(load_table(spark, folder, "post_feed"))
    scored = classifier.predict(
        changes.select("change_id", "site", "content"), "change_id"
    )
    predictions = store(scored, f"{output}/predictions")
    report = store(sites.accuracy(predictions), f"{output}/accuracy").first()
    logger.info("accuracy on %d new posts: %s", report.n_predictions, report.accuracy)
    return predictions
