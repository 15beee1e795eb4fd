"""Topic modelling: each document gets a mixture of topics instead of a single cluster.

The model is probabilistic latent semantic analysis (PLSA), fitted by expectation-maximisation (EM)
and initialised from k-means clusters. ``pyspark.ml.clustering.LDA`` does not support custom
initialisation, and its random initialisation tends to merge distinct topics and leave others unused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.text import words
from docflock.kernels.blocks import DenseBlock, to_block
from docflock.kernels.mixtures import infer_mixtures
from docflock.operators.centroids import compute_mean_vectors
from docflock.operators.features import to_bucket_map, hashed_tf, tokenize_documents
from docflock.operators.ranking import top_rows
from docflock.operators.sums import sum_over_partitions
from docflock.operators.vectors import explode_vector, l2_normalize
from docflock.plans.iterations import FitRules
from docflock.plans.variants import fit_with_random_restarts
from docflock.plans.vectorize import build_corpus_from_counts
from docflock.storage.scratch import materialize

_INIT_WIDTH = 128
_INIT_RULES = FitRules(max_iter=6)

# Additive smoothing pseudocount per topic and bucket, so that no word has zero probability.
_WORD_PRIOR = 1e-3


@dataclass(frozen=True)
class TopicModelResult:
    """The output of a topic model fit.

    ``mixtures`` has the document columns plus (topic_id, weight); a document's weights sum to 1.
    ``words`` has each topic's top words as (topic_id, rank, term, probability). ``passes`` is the
    number of EM passes, and ``converged`` is false if the fit stopped early at the pass limit.
    """

    mixtures: DataFrame
    words: DataFrame
    passes: int
    converged: bool


def fit_topics(
    documents: DataFrame,
    count: int = 8,
    words_per_topic: int = 10,
    width: int = 2**15,
    tol: float = 0.005,
    max_passes: int | None = None,
    seed: int = 0,
) -> TopicModelResult:
    """Learn ``count`` topics from ``content`` using full-batch EM.

    The fit converges when a pass reassigns at most a fraction ``tol`` of all word occurrences to
    other topics. Feature hashing keeps every word while fixing the model sent to tasks at
    8 x ``count`` x ``width`` bytes, regardless of the data. A document with no words gets a
    uniform mixture.
    """
    if not tol > 0:
        raise ValueError(f"tol must be positive, not {tol}")
    hashed = hashed_tf(
        hashed_tf(tokenize_documents(documents, words), _INIT_WIDTH), width, "bag"
    )
    term_counts = materialize(hashed, "counts").withColumn("bag", to_bucket_map("bag"))

    bucket_counts = _compute_cluster_bucket_counts(term_counts, count, width, seed)
    bags = term_counts.select("bag")
    passes, converged = 0, False
    while not converged and passes != max_passes:
        prev_counts = bucket_counts
        bucket_counts = _compute_expected_bucket_counts(
            bags, _normalize_counts(bucket_counts)
        )
        passes = passes + 1
        converged = bool(
            np.abs(bucket_counts - prev_counts).sum() <= 2 * tol * bucket_counts.sum()
        )
    topics = _normalize_counts(bucket_counts)

    def infer_batch(batch: pa.Array) -> pa.Array:
        return DenseBlock.to_arrow(infer_mixtures(to_block(batch, width), topics))

    doc_mixtures = term_counts.withColumn(
        "mixture", F.arrow_udf(infer_batch, "array<double>")("bag")
    )
    weights = explode_vector(
        doc_mixtures.drop("terms", "counts", "bag"), "mixture", "weight"
    )
    top_words = materialize(
        _select_top_words(doc_mixtures, count, words_per_topic), "topics"
    )
    return TopicModelResult(
        weights.withColumnRenamed("dim", "topic_id"), top_words, passes, converged
    )


def _normalize_counts(bucket_counts: np.ndarray) -> np.ndarray:
    smoothed = bucket_counts + _WORD_PRIOR
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _compute_cluster_bucket_counts(
    term_counts: DataFrame, count: int, width: int, seed: int
) -> np.ndarray:
    """Fit ``count`` k-means clusters and sum the term counts by cluster and bucket."""
    corpus = build_corpus_from_counts(term_counts.select("counts", "bag"), _INIT_WIDTH)
    vectors = materialize(l2_normalize(corpus.vectors), "units")
    clustering = fit_with_random_restarts(
        vectors, count, seed=seed, width=_INIT_WIDTH, rules=_INIT_RULES
    )
    sums = (
        clustering.assignments.select("cluster_id", F.explode("bag"))
        .groupBy("cluster_id", "key")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    bucket_counts = np.zeros((count, width))
    bucket_counts[sums["cluster_id"].to_numpy(), sums["key"].to_numpy()] = sums[
        "value"
    ].to_numpy()
    return bucket_counts


def _compute_expected_bucket_counts(bags: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Compute the expected count of each bucket in each topic (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bucket_counts = np.zeros_like(topics)
        for batch in batches:
            infer_mixtures(
                to_block(batch["bag"], topics.shape[1]), topics, bucket_counts
            )
        return bucket_counts

    return sum_over_partitions(
        bags, count_partition, topics.shape, bags.rdd.getNumPartitions()
    )


def _select_top_words(
    doc_mixtures: DataFrame, num_topics: int, count: int
) -> DataFrame:
    """Return each topic's top ``count`` words, favouring those less probable in other topics.

    Each word occurrence is split across topics by its document's mixture. Counting uses the
    original terms rather than buckets, so hash collisions do not merge words.
    """
    occurrences = doc_mixtures.select(
        F.explode("terms").alias("term"), F.col("mixture").alias("features")
    )
    topic_counts = F.transform(
        "centroid", lambda weight: weight * F.col("cluster_size")
    ).alias("usage")
    term_counts = materialize(
        compute_mean_vectors(occurrences, ["term"], num_topics).select(
            "term", topic_counts
        ),
        "usage",
    )
    totals = dict(
        explode_vector(term_counts, "usage").groupBy("dim").sum("value").collect()
    )
    topic_totals = F.lit([totals.get(topic, 1.0) for topic in range(num_topics)])
    term_probs = term_counts.select(
        "term", F.zip_with("usage", topic_totals, lambda a, b: a / b).alias("chances")
    )
    prob_sum = F.aggregate("chances", F.lit(0.0), lambda acc, x: acc + x)
    term_topics = explode_vector(
        term_probs.withColumn("overall", prob_sum), "chances", "probability"
    )
    relevance = (F.col("probability") ** 2 / F.col("overall")).cast("float")
    ranked = top_rows(term_topics, ["dim"], [relevance.desc(), "term"], count)
    return ranked.select(F.col("dim").alias("topic_id"), "rank", "term", "probability")
