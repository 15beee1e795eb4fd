"""Test that approximate searches and models recover the known structure of synthetic data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from docflock.analysis import related
from docflock.analysis.sites import SiteClassifier, accuracy
from docflock.kernels.blocks import DenseBlock
from docflock.operators.features import hashed_tf, get_active_buckets
from docflock.plans.topics import fit_topics
from tests.brute_force import guarantees
from tests.brute_force.basics import Record
from tests.comparison import collect_rows

# Disjoint synthetic vocabularies, one per topic.
TOPIC_WORDS = [
    [prefix + letter for letter in "abcdefgh"] for prefix in ("bak", "rom", "fil")
]


def make_blobs(sizes, noise):
    rng = np.random.default_rng(11)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centres = rng.normal(size=(len(sizes), 50))
    return centres[labels] + noise * rng.normal(size=(len(labels), 50)), labels


def make_vectors_df(spark, points):
    doc_ids = pa.array([f"{n:05d}" for n in range(len(points))], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "features": DenseBlock.to_arrow(points)})
    )


@pytest.mark.parametrize("noise", [0.7, 100])
def test_finds_related_documents_in_clustered_or_noisy_data_with_many_duplicates(
    spark, monkeypatch, noise
):
    points = make_blobs([100] * 8, noise)[0]
    points = np.vstack([points, np.outer(np.arange(1, 401), points[0])])
    monkeypatch.setattr(related, "TILE_RESIDENTS", 50)
    monkeypatch.setattr(related, "TILE_VISITORS", 150)
    rows = collect_rows(
        related.find_related_documents(
            make_vectors_df(spark, points), leaf_size=40, fan_out=5
        )
    )
    documents = [
        Record(doc_id=f"{n:05d}", features=point) for n, point in enumerate(points)
    ]
    guarantees.approx_related_documents(Record(directed_documents=documents), rows)
    assert len(rows) == 5 * len(points)


@pytest.mark.parametrize("count", [0, 1, 5])
def test_related_documents_returns_all_pairs_for_small_corpus(spark, count):
    pairs_df = related.find_related_documents(
        make_vectors_df(spark, make_blobs([5], 1.0)[0][:count])
    )
    assert pairs_df.count() == count * (count - 1)


def test_comparisons_per_document_stay_bounded_as_corpus_grows(spark):
    def measure_comparisons_per_doc(num_topics, num_duplicates=0):
        points = make_blobs([50] * num_topics, 0.5)[0]
        points = np.vstack([points, np.tile(points[0], (num_duplicates, 1))])
        comparisons = spark.sparkContext.accumulator(0)
        pairs_pdf = related.find_related_documents(
            make_vectors_df(spark, points), leaf_size=200, comparisons=comparisons
        ).toPandas()
        assert (
            len(pairs_pdf) == 5 * len(points)
            and (pairs_pdf.distance < 0.4).mean() > 0.99
        )
        return comparisons.value / len(points)

    baseline = measure_comparisons_per_doc(40)
    assert measure_comparisons_per_doc(400) < 2 * baseline
    assert measure_comparisons_per_doc(270, num_duplicates=6500) < 2 * baseline


def test_fit_topics_recovers_topic_words_and_mixtures(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(TOPIC_WORDS[n % 3], k=30)) for n in range(90)]
    texts += [", ".join(TOPIC_WORDS[0] * 6 + TOPIC_WORDS[1] * 2), "the 42"]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "row int, content string"
    )

    topics = fit_topics(documents_df, count=3, words_per_topic=8)

    assert topics.converged
    top_terms = topics.words.toPandas().groupby("topic_id").term.apply(sorted)
    assert sorted(top_terms) == sorted(TOPIC_WORDS)
    weights = topics.mixtures.toPandas().groupby("row").weight.apply(sorted)
    assert weights[90] == pytest.approx([0, 0.25, 0.75], abs=0.02)
    assert weights[91] == pytest.approx([1 / 3] * 3)


def test_fit_topics_recovers_topic_words_despite_hash_collisions(spark):
    rng, width = random.Random(2), 32
    vocabulary_df = spark.createDataFrame(
        [([word],) for word in sum(TOPIC_WORDS, [])], ["terms"]
    )
    buckets = [
        row[0]
        for row in hashed_tf(vocabulary_df, width)
        .select(get_active_buckets()[0])
        .collect()
    ]
    assert set(buckets[:8]) & set(buckets[8:])
    texts = [(" ".join(rng.choices(TOPIC_WORDS[n % 3], k=30)),) for n in range(90)]

    topics = fit_topics(spark.createDataFrame(texts, ["content"]), 3, 8, width)

    assert sorted(
        topics.words.toPandas().groupby("topic_id").term.apply(sorted)
    ) == sorted(TOPIC_WORDS)


def test_fit_topics_iterates_until_convergence(spark):
    rng = random.Random(5)
    mixed_vocabularies = [
        TOPIC_WORDS[n % 3] * rng.randint(1, 4) + TOPIC_WORDS[n // 3 % 3]
        for n in range(90)
    ]
    texts = [
        (" ".join(rng.choices(vocabulary, k=40)),) for vocabulary in mixed_vocabularies
    ]
    documents_df = spark.createDataFrame(texts, ["content"])
    single_pass_fit = fit_topics(documents_df, count=3, width=1024, max_passes=1)
    full_fit = fit_topics(documents_df, count=3, width=1024)
    assert not single_pass_fit.converged and full_fit.converged and full_fit.passes > 1


def test_site_classifier_is_accurate_on_held_out_texts(spark):
    rng = random.Random(4)
    all_words = [word for vocabulary in TOPIC_WORDS for word in vocabulary]
    rows = [
        (
            n,
            f"site{n % 3}",
            " ".join(rng.choices(TOPIC_WORDS[n % 3] * 3 + all_words, k=25)),
        )
        for n in range(150)
    ]
    texts_df = spark.createDataFrame(rows, "row int, site string, content string")
    classifier = SiteClassifier.fit(texts_df.where("row < 90"))
    metrics = accuracy(classifier.predict(texts_df.where("row >= 90"), "row")).first()
    assert metrics.n_predictions == 60 and metrics.accuracy >= 0.95
