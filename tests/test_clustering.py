import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import docflock
from docflock import FitRules
from docflock.analysis.agreement import checked_cast_to_long
from docflock.analysis.quality import compute_silhouette_scores
from docflock.functions.vectors import norm
from docflock.kernels.blocks import DenseBlock, SparseBlock
from docflock.operators.sizing import BROADCAST_LIMIT_SETTING, estimate_vector_bytes
from docflock.operators.vectors import l2_normalize
from docflock.plans import iterations
from docflock.plans.variants import fit_bisecting_kmeans, cluster_each_group, fit_widths
from docflock.queries import inputs
from docflock.storage import scratch
from tests.brute_force.basics import Record, kmeans
from tests.comparison import assert_same_rows, collect_rows

POINTS = {"a": [1, 0], "b": [0, 1], "c": [4, 1], "d": [1, 4], "e": [2, 2]}


def make_vectors_df(spark, points, layout=DenseBlock):
    features = layout.to_arrow(np.array(list(points.values()), float))
    return spark.createDataFrame(
        pa.table({"doc_id": list(points), "features": features})
    )


def fit(spark, points, seed_ids, rules, layout=DenseBlock):
    seed_ids_df = spark.createDataFrame(pa.table({"doc_id": list(seed_ids)}))
    width = len(next(iter(points.values())))
    return docflock.fit_clusters(
        make_vectors_df(spark, points, layout), seed_ids_df, (), width, rules
    )


def labels(clustering):
    rows = clustering.assignments.orderBy("doc_id").collect()
    return "".join(str(row.cluster_id) for row in rows)


def make_random_points(count, width):
    rng = np.random.default_rng(5)
    return {
        f"p{n:03d}": rng.poisson(0.7, width) * rng.random(width) for n in range(count)
    }


@pytest.mark.parametrize(
    "rules, members, centroids, score",
    [
        (FitRules(1, "last"), "01011", [[1, 0], [0, 1]], (1, False, 0.087569)),
        (FitRules(1, "first"), "01010", [[1, 0], [0, 1]], (1, False, 0.087569)),
        (FitRules(100, "last"), "01011", [[2.5, 0.5], [1, 7 / 3]], (2, True, 0.012194)),
        (
            FitRules(100, "first"),
            "01010",
            [[7 / 3, 1], [0.5, 2.5]],
            (2, True, 0.012194),
        ),
    ],
)
def test_fit_returns_final_assignments_and_centroids_that_produced_them(
    spark, rules, members, centroids, score
):
    clustering = fit(spark, POINTS, "ba", rules)
    assert labels(clustering) == members
    actual_centroids = [row.centroid for row in clustering.centroids.collect()]
    assert np.allclose(actual_centroids, centroids)
    actual_score = clustering.scores.select("iterations", "converged", "sse").first()
    assert tuple(actual_score) == pytest.approx(score, abs=1e-6)


def test_empty_cluster_is_dropped_and_remaining_ids_are_preserved(spark):
    clustering = fit(spark, {"a": [1, 0], "b": [2, 0], "c": [0, 1]}, "abc", FitRules())
    assert labels(clustering) == "112"
    history_df = docflock.iteration_history(clustering).select(
        "iteration", "n_clusters", "converged"
    )
    assert_same_rows(history_df, [(1, 2, False), (2, 2, True)])


def test_heavily_duplicated_seed_matches_fit_with_all_duplicates(spark):
    rows = [("a", n, [1.0, 0.0]) for n in range(600)] + [
        ("b", 0, [0.0, 1.0]),
        ("z", 0, [0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, ["doc_id", "copy", "features"])
    clustering = docflock.fit_clusters(
        vectors_df, vectors_df.filter("doc_id < 'z'"), ["copy"], 2
    )
    clusters_df = clustering.clusters.select("cluster_id", "cluster_size", "iterations")
    assert_same_rows(clusters_df, [(0, 1, 2), (599, 600, 2), (600, 1, 2)])


@pytest.mark.parametrize("width, iterations_run", [(48, 2), (49, 1)])
def test_small_centroid_shift_counts_as_converged_at_49_or_more_dimensions(
    spark, width, iterations_run
):
    points = {"a": np.eye(width)[0], "b": np.eye(width)[0] + 0.02 * np.eye(width)[1]}
    assert (
        fit(spark, points, "a", FitRules()).clusters.first().iterations
        == iterations_run
    )


def test_fit_raises_when_no_seed_id_matches(spark):
    with pytest.raises(ValueError, match="no line of the seed list"):
        fit(spark, POINTS, ["nope", "A", "a "], FitRules())


@pytest.mark.parametrize("settings", [{"max_iter": 0}, {"tie": "any"}, {"tol": -1.0}])
def test_fit_rules_reject_invalid_settings(settings):
    with pytest.raises(ValueError):
        FitRules(**settings)


@pytest.mark.parametrize(
    "layout, width, centroids_within_limit",
    [(DenseBlock, 6, 2), (SparseBlock, 6, 2), (DenseBlock, 130, 2), (DenseBlock, 6, 3)],
)
def test_low_broadcast_limit_does_not_change_results(
    spark, configure, layout, width, centroids_within_limit
):
    points = make_random_points(40, width) | {"zero": np.zeros(width)}
    records = [
        Record(doc_id=doc_id, features=vector) for doc_id, vector in points.items()
    ]
    expected = kmeans(records, records[:3], max_iter=2)
    configure(
        BROADCAST_LIMIT_SETTING, centroids_within_limit * estimate_vector_bytes(width)
    )

    clustering = fit(spark, points, list(points)[:3], FitRules(2, tol=0.01), layout)

    assert_same_rows(
        clustering.assignments.select("doc_id", "cluster_id", "distance"),
        [
            (member.doc_id, member.cluster, member.distance)
            for member in expected.members
        ],
    )
    assert_same_rows(
        docflock.iteration_history(clustering).drop("run_id", "seconds"),
        [
            (iteration, *metrics)
            for iteration, metrics in enumerate(expected.history, 1)
        ],
    )
    assert clustering.scores.first().sse == pytest.approx(expected.sse)


def test_fit_tolerates_cache_eviction_and_leaves_no_persisted_rdds(spark):
    vectors_df = make_vectors_df(spark, make_random_points(60, 6))
    initial_centroids_df = docflock.seed_centroids(
        vectors_df, vectors_df.limit(3), (), 6
    )
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs

    def unpersist_all_rdds(progress):
        for rdd in get_persistent_rdds().values():
            rdd.unpersist(True)

    baseline_fit = docflock.fit_runs(vectors_df, initial_centroids_df, 6)
    assert get_persistent_rdds().isEmpty()
    fit_with_eviction = docflock.fit_runs(
        vectors_df, initial_centroids_df, 6, listener=unpersist_all_rdds
    )
    assert labels(fit_with_eviction) == labels(baseline_fit)


def test_assignments_are_independent_of_partitioning_and_batch_size(
    spark, configure, monkeypatch
):
    vectors_df = make_vectors_df(spark, make_random_points(90, 6)).withColumn(
        "site", F.substring("doc_id", 4, 1)
    )
    columns = ["doc_id", "cluster_id", "distance", "iterations"]
    expected = collect_rows(
        cluster_each_group(vectors_df, "site", 2, "doc_id", 6).select(*columns)
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    monkeypatch.setattr(iterations, "_MAX_SCATTERED_RUNS", 1)
    actual_df = cluster_each_group(vectors_df.repartition(3), "site", 2, "doc_id", 6)
    assert_same_rows(actual_df.select(*columns), expected)


def test_bisecting_kmeans_does_not_split_parallel_vectors(spark):
    points = {"a": [1, 0], "b": [2, 0], "c": [0, 1], "d": [1, 9], "z": [0, 0]}
    leaves_df = fit_bisecting_kmeans(
        make_vectors_df(spark, points), 2, "doc_id", 2
    ).select("doc_id", "path", "leaf_size")
    assert_same_rows(
        leaves_df, [("a", "r0", 2), ("b", "r0", 2), ("c", "r10", 1), ("d", "r11", 1)]
    )


def test_fit_with_many_wide_centroids_materializes_corpus_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    buckets = np.arange(40) * 1600
    points = {f"p{n:03d}": rng.poisson(0.3, 40) * rng.random(40) for n in range(500)}
    records = [
        Record(doc_id=doc_id, features=vector) for doc_id, vector in points.items()
    ]
    expected = kmeans(records, records[:150], max_iter=3)
    rows = [
        (doc_id, dict(zip(buckets[v > 0].tolist(), v[v > 0].tolist())))
        for doc_id, v in points.items()
    ]
    vectors_df = spark.createDataFrame(rows, "doc_id string, features map<int, double>")
    stored_dfs, original_store = [], scratch.store
    monkeypatch.setattr(
        scratch,
        "store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )

    seeds_df = vectors_df.filter("doc_id < 'p150'")
    clustering = docflock.fit_clusters(
        vectors_df, seeds_df, (), 65_536, FitRules(max_iter=3)
    )

    assert clustering.scores.first().iterations == expected.iterations > 1
    assert sum(df.count() >= len(rows) for df in stored_dfs) == 1
    assert_same_rows(
        clustering.assignments.select("doc_id", "cluster_id", "distance"),
        [
            (member.doc_id, member.cluster, member.distance)
            for member in expected.members
        ],
    )


def test_fit_widths_matches_separate_fit_per_width(spark, odd_folder):
    texts_df = inputs.load_post_texts(spark, odd_folder, "post_row", "doc_id")
    seed_ids_df = inputs.load_seed_ids(spark, odd_folder)
    expected = []
    for width in (8, 2048):
        vectors_df = docflock.vectorize(texts_df, width).vectors
        clustering = docflock.fit_clusters(vectors_df, seed_ids_df, ["post_row"], width)
        expected += collect_rows(clustering.scores.withColumn("run_id", F.lit(width)))
    assert_same_rows(
        fit_widths(texts_df, seed_ids_df, ["post_row"], [2048, 8]).scores, expected
    )


@pytest.mark.parametrize("scale", [1e160, 1e-170])
def test_norms_assignments_and_silhouettes_are_stable_at_extreme_magnitudes(
    spark, scale
):
    points = make_random_points(30, 6)
    factors = {doc_id: scale if n % 3 == 0 else 1.0 for n, doc_id in enumerate(points)}
    unscaled_df = make_vectors_df(spark, points)
    scaled_df = make_vectors_df(
        spark, {doc_id: factors[doc_id] * points[doc_id] for doc_id in points}
    )
    centroids_df = docflock.seed_centroids(unscaled_df, unscaled_df.limit(3), (), 6)

    for doc_id, l2_norm in scaled_df.select("doc_id", norm("features", 6)).collect():
        assert l2_norm / factors[doc_id] == pytest.approx(
            np.linalg.norm(points[doc_id])
        )
    for transform in (
        lambda df: docflock.fit_runs(l2_normalize(df), centroids_df, 6).assignments,
        lambda df: compute_silhouette_scores(df, centroids_df, "doc_id", 6),
        lambda df: df.withColumn("other", F.reverse("features")).select(
            "doc_id", docflock.cosine_distance("features", "other", 6)
        ),
    ):
        assert_same_rows(
            transform(scaled_df).drop("features"),
            collect_rows(transform(unscaled_df).drop("features")),
        )


def test_pair_count_overflow_raises_instead_of_returning_null(spark, configure):
    configure("spark.sql.ansi.enabled", False)
    counts_df = spark.sql(f"SELECT CAST({2**63} AS decimal(38, 0)) AS pairs")
    with pytest.raises(Exception, match="does not fit a long"):
        counts_df.select(checked_cast_to_long("pairs")).collect()
