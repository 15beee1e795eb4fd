"""Quality metrics for how well sets of centroids fit a table of vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflock.functions.vectors import (
    DEFAULT_WIDTH,
    DISTANCE_EPSILON,
    quantize_for_ranking,
    snap_to_zero,
    is_nonzero,
)
from docflock.operators.assignment import assign_clusters, find_nearest_other_clusters
from docflock.operators.centroids import compute_mean_vectors
from docflock.operators.ranking import add_row_numbers
from docflock.operators.sizing import join_lookup
from docflock.operators.vectors import l2_normalize
from docflock.storage.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Number of centroids packed into one row for pairwise cluster comparison.
_CENTROIDS_PER_BLOCK = 256


def _drop_null_distances(assignments: DataFrame) -> DataFrame:
    return assignments.filter(F.col("distance").isNotNull())


def compute_silhouette_scores(
    vectors: DataFrame,
    centroids: DataFrame,
    id_col: str,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
) -> DataFrame:
    """Compute the exact mean cosine silhouette score per cluster and per centroid set.

    A unit vector's mean distance to a cluster's members is one minus its dot product with the
    mean of their unit vectors. This covers all pairs in two scans, without a self-join.
    """
    cluster_keys = [key, "cluster_id"]
    nonzero_vectors = vectors.filter(is_nonzero("features"))
    members = _drop_null_distances(
        assign_clusters(l2_normalize(nonzero_vectors), centroids, width, key)
    )
    means = materialize(compute_mean_vectors(members, cluster_keys, width), "means")
    distances = join_lookup(
        find_nearest_other_clusters(
            nonzero_vectors, centroids, width, key, unit_means=means
        ),
        means.drop("centroid"),
        cluster_keys,
        "cluster_size",
        [id_col],
        expect_few=True,
    )
    size = F.col("cluster_size")
    # The intra-cluster mean includes the vector itself at distance 0, so rescale to exclude it.
    intra_distance = F.try_divide(F.col("own_distance") * size, size - 1)
    inter_distance = F.col("rival_distance")
    max_distance = F.greatest(intra_distance, inter_distance)
    score = F.coalesce(
        F.when(
            max_distance >= DISTANCE_EPSILON,
            (inter_distance - intra_distance) / max_distance,
        ),
        F.lit(0.0),
    )
    cluster_scores = distances.groupBy(*cluster_keys).agg(
        F.count("*").alias("n_docs"), F.avg(score).alias("silhouette")
    )
    set_window = Window.partitionBy(key)
    weighted_sum = F.sum(F.col("silhouette") * F.col("n_docs")).over(set_window)
    return cluster_scores.withColumn(
        "set_silhouette", weighted_sum / F.sum("n_docs").over(set_window)
    )


def compute_cluster_separation(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
) -> DataFrame:
    """Compute each cluster's ``spread`` and the cluster it overlaps most (Davies-Bouldin index).

    The overlap of two clusters is the sum of their spreads divided by their centroid distance.
    Each cluster is compared with the others in blocks, keeping the highest overlap per block.
    """
    cluster_keys = [key, "cluster_id"]
    spreads = _drop_null_distances(
        assign_clusters(vectors.select("features"), centroids, width, key)
    )
    spreads = spreads.groupBy(*cluster_keys).agg(F.avg("distance").alias("spread"))
    unit_centroids = l2_normalize(
        centroids.select(*cluster_keys, F.col("centroid").alias("features"))
    )
    clusters = add_row_numbers(
        spreads.join(unit_centroids, cluster_keys), [key], ["cluster_id"], "number"
    )
    block_ids = F.sequence(
        F.lit(0), F.floor((F.col("group_size") - 1) / _CENTROIDS_PER_BLOCK)
    )
    blocks = clusters.groupBy(
        key, F.floor(F.col("number") / _CENTROIDS_PER_BLOCK).alias("page")
    ).agg(F.collect_list(F.struct("cluster_id", "spread", "features")).alias("rivals"))

    def compute_overlap(other):
        products = F.zip_with("features", other["features"], lambda x, y: x * y)
        distance = 1 - F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        overlap = F.when(
            distance >= DISTANCE_EPSILON, (F.col("spread") + other["spread"]) / distance
        )
        return F.struct(other["cluster_id"].alias("rival_id"), overlap.alias("overlap"))

    def add_sort_key(entry):
        sort_key = (-quantize_for_ranking(entry["overlap"])).alias("order")
        return F.when(
            entry["overlap"].isNotNull(), F.struct(sort_key, entry.alias("rival"))
        )

    best_in_block = F.array_min(
        F.transform(F.transform("rivals", compute_overlap), add_sort_key)
    )
    return (
        clusters.withColumn("page", F.explode(block_ids))
        .join(blocks, [key, "page"])
        .groupBy(*cluster_keys, "spread")
        .agg(F.min(best_in_block).alias("best"))
        .select(*cluster_keys, "spread", "best.rival.*")
        .withColumn("set_overlap", F.avg("overlap").over(Window.partitionBy(key)))
    )


def find_ambiguous_vectors(
    vectors: DataFrame,
    centroids: DataFrame,
    max_margin: float = 0.01,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
) -> DataFrame:
    """Return vectors whose two nearest centroids differ in distance by less than ``max_margin``."""
    margin = snap_to_zero(F.col("rival_distance") - F.col("own_distance"))
    return (
        find_nearest_other_clusters(vectors, centroids, width, key)
        .withColumn("margin", margin)
        .filter(F.col("margin") < max_margin)
        .withColumnRenamed("rival_id", "second_cluster_id")
        .drop("own_distance", "rival_distance")
    )


def find_outliers(
    assignments: DataFrame, id_col: str, n_stddevs: float = 3.0, key: str = "run_id"
) -> DataFrame:
    """Return the vectors whose distance exceeds their cluster's ``threshold``.

    The threshold is the cluster's mean distance plus ``n_stddevs`` standard deviations.
    """
    cluster_keys = [key, "cluster_id"]
    members = materialize(_drop_null_distances(assignments).drop("features"), "members")
    threshold = (F.avg("distance") + n_stddevs * F.stddev_pop("distance")).alias(
        "threshold"
    )
    thresholds = members.groupBy(*cluster_keys).agg(
        threshold, F.count("*").alias("_rows")
    )
    with_threshold = join_lookup(
        members, thresholds, cluster_keys, "_rows", [id_col], expect_few=True
    )
    with_threshold = with_threshold.drop("_rows")
    return with_threshold.filter(
        F.col("distance") - F.col("threshold") > DISTANCE_EPSILON
    )


def compute_distance_quantiles(
    assignments: DataFrame, key: str = "run_id"
) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of each cluster's distances."""
    quantiles = F.percentile_approx("distance", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    quantile_cols = (
        F.col("radii")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    )
    return (
        _drop_null_distances(assignments)
        .groupBy(key, "cluster_id")
        .agg(F.count("*").alias("n_docs"), quantiles.alias("radii"))
        .select(key, "cluster_id", "n_docs", *quantile_cols)
    )


def compute_drift(
    posts: DataFrame,
    feed: DataFrame,
    centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
) -> DataFrame:
    """Compute each cluster's count, share and mean distance for both ``posts`` and ``feed``.

    The model should be refit when the ``feed`` is distributed differently from the corpus's
    ``posts``, or lies further from the centroids.
    """
    combined = posts.select("features", F.lit(False).alias("is_new")).unionByName(
        feed.select("features", F.lit(True).alias("is_new"))
    )
    is_new = F.col("is_new")
    distance = F.col("distance")
    set_window = Window.partitionBy(key)
    cluster_stats = (
        _drop_null_distances(assign_clusters(combined, centroids, width, key))
        .groupBy(key, "cluster_id")
        .agg(
            F.count_if(~is_new).alias("n_posts"),
            F.count_if(is_new).alias("n_feed"),
            F.avg(F.when(~is_new, distance)).alias("post_distance"),
            F.avg(F.when(is_new, distance)).alias("feed_distance"),
        )
    )
    all_clusters = centroids.select(key, "cluster_id").join(
        cluster_stats, [key, "cluster_id"], "left"
    )
    return all_clusters.fillna(0, ["n_posts", "n_feed"]).select(
        key,
        "cluster_id",
        "n_posts",
        "n_feed",
        F.try_divide("n_posts", F.sum("n_posts").over(set_window)).alias("post_share"),
        F.try_divide("n_feed", F.sum("n_feed").over(set_window)).alias("feed_share"),
        "post_distance",
        "feed_distance",
    )
