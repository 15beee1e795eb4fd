"""Aggregations over cluster assignments: means, errors, centroid shift and member lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import (
    DEFAULT_WIDTH,
    snap_to_zero,
    is_sparse,
    max_abs_difference,
)
from docflock.operators.ranking import add_row_numbers
from docflock.storage.scratch import materialize

# At or above this width, a centroid has converged when no coordinate moves more than the tolerance.
# Lower-dimensional centroids must be unchanged, apart from floating-point noise.
HIGH_DIM_MIN_WIDTH = 49
HIGH_DIM_TOLERANCE = 0.01
NOISE_TOLERANCE = 1e-10

# Above this width, one aggregate per dimension is slower than exploding to one row per dimension.
_MAX_COLUMN_WISE_WIDTH = 128


def get_default_tolerance(width: int) -> float:
    return HIGH_DIM_TOLERANCE if width >= HIGH_DIM_MIN_WIDTH else NOISE_TOLERANCE


def build_error_aggregates() -> list[Column]:
    """Build ``n_undefined`` (count of null distances) and ``sse`` (sum of squared distances)."""
    distance = F.col("distance")
    return [
        F.count_if(distance.isNull()).alias("n_undefined"),
        F.coalesce(F.sum(distance * distance), F.lit(0.0)).alias("sse"),
    ]


def compute_mean_vectors(
    vectors: DataFrame,
    group_cols: Sequence[str],
    width: int = DEFAULT_WIDTH,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's ``cluster_size``, any ``extra_aggs``, and the mean of its ``features``.

    The mean is returned as ``centroid``. Only partial sums are shuffled, regardless of group size.
    """
    size = F.count("*").alias("cluster_size")
    sparse = is_sparse(vectors, "features")
    if not sparse and width <= _MAX_COLUMN_WISE_WIDTH:
        means = ", ".join(f"sum(features[{dim}]) / count(*)" for dim in range(width))
        return vectors.groupBy(*group_cols).agg(
            size, *extra_aggs, F.expr(f"array({means}) AS centroid")
        )

    # Each vector gets one sentinel row with a null dimension, so the size and extra_aggs count it once.
    dims = F.map_keys("features") if sparse else F.sequence(F.lit(0), F.lit(width - 1))
    values = F.map_values("features") if sparse else F.col("features")
    entries = F.arrays_zip(F.array_append(dims, F.lit(None).cast("int")), values)
    sums = (
        vectors.select("*", F.inline(entries).alias("_dim", "_value"))
        .groupBy(*group_cols, "_dim")
        .agg(
            F.sum("_value").alias("_sum"),
            F.struct(size, *extra_aggs).alias("_measures"),
        )
    )
    has_dim = F.col("_dim").isNotNull()
    groups = sums.groupBy(*group_cols).agg(
        F.first(F.when(~has_dim, F.col("_measures")), ignorenulls=True).alias(
            "_measures"
        ),
        F.sort_array(F.collect_list(F.when(has_dim, F.struct("_dim", "_sum")))).alias(
            "_cells"
        ),
    )
    means = F.transform(
        "_cells._sum", lambda total: total / F.col("_measures.cluster_size")
    )
    centroid = F.map_from_arrays("_cells._dim", means) if sparse else means
    return groups.select(*group_cols, "_measures.*", centroid.alias("centroid"))


def update_centroids(
    assignments: DataFrame, width: int = DEFAULT_WIDTH, key: str = "run_id"
) -> DataFrame:
    """Recompute each centroid as the mean of its members, with the cluster size and error metrics.

    Neither members nor means are normalised. Empty clusters are dropped; the others keep their ids.
    """
    return compute_mean_vectors(
        assignments, [key, "cluster_id"], width, build_error_aggregates()
    )


def centroid_shift(
    updated: DataFrame,
    previous: DataFrame,
    tolerance: float = HIGH_DIM_TOLERANCE,
    key: str = "run_id",
) -> DataFrame:
    """Compare each centroid in ``previous`` with its new value in ``updated``.

    Adds the columns of ``updated``, with its centroid as ``mean``, and ``shift``, the largest
    absolute change in any coordinate. A centroid is ``settled`` if its shift is within
    ``tolerance``. One missing from ``updated`` has a null shift and is not settled. A run has
    ``converged`` if all its centroids are settled.
    """
    shift = max_abs_difference("mean", "centroid", is_sparse(previous, "centroid"))
    shifts = materialize(
        previous.select(key, "cluster_id", "centroid")
        .join(
            updated.withColumnRenamed("centroid", "mean"), [key, "cluster_id"], "left"
        )
        .withColumn("shift", shift)
        .withColumn("settled", F.coalesce(F.col("shift") <= tolerance, F.lit(False)))
        .withColumn("shift", snap_to_zero(F.col("shift"))),
        "moves",
    )
    return shifts.join(
        shifts.groupBy(key).agg(F.bool_and("settled").alias("converged")), key
    )


def cluster_sse(assignments: DataFrame, key: str = "run_id") -> DataFrame:
    """Score each run by the sum of the squared distances from its vectors to their centroids."""
    clusters = assignments.groupBy(key, "cluster_id").agg(
        F.count("*").alias("n_docs"), *build_error_aggregates()
    )
    return clusters.groupBy(key).agg(
        F.sum("n_docs").alias("n_docs"),
        F.count("*").cast("int").alias("n_clusters"),
        F.sum("n_undefined").alias("n_undefined"),
        F.sum("sse").alias("sse"),
    )


def cluster_members(
    assignments: DataFrame,
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
    page_size: int = 1000,
    key: str = "run_id",
) -> DataFrame:
    """Paginate each cluster's members, so that a cluster of any size can be exported.

    Returns one row per cluster and ``page_no``, with ``cluster_size`` and ``members``, a sorted
    array of the columns ``order_by`` and ``extra_cols``. ``order_by`` must be unique per cluster.
    """
    cluster_keys = [key, "cluster_id"]
    member_cols = [*order_by, *extra_cols]
    numbered = add_row_numbers(
        assignments.select(*cluster_keys, *member_cols),
        cluster_keys,
        order_by,
        "_number",
    )
    page_no = F.expr(f"_number div {int(page_size)}").alias("page_no")
    return numbered.groupBy(
        *cluster_keys, page_no, F.col("group_size").alias("cluster_size")
    ).agg(F.sort_array(F.collect_list(F.struct(*member_cols))).alias("members"))
