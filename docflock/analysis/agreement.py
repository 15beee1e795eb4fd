"""Compare clusterings with each other and with ground-truth labels, using aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflock.functions.vectors import DISTANCE_EPSILON
from docflock.operators.sizing import join_lookup
from docflock.storage.scratch import materialize

PAIR_COUNTS = ("pairs_a", "pairs_b", "pairs_both")


def select_best_runs(scores: DataFrame) -> DataFrame:
    """Return the lowest-SSE run for each cluster count, and flag the elbow of the SSE curve.

    ``gain`` is the reduction in SSE from the previous cluster count. The elbow is the point
    furthest below the chord between the curve's endpoints.
    """
    best_run = F.min_by(
        F.struct("run_id", "sse"), F.struct(F.round("sse", 4), "run_id")
    )
    sse_curve = (
        scores.groupBy("n_clusters")
        .agg(F.count("*").cast("int").alias("n_runs"), best_run.alias("best"))
        .select("n_clusters", "n_runs", "best.*")
    )
    # An unpartitioned window is safe because there is only one row per cluster count.
    k_window = Window.orderBy("n_clusters")
    full_window = k_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    k, sse = F.col("n_clusters"), F.col("sse")
    (first_k, first_sse), (last_k, last_sse) = (
        (agg_fn(k).over(full_window), agg_fn(sse).over(full_window))
        for agg_fn in (F.first, F.last)
    )
    chord = first_sse + (last_sse - first_sse) * F.try_divide(
        k - first_k, last_k - first_k
    )
    chord_gap = F.col("sag")
    elbow_k = F.max_by(k, F.when(chord_gap > 0, F.struct(chord_gap, -k))).over(
        full_window
    )
    return (
        sse_curve.withColumn("gain", F.lag(sse).over(k_window) - sse)
        .withColumn("sag", F.when((k > first_k) & (k < last_k), chord - sse))
        .withColumn("is_elbow", k.eqNullSafe(elbow_k))
        .drop("sag")
    )


def compute_label_agreement(
    assignments: DataFrame, label_col: str, key: str = "run_id"
) -> DataFrame:
    """Compute the ``purity`` and ``nmi`` of each run's clusters against ``label_col``.

    ``nmi`` is the mutual information normalized by the mean of the two entropies. It is 0 if there
    is only one cluster or one label.
    """
    contingency = materialize(
        assignments.groupBy(key, "cluster_id", label_col).count(), "cells"
    )
    count = F.col("count")
    sum_n_log_n = F.sum(count * F.ln(count))
    cluster_stats = (
        contingency.groupBy(key, "cluster_id")
        .agg(
            F.sum(count).alias("count"),
            F.max(count).alias("majority"),
            sum_n_log_n.alias("cell_mass"),
        )
        .groupBy(key)
        .agg(
            F.sum(count).alias("n_docs"),
            F.sum("majority").alias("majority"),
            F.sum("cell_mass").alias("cell_mass"),
            sum_n_log_n.alias("cluster_mass"),
            F.count("*").alias("n_clusters"),
        )
    )
    label_stats = (
        contingency.groupBy(key, label_col)
        .agg(F.sum(count).alias("count"))
        .groupBy(key)
        .agg(sum_n_log_n.alias("label_mass"), F.count("*").alias("n_labels"))
    )

    def entropy(prefix: str) -> Column:
        return F.ln("n_docs") - F.col(f"{prefix}_mass") / F.col("n_docs")

    entropy_sum = entropy("cluster") + entropy("label")
    mutual_info = entropy_sum - entropy("cell")
    is_informative = (F.least("n_clusters", "n_labels") > 1) & (
        mutual_info > DISTANCE_EPSILON * entropy_sum
    )
    nmi = F.when(
        is_informative, F.least(2 * mutual_info / entropy_sum, F.lit(1.0))
    ).otherwise(0.0)
    purity = (F.col("majority") / F.col("n_docs")).alias("purity")
    return cluster_stats.join(label_stats, key).select(
        key, "n_docs", purity, nmi.alias("nmi")
    )


def compute_consensus_clusters(labelled: DataFrame) -> DataFrame:
    """Group documents whose ``labels`` match in every run, using the lowest id as ``group_id``."""
    # Hashing keeps the join key short for any number of runs. The digest is null if there are none.
    digest = F.when(
        F.size("labels") > 0, F.sha2(F.col("labels.cluster_id").cast("string"), 256)
    )
    signatures = materialize(
        labelled.select("doc_id", digest.alias("signature")), "signatures"
    )
    groups = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(
        signatures, groups, ["signature"], "group_size", ["doc_id"], row_bytes=192
    )
    return grouped.drop("signature")


def compute_adjusted_rand_index(labelled: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index and co-clustered pair counts for each pair of ``runs``.

    ``labelled`` holds each vector's ``labels``, and ``runs`` has a single column of run keys. Pair
    counts are derived from the contingency table, so vector pairs are never enumerated. The counts
    are exact decimals, because a cluster of 4.3 billion vectors would overflow a long.
    """
    # A zero-count placeholder row makes every pair of runs appear, even when there are no vectors.
    null_labels = F.collect_set(
        F.struct("run", F.lit(None).cast("bigint").alias("cluster_id"))
    )
    placeholder = runs.toDF("run").agg(
        F.sort_array(null_labels).alias("labels"), F.lit(0).alias("count")
    )
    label_counts = labelled.groupBy("labels").count().unionByName(placeholder)
    later_labels = F.slice("labels", F.col("place") + 2, F.size("labels"))
    cluster_a = F.col("a.cluster_id").alias("in_a")
    cluster_b = F.col("b.cluster_id").alias("in_b")
    contingency = (
        label_counts.select("*", F.posexplode_outer("labels").alias("place", "a"))
        .select("a", "count", F.explode(later_labels).alias("b"))
        .select(
            F.col("a.run").alias("run_a"),
            F.col("b.run").alias("run_b"),
            cluster_a,
            cluster_b,
            "count",
        )
    )
    run_keys = ["run_a", "run_b"]
    # The order of these entries must match their grouping ids.
    grouping_sets = {"both": ["in_a", "in_b"], "a": ["in_a"], "b": ["in_b"], "all": []}
    sizes = contingency.groupingSets(
        [[*run_keys, *cols] for cols in grouping_sets.values()],
        *run_keys,
        "in_a",
        "in_b",
    ).agg(
        F.grouping_id().alias("level"),
        F.sum("count").cast("decimal(18, 0)").alias("size"),
    )
    size = F.col("size")
    pair_counts = sizes.groupBy(*run_keys).agg(
        *(
            (F.sum(F.when(F.col("level") == grouping_id, size * (size - 1))) / 2).alias(
                f"pairs_{name}"
            )
            for grouping_id, name in enumerate(grouping_sets)
        )
    )
    pairs_a, pairs_b, pairs_both, pairs_all = (
        F.col(f"pairs_{name}") for name in ("a", "b", "both", "all")
    )
    expected = pairs_a.cast("double") * pairs_b / pairs_all
    ari = F.when(
        (pairs_a == pairs_b) & ((pairs_a == 0) | (pairs_a == pairs_all)), 1.0
    ).otherwise((pairs_both - expected) / ((pairs_a + pairs_b) / 2 - expected))
    count_cols = (F.col(name).cast("decimal(38, 0)") for name in PAIR_COUNTS)
    return pair_counts.select(*run_keys, *count_cols, ari.alias("adjusted_rand"))


def checked_cast_to_long(count: str) -> Column:
    """Cast a decimal count column to long, raising on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.format_string(f"{count} is %s, which does not fit a long", count)
    )
    return F.when(F.col(count) > 2**63 - 1, overflow_error).otherwise(
        F.col(count).cast("bigint")
    )
