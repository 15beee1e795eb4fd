"""K-means variants that combine several fits or choose their own initial centroids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflock.functions.chance import deterministic_uniform
from docflock.functions.vectors import DEFAULT_WIDTH, DISTANCE_EPSILON, is_nonzero
from docflock.operators.assignment import assign_clusters
from docflock.operators.features import (
    apply_idf,
    fit_idf,
    hashed_tf,
    to_dense,
    to_sparse,
    tokenize_documents,
)
from docflock.operators.seeding import sample_centroids, seed_centroids
from docflock.operators.sizing import join_lookup
from docflock.plans.clustering import (
    SINGLE_RUN_RULES,
    SWEEP_RULES,
    Clustering,
    fit_from_first_vectors,
    fit_runs,
)
from docflock.plans.iterations import FitRules
from docflock.plans.vectorize import MAX_DENSE_WIDTH
from docflock.storage.scratch import materialize

_UNSPLIT_CLUSTER_ID = -1


def cluster_each_group(
    vectors: DataFrame,
    group_col: str,
    count: int,
    order_by: str,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SWEEP_RULES,
) -> DataFrame:
    """Cluster each ``group_col`` group independently, seeded with its first ``count`` vectors.

    Adds ``cluster_id``, ``distance`` and the group's number of ``iterations``. Each group is a run
    in one shared fit, so a large group stays distributed across the tasks that hold its vectors.
    """
    run_vectors = vectors.withColumnRenamed(group_col, "run_id")
    clustering = fit_from_first_vectors(run_vectors, count, order_by, width, rules)
    run_stats = clustering.clusters.groupBy("run_id").agg(
        F.max("iterations").alias("iterations"), F.sum("cluster_size").alias("_rows")
    )
    assignments = join_lookup(
        clustering.assignments,
        run_stats,
        ["run_id"],
        "_rows",
        [order_by],
        expect_few=True,
    )
    return assignments.drop("_rows").withColumnRenamed("run_id", group_col)


def _select_bisection_seeds(
    members: DataFrame, order_by: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Select seeds 0 and 1 per ``run_id``: its first member and the first in another direction.

    A run whose members all have the same direction gets one seed, with id ``_UNSPLIT_CLUSTER_ID``.
    """

    def select_first_member(rows: DataFrame, cluster_id: int) -> DataFrame:
        first = rows.groupBy("run_id").agg(
            F.min_by("features", order_by).alias("centroid")
        )
        return materialize(first.withColumn("cluster_id", F.lit(cluster_id)), "seeds")

    first_seeds = select_first_member(members, 0)
    candidates = assign_clusters(members, first_seeds, width).filter(
        F.col("distance") > DISTANCE_EPSILON
    )
    is_only_seed = F.count("*").over(Window.partitionBy("run_id")) == 1
    return first_seeds.unionByName(select_first_member(candidates, 1)).withColumn(
        "cluster_id",
        F.when(is_only_seed, _UNSPLIT_CLUSTER_ID).otherwise(F.col("cluster_id")),
    )


def fit_bisecting_kmeans(
    vectors: DataFrame,
    levels: int,
    order_by: str,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
) -> DataFrame:
    """Build a topic hierarchy by bisecting every cluster, up to a depth of ``levels``.

    Returns (``order_by``, path, leaf_size) for each nonzero vector. A path is "r" followed by
    a 0 or 1 for each split. All clusters at the same level are split in one fit.
    """
    members = vectors.filter(is_nonzero("features")).select(
        order_by, "features", F.lit("r").alias("run_id")
    )
    branch = F.nullif("cluster_id", F.lit(_UNSPLIT_CLUSTER_ID)).cast("string")
    child_path = F.concat_ws("", "run_id", branch).alias("run_id")
    for _ in range(levels):
        clustering = fit_runs(
            members, _select_bisection_seeds(members, order_by, width), width, rules
        )
        members = materialize(
            clustering.assignments.select(order_by, "features", child_path), "level"
        )
    paths = members.select(order_by, F.col("run_id").alias("path"))
    leaf_sizes = paths.groupBy("path").agg(F.count("*").alias("leaf_size"))
    return join_lookup(
        paths, leaf_sizes, ["path"], "leaf_size", [order_by], expect_few=True
    )


def fit_on_sample(
    vectors: DataFrame,
    initial_centroids: DataFrame,
    id_col: str,
    fraction: float = 0.1,
    min_samples: int = 1000,
    seed: int = 0,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
) -> DataFrame:
    """Fit on a uniform sample, then assign all vectors; ``in_sample`` flags the sampled rows."""
    sample_rate = max(fraction, min_samples / max(vectors.count(), 1))
    flagged = vectors.withColumn(
        "in_sample", deterministic_uniform(seed, id_col) < sample_rate
    )
    return fit_runs(
        flagged.filter("in_sample"), initial_centroids, width, rules
    ).assign(flagged)


def fit_with_random_restarts(
    vectors: DataFrame,
    k: int,
    num_restarts: int = 8,
    seed: int = 0,
    width: int = DEFAULT_WIDTH,
    rules: FitRules = SINGLE_RUN_RULES,
    trial_iterations: int = 8,
) -> Clustering:
    """Learn at most ``k`` centroids without a seed list.

    Several random initialisations run for a few iterations in shared scans, and the one with the
    lowest SSE is fitted to completion. Seeds are sampled from deduplicated vectors, so a heavily
    duplicated text cannot be selected more than once per run.
    """
    nonzero_vectors = vectors.filter(is_nonzero("features"))
    candidates = (vectors if nonzero_vectors.isEmpty() else nonzero_vectors).select(
        F.xxhash64("features").alias("_digest"), "features"
    )
    runs = (
        vectors.sparkSession.range(num_restarts)
        .toDF("run_id")
        .withColumn("k", F.lit(k))
    )
    digests = materialize(candidates.select("_digest").distinct(), "digests")
    sampled = sample_centroids(digests, runs, seed, identity="_digest")
    seed_vectors = (
        candidates.join(sampled, "_digest", "left_semi")
        .groupBy("_digest")
        .agg(F.min("features").alias("centroid"))
    )
    trial_rules = FitRules(min(trial_iterations, rules.max_iter), rules.tie, rules.tol)
    trials = fit_runs(
        vectors, sampled.join(seed_vectors, "_digest"), width, trial_rules
    )
    # Compare in single precision so rounding noise from distributed sums cannot decide the best run.
    best_run = trials.scores.orderBy(F.col("sse").cast("float"), "run_id").limit(1)
    return fit_runs(
        vectors, trials.centroids.join(best_run, "run_id", "left_semi"), width, rules
    )


def fit_widths(
    documents: DataFrame,
    seed_ids: DataFrame,
    order_by: Sequence[str],
    widths: Sequence[int],
    rules: FitRules = SINGLE_RUN_RULES,
) -> Clustering:
    """Vectorise and cluster ``documents`` at several widths, using each width as a ``run_id``.

    The text is read once. Vectors are zero-padded to the maximum width, or kept sparse if it is
    large. Neither affects distances, so all widths with the same tolerance share one fit.
    """
    max_width = max(widths)
    terms = tokenize_documents(documents)
    passthrough_cols = [name for name in terms.columns if name != "terms"]
    for width in set(widths):
        terms = hashed_tf(terms, width, f"counts_{width}")
    term_counts = materialize(terms.drop("terms"), "counts")

    vectors_by_width, seeds_by_width = {}, {}
    for width in sorted(set(widths)):
        counts = term_counts.select(
            *passthrough_cols, F.col(f"counts_{width}").alias("counts")
        )
        weighted = apply_idf(counts, fit_idf(counts, width))
        if max_width > MAX_DENSE_WIDTH:
            padded = to_sparse(weighted)
        else:
            zeros = F.array_repeat(F.lit(0.0), max_width - width)
            padded = to_dense(weighted).withColumn(
                "features", F.concat("features", zeros)
            )
        seeds = seed_centroids(padded, seed_ids, order_by, max_width)
        vectors_by_width[width] = padded.withColumn("run_id", F.lit(width))
        seeds_by_width[width] = seeds.withColumn("run_id", F.lit(width))

    def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, dfs)

    steps = []
    for tolerance, width_group in groupby(vectors_by_width, rules.tolerance):
        vectors, seeds = zip(
            *((vectors_by_width[width], seeds_by_width[width]) for width in width_group)
        )
        clustering = fit_runs(
            union_all(vectors),
            union_all(seeds),
            max_width,
            replace(rules, tol=tolerance),
        )
        steps.append(clustering.steps)
    return Clustering(
        union_all(vectors_by_width.values()), union_all(steps), max_width, rules
    )
