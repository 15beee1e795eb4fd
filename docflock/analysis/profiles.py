"""Profile the clusters of one run by their terms, tags, sites, monthly trends and exemplars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.text import extract_tag_names
from docflock.functions.time import utc_month
from docflock.functions.vectors import quantize_for_ranking
from docflock.operators.documents import distinct_documents
from docflock.operators.ranking import top_rows
from docflock.operators.sizing import join_lookup
from docflock.plans.clustering import Clustering
from docflock.storage.scratch import materialize


def _count_posts_by(df: DataFrame, *group_cols: str) -> DataFrame:
    return materialize(
        df.groupBy(*group_cols).agg(F.count("*").alias("n_posts")), "counts"
    )


def find_distinctive_terms(clustering: Clustering, count: int = 10) -> DataFrame:
    """Return each cluster's top terms, scored by share of its posts minus share of all posts.

    The clustered vectors must have a ``words`` column, an array of each post's distinct words.
    """
    post_terms = clustering.assignments.select(
        "cluster_id", F.explode("words").alias("term")
    )
    term_counts = _count_posts_by(post_terms, "cluster_id", "term")
    corpus_counts = term_counts.groupBy("term").agg(
        F.sum("n_posts").alias("n_anywhere")
    )
    cluster_sizes = clustering.clusters.select("cluster_id", "cluster_size")
    corpus_size = cluster_sizes.agg(F.sum("cluster_size")).first()[0] or 0
    term_stats = join_lookup(
        term_counts.join(corpus_counts, "term"),
        cluster_sizes,
        ["cluster_id"],
        "cluster_size",
        ["term"],
    )
    # Scores within a cluster share a denominator, so rank by the exact numerator.
    cluster_freq, corpus_freq = (
        F.col(name).cast("decimal(18, 0)") for name in ("n_posts", "n_anywhere")
    )
    numerator = cluster_freq * corpus_size - corpus_freq * F.col("cluster_size")
    ranked = top_rows(
        term_stats.withColumn("excess", numerator),
        ["cluster_id"],
        [F.desc("excess"), "term"],
        count,
    )
    score = F.col("excess").cast("double") / F.col("cluster_size") / corpus_size
    return ranked.select("cluster_id", "rank", "term", "n_posts", score.alias("score"))


def find_top_tags(assignments: DataFrame, count: int = 5) -> DataFrame:
    """Return each cluster's most frequent ``tags``, with their share of its tagged posts."""
    tag_names = assignments.select(
        "cluster_id", extract_tag_names("tags").alias("names")
    )
    # Tags are never empty, so an empty-string sentinel can be used to count the tagged posts.
    with_sentinel = F.when(F.size("names") > 0, F.array_append("names", ""))
    post_tags = tag_names.select("cluster_id", F.explode(with_sentinel).alias("tag"))
    tag_counts = _count_posts_by(post_tags, "cluster_id", "tag")
    tagged_totals = tag_counts.filter(F.col("tag") == "").select(
        "cluster_id", F.col("n_posts").alias("total")
    )
    ranked = top_rows(
        tag_counts.filter(F.col("tag") != ""),
        ["cluster_id"],
        [F.desc("n_posts"), "tag"],
        count,
    )
    share = (F.col("n_posts") / F.col("total")).alias("share")
    return ranked.join(tagged_totals, "cluster_id").select(
        "cluster_id", "rank", "tag", "n_posts", share
    )


def build_site_cluster_matrix(assignments: DataFrame) -> DataFrame:
    """Count posts by site and cluster; ``is_main`` flags the cluster with most posts per site."""
    counts = _count_posts_by(assignments, "site", "cluster_id")
    n_posts = F.col("n_posts")
    site_stats = counts.groupBy("site").agg(
        F.sum(n_posts).alias("site_size"),
        F.min_by("cluster_id", F.struct(-n_posts, "cluster_id")).alias("main_id"),
    )
    cluster_sizes = counts.groupBy("cluster_id").agg(
        F.sum(n_posts).alias("cluster_size")
    )
    return join_lookup(
        counts.join(site_stats, "site"),
        cluster_sizes,
        ["cluster_id"],
        "cluster_size",
        ["site"],
    ).select(
        "site",
        "cluster_id",
        "n_posts",
        (n_posts / F.col("site_size")).alias("site_share"),
        (n_posts / F.col("cluster_size")).alias("cluster_share"),
        (F.col("cluster_id") == F.col("main_id")).alias("is_main"),
    )


def compute_monthly_trend(clustering: Clustering) -> DataFrame:
    """Compute each cluster's share of the posts created in each UTC month and the previous month.

    Every cluster gets a row for every month that has posts. Documents are deduplicated to their
    last post.
    """
    posts = clustering.assignments.select(
        "doc_id", "post_row", "cluster_id", "created_at"
    )
    documents = distinct_documents(posts, "post_row").withColumn(
        "month_start", utc_month("created_at")
    )
    counts = _count_posts_by(
        documents.filter(F.col("created_at").isNotNull()), "month_start", "cluster_id"
    )

    # The number of months is bounded, so their totals fit in a single array value.
    monthly_totals = counts.groupBy("month_start").agg(F.sum("n_posts").alias("total"))
    totals_array = monthly_totals.agg(
        F.collect_list(F.struct("month_start", "total"))
    ).scalar()
    join_keys = ["month_start", "cluster_id"]
    shares = (
        clustering.clusters.select("cluster_id", totals_array.alias("months"))
        .select("cluster_id", F.inline("months"))
        .join(counts, join_keys, "left")
        .fillna(0, ["n_posts"])
        .select(
            *join_keys, "n_posts", (F.col("n_posts") / F.col("total")).alias("share")
        )
    )
    shares = materialize(shares, "shares")
    previous_shares = shares.select(
        F.add_months("month_start", 1).alias("month_start"),
        "cluster_id",
        F.col("share").alias("previous_share"),
    )
    return shares.join(previous_shares, join_keys, "left")


def find_exemplars(assignments: DataFrame, count: int = 5) -> DataFrame:
    """Return the documents nearest to each centroid, deduplicated to their last post."""
    documents = distinct_documents(assignments.drop("features"), "post_row").drop(
        "n_versions"
    )
    with_distance = documents.filter(F.col("distance").isNotNull())
    return top_rows(
        with_distance,
        ["cluster_id"],
        [quantize_for_ranking("distance"), "post_row"],
        count,
    )
