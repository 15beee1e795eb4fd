"""Exact nearest-neighbour search for seed documents, by cosine distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH, quantize_for_ranking
from docflock.operators.assignment import assign_clusters
from docflock.operators.ranking import top_rows
from docflock.operators.sizing import join_lookup, estimate_vector_bytes
from docflock.storage.scratch import materialize


def find_seed_neighbours(
    documents: DataFrame, seeds: DataFrame, count: int = 20, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Find each seed's exact ``count`` nearest documents in one scan, excluding its own id."""
    # Deduplicate the seeds so that duplicates share one search. Treating each as a single-centroid
    # run makes assign_clusters return its distance to every document.
    seed_keys = ["doc_id", "centroid"]
    unique_seeds = materialize(
        seeds.groupBy(*seed_keys).agg(
            F.min("cluster_id").alias("search"), F.count("*").alias("copies")
        )
    )
    centroids = unique_seeds.withColumn("cluster_id", F.lit(0))
    distances = (
        assign_clusters(
            documents.select("doc_id", "features"), centroids, width, key="search"
        )
        .filter(F.col("distance").isNotNull())
        .select("search", F.col("doc_id").alias("found_id"), "distance")
    )
    nearest = (
        top_rows(
            distances,
            ["search"],
            [quantize_for_ranking("distance"), "found_id"],
            count + 1,
        )
        .groupBy("search")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "found_id", "distance"))
            ).alias("found")
        )
    )
    excluding_self = F.filter(
        "found", lambda neighbour: neighbour["found_id"] != F.col("doc_id")
    )
    results = unique_seeds.join(nearest, "search").withColumn(
        "found", F.slice(excluding_self, 1, count)
    )
    row_bytes = estimate_vector_bytes(width) + 64 * count
    return (
        join_lookup(
            seeds, results, seed_keys, "copies", ["cluster_id"], row_bytes=row_bytes
        )
        .select("cluster_id", "doc_id", F.posexplode("found").alias("place", "entry"))
        .select(
            "cluster_id",
            (F.col("place") + 1).alias("rank"),
            F.col("doc_id").alias("seed_doc_id"),
            F.col("entry.found_id").alias("doc_id"),
            "entry.distance",
        )
    )
