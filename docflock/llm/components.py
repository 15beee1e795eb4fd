"""Distributed connected components using DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.llm.documents import materialize_and_release_shuffle


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the edges ``(a, b)``; a root is its component's smallest node.

    Roots have no row of their own. In each iteration, every node takes its smallest neighbour as
    its parent. That edge is redirected to the grandparent (pointer jumping), and every other edge
    moves to the parents of its endpoints. Path lengths halve until every component is a star.
    Adjacency lists are never collected, and each iteration is materialized, so losing an executor
    recomputes at most one iteration.
    """
    directed_df = materialize_and_release_shuffle(
        _to_directed_edges(edges_df.withColumn("moved", F.lit(True))), "links"
    )
    while not directed_df.filter("moved").isEmpty():
        parents_df = directed_df.groupBy("high").agg(F.min("low").alias("parent"))
        low_parents_df = parents_df.select(
            F.col("high").alias("low"), F.col("parent").alias("above")
        )
        is_parent_edge = F.col("low") == F.col("parent")
        rewired_df = (
            directed_df.join(parents_df, "high")
            .join(low_parents_df, "low", "left")
            .select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("parent"))
                .alias("a"),
                F.coalesce("above", "low").alias("b"),
                (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
            )
        )
        directed_df = materialize_and_release_shuffle(
            _to_directed_edges(rewired_df), "links"
        )
    return directed_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _to_directed_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    return (
        edges_df.filter(F.col("a") != F.col("b"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
