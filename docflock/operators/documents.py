"""Convert posts to documents by assigning ids and stripping HTML tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.text import (
    build_document_id,
    null_to_empty,
    extract_site_from_file_name,
    without_tags,
)


def project_posts(posts: DataFrame) -> DataFrame:
    """Fill a null ``post_id``, ``post_type`` or ``body`` with an empty string. No post is dropped."""
    return posts.withColumns(
        {name: null_to_empty(name) for name in ("post_id", "post_type", "body")}
    )


def document_ids(posts: DataFrame) -> DataFrame:
    """Add ``site`` and ``doc_id``. Post ids are only unique per site, so the id includes the site."""
    site = extract_site_from_file_name("file_name")
    return posts.withColumns(
        {"site": site, "doc_id": build_document_id(site, "post_id", "post_type")}
    )


def strip_tags(table: DataFrame, column: str = "body") -> DataFrame:
    """Strip the HTML tags from ``column`` and rename it to ``content``."""
    return table.withColumn(
        column, without_tags(null_to_empty(column))
    ).withColumnRenamed(column, "content")


def to_documents(posts: DataFrame) -> DataFrame:
    """Derive ``site``, ``doc_id`` and ``content`` for each post; other columns pass through."""
    return strip_tags(document_ids(project_posts(posts)))


def find_id_conflicts(posts: DataFrame) -> DataFrame:
    """Find document ids shared by several posts, with the cause and the post that a sweep keeps.

    The cause is a ``name_clash`` between files of one site, ``differing`` bodies within a file,
    or an exact ``copy``. Bodies are compared by SHA-256 to avoid shuffling the text.
    """
    variants = (
        document_ids(project_posts(posts))
        .groupBy("doc_id", "file_name", F.unhex(F.sha2("body", 256)).alias("digest"))
        .agg(F.count("*").alias("n_rows"), F.max("post_row").alias("kept_row"))
    )
    id_stats = variants.groupBy("doc_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("digest").alias("n_bodies"),
        F.max("kept_row").alias("kept_row"),
    )
    cause = (
        F.when(F.col("n_files") > 1, "name_clash")
        .when(F.col("n_bodies") > 1, "differing")
        .otherwise("copy")
    )
    return id_stats.filter(F.col("n_rows") > 1).withColumn("cause", cause)


def distinct_documents(table: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the last row by ``order_by`` and counting ``n_versions``.

    Uses an aggregate instead of a window, so duplicates are partially aggregated before the shuffle.
    """
    value_cols = [
        column for column in table.columns if column not in ("doc_id", "n_versions")
    ]
    return (
        table.groupBy("doc_id")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("kept"),
            F.count("*").alias("n_versions"),
        )
        .select("doc_id", "kept.*", "n_versions")
    )
