"""Schemas and loader for the standard tables, each a ``<table>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "posts": (
        "post_row bigint, file_name string, post_id string, post_type string, parent_id string, "
        "created_at timestamp, title string, tags string, body string"
    ),
    "post_feed": (
        "change_id bigint, file_name string, post_id string, post_type string, body string, "
        "is_deleted boolean, changed_at timestamp, logged_at timestamp"
    ),
    "dump_files": "file_name string, xml_text string, modified_at timestamp",
    "doc_vectors": "vec_row bigint, doc_id string, features array<double>",
    "centroid_sets": "set_name string, cluster_id bigint, centroid array<double>",
    "center_lines": "line_no bigint, line_text string",
    "sweep_lines": "file_name string, line_no bigint, line_text string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
