"""Write clustering results as flat Parquet tables, or as text with one line per cluster or run.

A line may span several part files, which must be concatenated in name order; see ``long_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.operators.sizing import join_lookup
from docflock.sinks.long_lines import PIECES_PER_FRAGMENT, write_lines
from docflock.storage.scratch import materialize

OUTPUT_FORMATS = ("parquet", "text")


def _validate_format(output_format: str) -> None:
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"the format must be one of {OUTPUT_FORMATS}, not {output_format!r}"
        )


def _materialize_with_sort_position(
    members: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Materialize members with a unique sort key, ``place``: ``order_by`` plus a tiebreaker."""
    sort_key = F.struct(*order_by, F.monotonically_increasing_id().alias("_serial"))
    return materialize(members.withColumn("place", sort_key).drop(*order_by), "members")


def _compute_cluster_bounds(members: DataFrame, *cluster_keys: str) -> DataFrame:
    return members.groupBy(*cluster_keys).agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.count("*").alias("size"),
    )


def _is_at_boundary(boundary_column: str) -> Column:
    return F.col("place") == F.col(boundary_column)


def write_clusters(
    assignments: DataFrame,
    centroids: DataFrame,
    path: str,
    output_format: str = "parquet",
    order_by: Sequence[str] = (),
    fragment_size: int = PIECES_PER_FRAGMENT,
) -> None:
    """Write a single run: each cluster's centroid, and each member's id and vector.

    Parquet output consists of the ``centroids`` and ``members`` tables. Text output has one JSON
    line per cluster, regardless of its size, with members sorted by ``doc_id`` and ``order_by``.
    """
    _validate_format(output_format)
    member_keys = ["doc_id", *order_by]
    if output_format == "parquet":
        centroids.write.parquet(f"{path}/centroids")
        cluster_sizes = centroids.select("cluster_id", "cluster_size")
        members = join_lookup(
            assignments,
            cluster_sizes,
            ["cluster_id"],
            "cluster_size",
            member_keys,
            expect_few=True,
        )
        members.drop("run_id").write.parquet(f"{path}/members")
        return
    line = F.col("cluster_id").alias("line")
    member_json = F.to_json(F.struct(*member_keys, "features"))
    members = _materialize_with_sort_position(
        assignments.select(line, *member_keys, member_json.alias("member")), member_keys
    )
    cluster_bounds = _compute_cluster_bounds(members, "line")
    text = F.concat("member", F.when(_is_at_boundary("last"), "]}\n").otherwise(","))
    member_pieces = join_lookup(
        members,
        cluster_bounds,
        ["line"],
        "size",
        ["place"],
        row_bytes=512,
        expect_few=True,
    ).select("line", "place", text.alias("text"))
    # Header rows have a null sort key, so they sort before their cluster's members.
    header_json = F.to_json(F.struct("cluster_id", "cluster_size", "centroid"))
    headers = centroids.select(
        line, F.regexp_replace(header_json, r"\}$", ',"members":[').alias("text")
    )
    pieces = member_pieces.unionByName(
        headers.join(cluster_bounds, "line", "left_semi"), allowMissingColumns=True
    )
    write_lines(pieces, ["place"], path, fragment_size)


def write_sweep(
    assignments: DataFrame,
    path: str,
    output_format: str = "parquet",
    fragment_size: int = PIECES_PER_FRAGMENT,
) -> None:
    """Write each run's k and the member ids of its clusters.

    Parquet output has one row per run and document, partitioned by ``run_id``. Text output has one
    ``(k,(id,id),(id,...))`` line per run, regardless of its size.
    """
    _validate_format(output_format)
    if output_format == "parquet":
        assignments.drop("features").write.partitionBy("run_id").parquet(path)
        return
    cluster_keys = ["run_id", "cluster_id"]
    members = _materialize_with_sort_position(
        assignments.select(*cluster_keys, "k", "doc_id"), ["doc_id"]
    )
    cluster_bounds = _compute_cluster_bounds(members, *cluster_keys)
    run_bounds = cluster_bounds.groupBy("run_id").agg(
        F.min_by("first", "cluster_id").alias("first_of_run"),
        F.max_by("last", "cluster_id").alias("last_of_run"),
    )
    bounds = cluster_bounds.join(run_bounds, "run_id")
    text = F.concat_ws(
        "",
        F.when(_is_at_boundary("first_of_run"), F.format_string("(%d,", "k")),
        F.when(_is_at_boundary("first"), "("),
        "place.doc_id",
        F.when(_is_at_boundary("last"), ")"),
        F.when(_is_at_boundary("last_of_run"), ")\n").otherwise(","),
    )
    pieces = join_lookup(
        members, bounds, cluster_keys, "size", ["place"], row_bytes=512, expect_few=True
    )
    pieces = pieces.withColumns({"line": F.col("run_id"), "text": text})
    write_lines(pieces, ["cluster_id", "place"], path, fragment_size)


def read_sweep_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet output of ``write_sweep``."""
    schema = "doc_id string, k int, cluster_id bigint, distance double, run_id bigint"
    return spark.read.schema(schema).parquet(path)


def write_seed_ids(seeds: DataFrame, path: str) -> None:
    """Write a seed list with one ``doc_id`` per line, sorted by ``cluster_id``."""
    seeds.orderBy("cluster_id").select("doc_id").write.text(path)
