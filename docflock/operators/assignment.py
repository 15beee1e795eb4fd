"""Assign vectors to their nearest centroids by cosine distance.

A centroid table has the columns (``key``, cluster_id, centroid), where ``key`` identifies a run or
a stored centroid set. Vectors that also have the ``key`` column are matched within their own run.
Vectors without it are matched once in every run.

Centroid tables within the broadcast limit are sent to every task, which avoids a shuffle. Larger
tables are split into pages and cogrouped with tiles of vectors. Both give the same exact result.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import DEFAULT_WIDTH, snap_to_zero
from docflock.kernels.codebook import (
    OTHER_CLUSTER_FIELDS,
    TIE_MARGIN,
    Codebook,
    CentroidSearch,
)
from docflock.operators.ranking import add_row_numbers
from docflock.operators.sizing import (
    get_broadcast_limit,
    collect_if_small,
    join_lookup,
    estimate_vector_bytes,
)
from docflock.storage.scratch import materialize

TIE_BREAK_RULES = ("first", "last")

# Approximate number of vectors that a task compares with one page of centroids.
VECTORS_PER_TILE = 20_000

# Maximum number of runs that a batch of vectors is matched in at once, to bound the result size.
MAX_RUNS_AT_ONCE = 256


def validate_tie_break(tie: str) -> None:
    if tie not in TIE_BREAK_RULES:
        raise ValueError(f"tie must be one of {TIE_BREAK_RULES}, not {tie!r}")


def find_nearest_centroids(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
) -> DataFrame:
    """Return one row per vector and run, with the ``distance`` to the run's nearest centroid.

    ``first_id`` and ``last_id`` are the lowest and highest id at that distance. The distance to or
    from an all-zero vector is null and ranks last. If all are null, both are the run's lowest id.
    """
    return _explode_run_matches(
        _matches(vectors, centroids, width, CentroidSearch(key)), key
    )


def assign_clusters(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
    tie: str = "last",
) -> DataFrame:
    """Return one row per vector and run, with its ``cluster_id`` and ``distance``.

    Among equidistant centroids, ``tie`` selects the "first" (lowest) or the "last" (highest) id.
    """
    validate_tie_break(tie)
    matched = find_nearest_centroids(vectors, centroids, width, key)
    return matched.withColumnRenamed(f"{tie}_id", "cluster_id").drop(
        "first_id", "last_id"
    )


def add_cluster_labels(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
    tie: str = "last",
) -> DataFrame:
    """Add ``labels``: the vector's cluster in each run, as (run, cluster_id) pairs in run order."""
    validate_tie_break(tie)
    labels = F.transform(
        "_matches",
        lambda m: F.struct(m[key].alias("run"), m[f"{tie}_id"].alias("cluster_id")),
    )
    matched = _matches(vectors, centroids, width, CentroidSearch(key))
    return matched.withColumn("labels", labels).drop("_matches")


def find_nearest_other_clusters(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "run_id",
    tie: str = "last",
    unit_means: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Find each vector's nearest other cluster, and the distance to its own, in a single scan.

    Vectors without a ``cluster_id`` are assigned one as in ``assign_clusters``. Adds
    ``own_distance``, ``rival_id`` and ``rival_distance``; the last two describe the nearest other
    cluster, and are null if no other cluster has a defined distance. ``tie`` breaks ties between
    other clusters. If ``decimals`` is set, distances equal to that many decimal places are tied.

    Given ``unit_means``, a centroid table with each cluster's mean unit vector, the distances are
    mean distances to the clusters' members instead of distances to their centroids.
    """
    validate_tie_break(tie)
    assignment_codebook = None
    if "cluster_id" not in vectors.columns:
        assignment_codebook = _collect_codebook_if_small(centroids, width, key)
        if assignment_codebook is None:
            vectors = assign_clusters(vectors, centroids, width, key)
    use_mean_distance = unit_means is not None
    search = CentroidSearch(
        key, for_rivals=True, home=assignment_codebook, decimals=decimals
    )
    matched = _matches(
        vectors,
        unit_means if use_mean_distance else centroids,
        width,
        search,
        use_mean_distance,
    )
    return (
        _explode_run_matches(matched.drop("cluster_id"), key)
        .withColumn(
            "rival_id", F.when(F.col("distance").isNotNull(), F.col(f"{tie}_id"))
        )
        .withColumn("own_distance", snap_to_zero(F.col("own_distance")))
        .withColumnsRenamed({"distance": "rival_distance", "own_id": "cluster_id"})
        .drop("first_id", "last_id")
    )


def ensure_row_numbers(vectors: DataFrame) -> DataFrame:
    """Add and materialize the ``_row`` ids that a tiled search needs, unless already present.

    Callers that search the same vectors repeatedly should call this once beforehand.
    """
    if "_row" in vectors.columns:
        return vectors
    return materialize(
        vectors.withColumn("_row", F.monotonically_increasing_id()), "vectors"
    )


def _explode_run_matches(matched: DataFrame, key: str) -> DataFrame:
    passthrough_cols = [
        name
        for name in matched.columns
        if name not in ("_matches", key, *OTHER_CLUSTER_FIELDS)
    ]
    # inline_outer keeps the optimizer from inferring a non-empty filter that would run the search twice.
    rows = matched.select(*passthrough_cols, F.inline_outer("_matches")).filter(
        F.col("last_id").isNotNull()
    )
    return rows.withColumn("distance", snap_to_zero(F.col("distance")))


def _collect_codebook_if_small(
    centroids: DataFrame, width: int, key: str, use_mean_distance: bool = False
) -> Codebook | None:
    collected = collect_if_small(
        centroids.select(key, "cluster_id", "centroid"), estimate_vector_bytes(width)
    )
    return (
        None
        if collected is None
        else Codebook(*Codebook.arrays(collected, key, width), use_mean_distance)
    )


def _matches(
    vectors: DataFrame,
    centroids: DataFrame,
    width: int,
    search: CentroidSearch,
    use_mean_distance: bool = False,
) -> DataFrame:
    """Add ``_matches``, an array with the result of ``search`` for each applicable run."""
    key = search.key
    input_cols = {"features": "features"}
    if key in vectors.columns:
        input_cols["runs"] = key
    if search.for_rivals and search.home is None:
        input_cols["own"] = "cluster_id"
    fields = {key: centroids.schema[key].dataType.simpleString(), **search.fields}
    match_schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in fields.items()
    )

    codebook = _collect_codebook_if_small(centroids, width, key, use_mean_distance)
    if codebook is not None and (
        "runs" in input_cols or len(codebook.runs) <= MAX_RUNS_AT_ONCE
    ):

        def search_batch(*columns: pa.Array) -> pa.Array:
            return search(codebook, **dict(zip(input_cols, columns)))

        search_udf = F.arrow_udf(search_batch, f"array<struct<{match_schema}>>")
        return vectors.withColumn("_matches", search_udf(*input_cols.values()))

    def search_tile(rows: pa.Table, page: pa.Table) -> pa.Table:
        columns = {
            argument: rows[name].combine_chunks()
            for argument, name in input_cols.items()
        }
        matches = search(
            Codebook(*Codebook.arrays(page, key, width), use_mean_distance), **columns
        )
        row_ids = rows["_row"].take(pc.list_parent_indices(matches))
        return pa.Table.from_struct_array(matches.flatten()).append_column(
            "_row", row_ids
        )

    centroids = centroids.select(key, "cluster_id", "centroid")
    rows = ensure_row_numbers(vectors)
    left, right = _assign_tiles(
        rows.select("_row", *input_cols.values()), centroids, width, key
    )
    page_results = (
        left.groupBy("_page", "_tile")
        .cogroup(right.groupBy("_page", "_tile"))
        .applyInArrow(search_tile, f"{match_schema}, _row bigint")
    )
    return rows.join(_merge_page_results(page_results, key), "_row", "left").drop(
        "_row"
    )


def _assign_tiles(
    rows: DataFrame, centroids: DataFrame, width: int, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add the cogroup keys (``_page``, ``_tile``) to vectors and centroids, bounding group size.

    Centroids are paged in run order. Each vector is replicated to every page with centroids it must
    be compared to, and each page is replicated once per tile of its vectors.
    """
    page_size = max(
        1, get_broadcast_limit(rows.sparkSession) // estimate_vector_bytes(width)
    )
    if (
        key not in rows.columns
        and centroids.select(key).distinct().count() > MAX_RUNS_AT_ONCE
    ):
        page_size = min(page_size, MAX_RUNS_AT_ONCE)
    paged_centroids = add_row_numbers(
        centroids, [], [key, "cluster_id"], "_number"
    ).select(*centroids.columns, F.floor(F.col("_number") / page_size).alias("_page"))
    if key in rows.columns:
        run_sizes = rows.groupBy(key).agg(F.count("*").alias("_rows"))
        run_pages = paged_centroids.groupBy(key).agg(
            F.sequence(F.min("_page"), F.max("_page")).alias("_pages")
        )
        routes = materialize(run_sizes.join(run_pages, key, "left"), "routes")
        routed = join_lookup(rows, routes, [key], "_rows", ["_row"], expect_few=True)
    else:
        all_pages = F.sequence(
            F.lit(0).cast("bigint"), F.lit((paged_centroids.count() - 1) // page_size)
        )
        routes = rows.agg(F.count("*").alias("_rows")).withColumn("_pages", all_pages)
        routed = rows.withColumn("_pages", all_pages)

    vectors_per_page = (
        routes.select(F.explode("_pages").alias("_page"), "_rows")
        .groupBy("_page")
        .agg(F.sum("_rows").alias("_rows"))
    )
    num_tiles = F.greatest(F.ceil(F.col("_rows") / VECTORS_PER_TILE), F.lit(1))
    routed = routed.select(*rows.columns, F.explode("_pages").alias("_page"))
    left = join_lookup(
        routed, vectors_per_page, ["_page"], "_rows", ["_row"], expect_few=True
    )
    right = paged_centroids.join(vectors_per_page, "_page")
    return (
        left.withColumn("_tile", F.pmod(F.xxhash64("_row"), num_tiles)).drop("_rows"),
        right.withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))).drop(
            "_rows"
        ),
    )


def _merge_page_results(page_results: DataFrame, key: str) -> DataFrame:
    """Reduce the per-page results to the nearest centroid in each run, as one array per vector."""
    own_cluster_cols = [
        name for name in ("own_id", "own_distance") if name in page_results.columns
    ]
    nearest = page_results.groupBy("_row", key).agg(
        F.collect_list(F.struct("distance", "first_id", "last_id")).alias(
            "_candidates"
        ),
        F.min("first_id").alias("_lowest_id"),
        *(F.min(name).alias(name) for name in ("distance", *own_cluster_cols)),
    )
    tied = F.filter(
        "_candidates",
        lambda candidate: candidate["distance"] <= F.col("distance") + TIE_MARGIN,
    )

    def break_tie(select_id, name: str) -> Column:
        return F.coalesce(select_id(tied[name]), "_lowest_id").alias(name)

    id_cols = [break_tie(F.array_min, "first_id"), break_tie(F.array_max, "last_id")]
    entries = nearest.select(
        "_row", F.struct(key, *id_cols, "distance", *own_cluster_cols).alias("_entry")
    )
    return entries.groupBy("_row").agg(
        F.sort_array(F.collect_list("_entry")).alias("_matches")
    )
