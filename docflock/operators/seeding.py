"""Centroid initialisation strategies that select seed documents for clustering.

Each strategy returns the selected rows with a ``run_id``, a zero-based ``cluster_id``, and
``features`` renamed to ``centroid``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.chance import deterministic_uniform
from docflock.functions.vectors import (
    DEFAULT_WIDTH,
    DISTANCE_EPSILON,
    quantize_for_ranking,
    is_nonzero,
    is_sparse,
)
from docflock.operators.assignment import assign_clusters
from docflock.operators.ranking import add_small_table_row_numbers, top_rows
from docflock.operators.sizing import collect_or_materialize, estimate_vector_bytes
from docflock.storage.scratch import materialize

# Up to this many ids use an IN filter, so predicate pushdown can skip most of the Parquet input.
_MAX_IDS_IN_FILTER = 200

# Number of randomly initialised runs sampled in a single scan of the ids.
_RUNS_PER_SCAN = 10_000

_ID_BYTES = 256


def _filter_by_ids(
    documents: DataFrame, ids_df: DataFrame, identity: str = "doc_id"
) -> DataFrame:
    """Return the documents whose ``identity`` value appears in ``ids_df``."""
    ids = [row[0] for row in ids_df.select(identity).take(_MAX_IDS_IN_FILTER + 1)]
    if len(ids) <= _MAX_IDS_IN_FILTER:
        return documents.filter(F.col(identity).isin(ids))
    return documents.join(ids_df.select(identity), identity, "left_semi")


def _to_single_run_centroids(seeds: DataFrame) -> DataFrame:
    seeds = seeds.withColumn("run_id", F.lit(0).cast("bigint"))
    return seeds.withColumnRenamed("features", "centroid")


def seed_centroids(
    vectors: DataFrame,
    seed_ids: DataFrame,
    order_by: Sequence[str],
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Initialise centroids from every vector whose ``doc_id`` is listed in ``seed_ids``.

    Unknown and duplicate ids are ignored, but ``ValueError`` is raised if no id matches. Clusters
    are numbered by ``doc_id`` and then ``order_by``, regardless of the order of ``seed_ids``.
    """
    matched_df = _filter_by_ids(vectors, seed_ids).select(
        "doc_id", *order_by, "features"
    )
    seeds = add_small_table_row_numbers(
        matched_df, ["doc_id", *order_by], "cluster_id", estimate_vector_bytes(width)
    )
    if seeds.isEmpty():
        raise ValueError("no line of the seed list names a document")
    return _to_single_run_centroids(seeds)


def drop_redundant_centroids(initial_centroids: DataFrame) -> DataFrame:
    """Keep at most three copies of each centroid per run, so duplicate seeds do not inflate k.

    This does not affect the fit. Among identical centroids, only the lowest and highest ids can be
    assigned members. The third copy is dropped as empty in the first iteration, just as all the
    other copies would be.
    """
    dedup_key = (
        F.map_entries("centroid")
        if is_sparse(initial_centroids, "centroid")
        else F.col("centroid")
    )
    keyed_df = initial_centroids.withColumn("_value", dedup_key)
    lowest_id_df = top_rows(keyed_df, ["run_id", "_value"], ["cluster_id"], 2)
    highest_id_df = top_rows(keyed_df, ["run_id", "_value"], [F.desc("cluster_id")], 1)
    retained_df = lowest_id_df.unionByName(highest_id_df).dropDuplicates(
        ["run_id", "cluster_id"]
    )
    return materialize(retained_df.select(*initial_centroids.columns), "seeds")


def init_centroids_from_first(
    vectors: DataFrame, count: int, order_by: str
) -> DataFrame:
    """Initialise centroids from the first ``count`` vectors, per ``run_id`` if that column exists."""
    has_run_id = "run_id" in vectors.columns
    top_df = top_rows(vectors, ["run_id"] if has_run_id else [], [order_by], count)
    seeds = top_df.withColumn("cluster_id", F.col("rank").cast("bigint") - 1).drop(
        "rank"
    )
    return (
        seeds.withColumnRenamed("features", "centroid")
        if has_run_id
        else _to_single_run_centroids(seeds)
    )


def lookup_run_seeds(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Look up the seed ids of each ``listed`` run in the given order. Document ids must be unique.

    Duplicate seed ids produce duplicate centroids. An unknown id keeps its row with a null
    centroid and sets ``accepted`` to false for every row of its run.
    """
    requested_seeds = runs.filter(F.col("status") == "listed").select(
        "run_id", "k", F.posexplode("seed_ids").alias("cluster_id", "doc_id")
    )
    seeds = materialize(
        requested_seeds.withColumn("cluster_id", F.col("cluster_id").cast("bigint"))
        .join(_filter_by_ids(documents, requested_seeds), "doc_id", "left")
        .withColumnRenamed("features", "centroid"),
        "seeds",
    )
    accepted = F.bool_and(F.col("centroid").isNotNull()).alias("accepted")
    return seeds.join(seeds.groupBy("run_id").agg(accepted), "run_id")


def seed_centroids_strict(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Like ``lookup_run_seeds``, but raise ``ValueError`` for the first unknown document id."""
    seeds = lookup_run_seeds(documents, runs)
    unmatched_seed = (
        seeds.filter(F.col("centroid").isNull()).orderBy("run_id", "cluster_id").first()
    )
    if unmatched_seed:
        raise ValueError(
            f"run {unmatched_seed.run_id} names the unknown document {unmatched_seed.doc_id!r}"
        )
    return seeds


def sample_centroids(
    documents: DataFrame, runs: DataFrame, seed: int = 0, identity: str = "doc_id"
) -> DataFrame:
    """For each (run_id, k) row, sample ``min(k, N)`` documents uniformly without replacement.

    Each document gets a random sort key per run by hashing its unique ``identity``, and the lowest
    keys are selected. Runs are therefore sampled independently, regardless of row order and
    partitioning. Only the ids are ranked; the remaining columns are joined back afterwards.
    """
    num_docs = documents.count()
    pending_runs = runs.select("run_id", "k").orderBy("run_id")
    ids_df, samples = documents.select(identity), []
    while True:
        batch = pending_runs.take(_RUNS_PER_SCAN)
        samples.append(
            _sample_by_random_rank(
                tickets(ids_df, batch, seed, identity), batch, num_docs, identity
            )
        )
        if len(batch) < _RUNS_PER_SCAN:
            break
        pending_runs = pending_runs.filter(F.col("run_id") > batch[-1].run_id)
    sampled_df = reduce(DataFrame.union, samples)
    cluster_id = (F.col("rank").cast("bigint") - 1).alias("cluster_id")
    seeds = _filter_by_ids(documents, sampled_df, identity).join(sampled_df, identity)
    seeds = seeds.select("run_id", *documents.columns, "k", cluster_id)
    return seeds.withColumnRenamed("features", "centroid")


def tickets(
    documents: DataFrame, runs: Sequence[tuple[int, int]], seed: int, identity: str
) -> DataFrame:
    """Return one row per document and (run_id, k), with a seeded random sort key in ``ticket``."""
    runs_json = json.dumps([{"run_id": run_id, "k": k} for run_id, k in runs])
    exploded_runs = F.inline(
        F.from_json(F.lit(runs_json), "array<struct<run_id bigint, k int>>")
    )
    return documents.select("*", exploded_runs).withColumn(
        "ticket", deterministic_uniform(seed, "run_id", identity)
    )


def _sample_by_random_rank(
    keyed_df: DataFrame, runs: Sequence[tuple[int, int]], num_docs: int, identity: str
) -> DataFrame:
    """Select the k rows with the lowest random keys in each run.

    Only keys below a cutoff are ranked. In the rare case that too few qualify, retry with a higher
    cutoff.
    """
    sample_sizes = [max(0, min(k, num_docs)) for _, k in runs]
    oversample_factor = 1
    while True:
        candidates = keyed_df.filter(
            F.col("ticket") * num_docs < oversample_factor * (2.0 * F.col("k") + 50)
        )
        ranked_df = top_rows(
            candidates, ["run_id"], ["ticket", identity], max(sample_sizes, default=0)
        )
        sampled_df = collect_or_materialize(
            ranked_df.filter(F.col("rank") <= F.col("k")), _ID_BYTES, "draws"
        )
        if 50 * oversample_factor >= num_docs or sampled_df.count() == sum(
            sample_sizes
        ):
            return sampled_df
        oversample_factor *= 4


def select_farthest_first_seeds(
    documents: DataFrame, count: int, order_by: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Select up to ``count`` seeds by farthest-first traversal, with one scan per seed.

    The first seed is the first document by ``order_by``. Each subsequent seed has the largest
    ``gap``, the distance to its nearest existing seed. Selection stops early when only duplicates
    of existing seeds remain. Zero vectors are never selected.
    """
    spark = documents.sparkSession
    candidates = documents.filter(is_nonzero("features"))
    ranked_df = candidates.withColumn("gap", F.lit(None).cast("double")).orderBy(
        order_by
    )
    seed_tables = []
    for cluster_id in range(count):
        next_seed = ranked_df.limit(1).withColumn(
            "cluster_id", F.lit(cluster_id).cast("bigint")
        )
        seed_tables.append(next_seed.toArrow())
        seeds = _to_single_run_centroids(
            spark.createDataFrame(pa.concat_tables(seed_tables).combine_chunks())
        )
        if seed_tables[-1].num_rows == 0 or cluster_id == count - 1:
            return seeds
        ranked_df = (
            assign_clusters(candidates, seeds, width)
            .select(*documents.columns, F.col("distance").alias("gap"))
            .filter(F.col("gap") > DISTANCE_EPSILON)
            .orderBy(quantize_for_ranking("gap").desc(), order_by)
        )
    raise ValueError(f"count must be at least 1, not {count}")
