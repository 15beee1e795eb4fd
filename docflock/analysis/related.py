"""Find related documents by approximate nearest-neighbour search over a k-means tree of cells.

Excess duplicates are split off first. Short k-means fits then partition the rest, level by level,
into leaves of a target size. Each document searches its own leaf and, unless those neighbours are
close enough, descends the tree to probe the nearest other leaves. As long as the corpus has cluster
structure, the cost per document grows only with the depth of the tree.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.analysis.districts import select_nearest_pairs, search_cells
from docflock.functions.chance import deterministic_uniform
from docflock.functions.vectors import DEFAULT_WIDTH, snap_to_zero, is_nonzero
from docflock.kernels.blocks import directions
from docflock.kernels.neighbours import (
    to_neighbour_lists,
    beam_search,
    find_nearest_excluding_self,
)
from docflock.operators.ranking import top_rows
from docflock.operators.sizing import (
    collect_if_small,
    collect_or_materialize,
    join_lookup,
    estimate_vector_bytes,
)
from docflock.operators.vectors import l2_normalize
from docflock.plans.clustering import fit_runs
from docflock.plans.iterations import FitRules
from docflock.storage.scratch import materialize, materialize_and_release

logger = logging.getLogger(__name__)

# Cells with more vectors than this are split into tiles.
TILE_RESIDENTS = 8192

# Per-task targets: candidates held in memory, and queries streamed against them.
DISTRICT_RESIDENTS = 250_000
TILE_VISITORS = 400_000

_CALIBRATION_QUERIES = 500
_INDEX_RULES = FitRules(max_iter=8, tie="first")
_RELATED_SCHEMA = "related array<struct<related_id string, distance double>>"


def find_related_documents(
    documents: DataFrame,
    count: int = 5,
    recall: float = 0.92,
    early_stop_distance: float = 0.01,
    width: int = DEFAULT_WIDTH,
    leaf_size: int = 1024,
    fan_out: int = 1024,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Find the approximate ``count`` nearest neighbours of every document with a nonzero vector.

    A document stops searching if its own leaf has enough neighbours within ``early_stop_distance``.
    For the rest, the number of leaves to probe is calibrated to reach the target ``recall`` against
    an exact search on a sample. Each cell has at most about ``fan_out`` children. ``comparisons``
    accumulates the number of distances computed.
    """
    searcher = _CellSearcher(width, comparisons)
    to_index, duplicate_pairs = _split_excess_duplicates(documents, count)
    members, levels = _build_kmeans_tree(to_index, leaf_size, fan_out, width)
    local_results = materialize_and_release(
        searcher.at_home(_assign_tiles(members), count), "homes"
    )
    unresolved = local_results.filter(F.col("radius") > early_stop_distance)
    beam_width, n_probes = _calibrate_probe_counts(
        searcher, unresolved, local_results, levels, count, recall
    )
    logger.info(
        "documents visit %d leaves of a tree with %d levels", n_probes, len(levels)
    )

    pairs = _explode_related(local_results)
    # In a single-level tree, the first leaf a document probes is its own.
    if (
        n_probes > 1
        or len(levels) > 1
        or not local_results.filter(F.col("tile") > 0).isEmpty()
    ):
        own_tile = F.struct("cell", "tile").alias("home")
        queries = unresolved.select("doc_id", "features", "radius", own_tile)
        routed_queries = searcher.route(queries, levels, beam_width, n_probes)
        pairs = pairs.union(
            searcher.abroad(routed_queries, local_results, levels[-1], count).drop(
                "rank"
            )
        )
    ranked = select_nearest_pairs(pairs, count).withColumn(
        "distance", snap_to_zero(F.col("distance"))
    )
    return ranked.unionByName(duplicate_pairs).select(
        "doc_id", "rank", "related_id", "distance"
    )


def _explode_related(df: DataFrame) -> DataFrame:
    return df.select("doc_id", F.inline("related"))


def _split_excess_duplicates(
    documents: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the unit vectors to index, and the final neighbour pairs for the excess duplicates.

    Among documents with the same unit vector, a search only ever needs the first ``count + 1``.
    The rest take their neighbours from those representatives, at distance 0.
    """
    nonzero_vectors = documents.filter(is_nonzero("features")).select(
        "doc_id", "features"
    )
    rounded = F.col("features").cast("array<float>")
    vector_hash = F.struct(F.xxhash64(rounded), F.hash(rounded))
    unit_vectors = l2_normalize(nonzero_vectors).withColumn("direction", vector_hash)
    unit_vectors = materialize_and_release(unit_vectors, "units")
    oversized_groups = (
        unit_vectors.groupBy("direction").count().filter(F.col("count") > count + 1)
    )
    representatives = (
        top_rows(
            unit_vectors.select("direction", "doc_id"),
            ["direction"],
            ["doc_id"],
            count + 1,
        )
        .join(oversized_groups, "direction")
        .groupBy("direction", "count")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("leaders"))
    )
    joined = join_lookup(
        unit_vectors,
        representatives,
        ["direction"],
        "count",
        ["doc_id"],
        "left",
        64 * (count + 2),
    )
    is_excess = F.coalesce(~F.array_contains("leaders", F.col("doc_id")), F.lit(False))
    duplicate_pairs = (
        joined.filter(is_excess)
        .select(
            "doc_id",
            F.posexplode(F.slice("leaders", 1, count)).alias("rank", "related_id"),
        )
        .withColumns({"rank": F.col("rank") + 1, "distance": F.lit(0.0)})
    )
    return joined.filter(~is_excess).select("doc_id", "features"), duplicate_pairs


def _build_kmeans_tree(
    documents: DataFrame, leaf_size: int, fan_out: int, width: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the documents with their leaf as ``cell``, and per-level centroids in the same schema.

    Initial centroids are sampled uniformly, so dense regions get proportionally more cells.
    """
    n_docs = max(1, documents.count())
    n_leaves = math.ceil(n_docs / leaf_size)
    depth = max(1, math.ceil(math.log(n_leaves, fan_out)))
    members = documents.withColumn("run_id", F.lit(0).cast("bigint"))
    levels = []
    cell = F.col("run_id").alias("cell")
    for level in range(1, depth + 1):
        random_value = deterministic_uniform(level, "doc_id")
        sample_fraction = n_leaves ** (level / depth) / n_docs
        fallback_seeds = top_rows(members, ["run_id"], [random_value], 1).filter(
            random_value >= sample_fraction
        )
        seeds = members.filter(random_value < sample_fraction).unionByName(
            fallback_seeds.drop("rank")
        )
        initial_centroids = seeds.select(
            "run_id",
            F.xxhash64("doc_id").alias("cluster_id"),
            F.col("features").alias("centroid"),
        )
        clustering = fit_runs(
            members,
            collect_or_materialize(
                initial_centroids, estimate_vector_bytes(width), "starts"
            ),
            width,
            _INDEX_RULES,
        )
        levels.append(
            clustering.centroids.select(
                cell,
                F.col("cluster_id").cast("string").alias("doc_id"),
                F.col("centroid").alias("features"),
            )
        )
        assigned = clustering.assignments.select(
            "doc_id", "features", F.col("cluster_id").alias("run_id")
        )
        members = materialize(assigned, "cells")
    return members.select("doc_id", "features", cell), levels


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Add a ``tile`` hash bucket, which splits the rare cell that is too large for one task."""
    cell_sizes = candidates.groupBy("cell").count()
    with_sizes = join_lookup(
        candidates, cell_sizes, ["cell"], "count", ["doc_id"], expect_few=True
    )
    n_tiles = F.ceil(F.col("count") / TILE_RESIDENTS).cast("int")
    return with_sizes.withColumn("tile", F.pmod(F.hash("doc_id"), n_tiles)).drop(
        "count"
    )


def _calibrate_probe_counts(
    searcher: _CellSearcher,
    unresolved: DataFrame,
    local_results: DataFrame,
    levels: list[DataFrame],
    count: int,
    recall: float,
) -> tuple[int, int]:
    """Return the beam width and the number of leaves to probe to reach the target ``recall``."""
    sample_df = unresolved.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        _CALIBRATION_QUERIES
    )
    sample = sample_df.select("doc_id", "features").toArrow().combine_chunks()
    if sample.num_rows == 0:
        return 1, 1

    def find_exact_neighbour_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, distances = find_nearest_excluding_self(
                sample, pa.table(batch), count, searcher.width
            )
            cells = to_neighbour_lists(
                pa.table(batch)["cell"], indices, distances, indices >= 0
            )
            yield pa.record_batch(
                {"doc_id": sample["doc_id"].chunk(0), "related": cells}
            )

    candidates = local_results.select(
        "doc_id", "features", F.col("cell").cast("string")
    )
    batch_neighbours = candidates.mapInArrow(
        find_exact_neighbour_cells, f"doc_id string, {_RELATED_SCHEMA}"
    )
    ground_truth = select_nearest_pairs(_explode_related(batch_neighbours), count)
    ground_truth = [(row.doc_id, row.related_id) for row in ground_truth.collect()]
    queries = local_results.sparkSession.createDataFrame(sample)
    beam_width = 4
    while ground_truth:
        routes = searcher.route(queries, levels, beam_width, beam_width).select(
            "doc_id", F.posexplode("cells")
        )
        ranks = {(doc_id, str(cell)): pos + 1 for doc_id, pos, cell in routes.collect()}
        required_probes = np.quantile(
            [ranks.get(pair, np.inf) for pair in ground_truth], recall, method="higher"
        )
        if required_probes <= beam_width:
            return beam_width, int(required_probes)
        beam_width *= 3
    return 1, 1


@dataclass(frozen=True)
class _CellSearcher:
    """Searches cells for nearest candidates: documents in a leaf, or centroids in a parent cell."""

    width: int
    comparisons: Accumulator | None

    def at_home(self, candidates: DataFrame, count: int) -> DataFrame:
        """Add each row's ``related`` neighbours in its own tile; ``radius`` is the max distance."""

        def search_tile(tile: pa.Table) -> pa.Table:
            related, radius = self._compare(tile, tile, count)
            return tile.append_column("related", related).append_column(
                "radius", pa.array(radius)
            )

        schema = f"doc_id string, features array<double>, cell bigint, tile int, {_RELATED_SCHEMA}"
        return candidates.groupBy("cell", "tile").applyInArrow(
            search_tile, f"{schema}, radius double"
        )

    def route(
        self,
        queries: DataFrame,
        levels: list[DataFrame],
        beam_width: int,
        n_probes: int,
    ) -> DataFrame:
        """Add ``cells``, the leaves that each query should probe, nearest first.

        Levels within the broadcast limit are shipped to every task. Deeper levels are searched by
        shuffling the queries.
        """
        probe_counts = [beam_width] * (len(levels) - 1) + [n_probes]
        # The top level is safe to collect: it has about fan_out centroids for any corpus size.
        level, cell_ids, collected_levels = (
            levels[0].toArrow(),
            pa.array([0], pa.int64()),
            [],
        )
        while level is not None:
            level = level.sort_by("doc_id")
            parent_indices = pc.index_in(level["cell"], cell_ids).to_numpy()
            collected_levels.append(
                (parent_indices, directions(level["features"], self.width))
            )
            cell_ids, remaining_levels = (
                level["doc_id"].cast(pa.int64()).combine_chunks(),
                levels[len(collected_levels) :],
            )
            level = (
                collect_if_small(remaining_levels[0], estimate_vector_bytes(self.width))
                if remaining_levels
                else None
            )

        def find_nearest_cells(features: pa.Array) -> pa.Array:
            indices, n_comparisons = beam_search(
                directions(features, self.width), collected_levels, probe_counts
            )
            self._count(n_comparisons)
            offsets = np.append(0, np.cumsum((indices >= 0).sum(axis=1))).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, cell_ids.take(indices[indices >= 0])
            )

        routes = queries.withColumn(
            "cells", F.arrow_udf(find_nearest_cells, "array<bigint>")("features")
        )
        null_tile = F.lit(None).cast("struct<cell bigint, tile int>")
        ranked_cells = F.collect_list(
            F.struct("rank", F.col("related_id").cast("bigint").alias("cell"))
        )
        for depth in range(len(collected_levels), len(levels)):
            routed_queries = routes.withColumns(
                {"radius": F.lit(math.inf), "home": null_tile}
            )
            centroids = _assign_tiles(levels[depth])
            nearest_cells = self.abroad(
                routed_queries, centroids, levels[depth - 1], probe_counts[depth]
            )
            nearest_cells = nearest_cells.groupBy("doc_id").agg(
                F.sort_array(ranked_cells)["cell"].alias("cells")
            )
            routes = materialize_and_release(
                queries.join(nearest_cells, "doc_id"), "routes"
            )
        return routes

    def abroad(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        centroids: DataFrame,
        count: int,
    ) -> DataFrame:
        """Find each query's nearest candidates in its ``cells``, given the cells' ``centroids``."""
        task_sizes = DISTRICT_RESIDENTS, TILE_VISITORS
        return search_cells(
            queries, candidates, centroids, count, self.width, *task_sizes, self._count
        )

    def _compare(
        self, queries: pa.Table, tile: pa.Table, count: int
    ) -> tuple[pa.ListArray, np.ndarray]:
        self._count(queries.num_rows * tile.num_rows)
        tile = tile.sort_by("doc_id")
        indices, distances = find_nearest_excluding_self(
            queries, tile, count, self.width
        )
        return to_neighbour_lists(
            tile["doc_id"], indices, distances, indices >= 0
        ), distances.max(axis=1)

    def _count(self, n_comparisons: int) -> None:
        if self.comparisons is not None:
            self.comparisons.add(n_comparisons)
