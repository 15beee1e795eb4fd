"""Route query vectors to the cells they probe, without replicating them once per cell.

The cells' tiles are packed into districts: groups of tiles small enough for one task. Each query is
shuffled once per district it probes, along with the list of tiles to search there. Queries are
processed in several passes, and each pass's shuffle files are released before the next, so disk
usage stays at a few copies of the vectors however many cells each query probes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.functions.chance import deterministic_uniform
from docflock.functions.vectors import quantize_for_ranking
from docflock.kernels.blocks import directions, group_rows
from docflock.kernels.neighbours import find_nearest_in_tiles
from docflock.operators.ranking import top_rows
from docflock.storage.scratch import materialize_and_release

# Target number of query rows shuffled per pass, as a multiple of the number of vectors.
COPIES_PER_TURN = 3

# Approximate number of queries sampled to estimate district load. Only affects task sizing.
_ROUTING_SAMPLE_SIZE = 20_000

# Partitions are sorted by ``seat``, a candidate's global tile id. Queries use this to sort last.
_QUERY_SORT_KEY = 2**31 - 1

_ROUTED_QUERY_SCHEMA = "doc_id string, features array<double>, radius double, district int, tiles array<int>"


def select_nearest_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Keep each document's ``count`` nearest (doc_id, related_id, distance) rows; add ``rank``."""
    return top_rows(
        pairs, ["doc_id"], [quantize_for_ranking("distance"), "related_id"], count
    )


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    centroids: DataFrame,
    count: int,
    width: int,
    candidates_per_district: int,
    queries_per_task: int,
    report: Callable[[int], None],
) -> DataFrame:
    """Find each query's nearest candidates in its ``cells`` and within its ``radius``.

    Each candidate has a ``cell`` and a ``tile`` within it, and each query skips its ``home`` tile.
    The cells' ``centroids`` identify which cells share a parent. To handle skew, a hot district's
    queries are salted across several tasks and its candidates are replicated to each. Tasks call
    ``report`` with the number of comparisons they make.
    """
    spark = queries.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    tile_index = _TileIndex.of(candidates, centroids, candidates_per_district)
    tiles = spark.createDataFrame(
        tile_index.tiles.select(["cell", "tile", "seat", "district"])
    )
    routed_candidates = candidates.join(F.broadcast(tiles), ["cell", "tile"])
    routed_candidates = routed_candidates.select(
        "doc_id", "features", "district", "seat"
    )

    n_candidates = int(tile_index.tiles["count"].to_numpy().sum())
    sample_fraction = min(1.0, _ROUTING_SAMPLE_SIZE / max(1, n_candidates))
    routed_sample = queries.filter(
        deterministic_uniform(-1, "doc_id") < sample_fraction
    ).mapInArrow(tile_index.trips, _ROUTED_QUERY_SCHEMA)
    loads = np.zeros(tile_index.tiles["district"].to_numpy().max(initial=0) + 1)
    for district, n_sampled in routed_sample.groupBy("district").count().collect():
        loads[district] = n_sampled / sample_fraction
    n_passes = max(
        1, round(loads.sum() / (COPIES_PER_TURN * max(1, n_candidates, loads.max())))
    )
    min_task_counts = np.diff(
        np.rint(parallelism * loads.cumsum() / max(1, loads.sum())), prepend=0
    )
    task_counts = (
        np.maximum(np.ceil(loads / n_passes / queries_per_task), min_task_counts)
        .clip(1)
        .astype(np.int32)
    )
    task_plan = {
        "district": np.arange(len(loads)),
        "shifts": task_counts,
        "first": task_counts.cumsum() - task_counts,
    }
    task_plan = F.broadcast(spark.createDataFrame(pa.table(task_plan)))

    replicated_candidates = routed_candidates.join(task_plan, "district").withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    )
    query_cols = {
        "seat": F.lit(_QUERY_SORT_KEY),
        "shift": F.pmod(F.hash("doc_id"), F.col("shifts")),
    }
    search_fn = partial(_search_partition, count=count, width=width, report=report)
    results = []
    for pass_idx in range(n_passes):
        pass_queries = queries.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == pass_idx
        )
        salted_queries = (
            pass_queries.mapInArrow(tile_index.trips, _ROUTED_QUERY_SCHEMA)
            .join(task_plan, "district")
            .withColumns(query_cols)
        )
        pairs = (
            replicated_candidates.unionByName(salted_queries, allowMissingColumns=True)
            .withColumn("task", (F.col("first") + F.col("shift")).cast("int"))
            .select("task", "seat", "doc_id", "features", "radius", "tiles")
            .repartitionById(int(task_counts.sum()), "task")
            .sortWithinPartitions("seat")
            .mapInArrow(search_fn, "doc_id string, related_id string, distance double")
        )
        results.append(
            materialize_and_release(select_nearest_pairs(pairs, count), "visits")
        )
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _TileIndex:
    """Tile metadata, one row per tile, sorted so a cell's tiles and sibling cells are adjacent."""

    tiles: pa.Table

    @classmethod
    def of(
        cls, candidates: DataFrame, centroids: DataFrame, candidates_per_district: int
    ) -> _TileIndex:
        parents = centroids.selectExpr("bigint(doc_id) AS cell", "cell AS parent")
        tiles = (
            candidates.groupBy("cell", "tile")
            .count()
            .join(parents, "cell", "left")
            .toArrow()
        )
        tiles = tiles.sort_by(
            [(name, "ascending") for name in ("parent", "cell", "tile")]
        )
        sizes = tiles["count"].to_numpy()
        # On a small corpus, sqrt(cores) districts use every core with the least replication.
        min_districts = math.isqrt(
            candidates.sparkSession.sparkContext.defaultParallelism
        )
        n_districts = max(
            min_districts, math.ceil(sizes.sum() / candidates_per_district)
        )
        districts = (sizes.cumsum() - sizes) * n_districts // max(1, sizes.sum())
        tiles = tiles.append_column("district", pa.array(districts, pa.int32()))
        tile_ids = pa.array(np.arange(len(sizes)), pa.int32())
        return cls(tiles.append_column("seat", tile_ids).combine_chunks())

    def trips(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and district, with the global ids of the ``tiles`` to search."""
        cells, tiles, districts = (
            self.tiles[name].to_numpy() for name in ("cell", "tile", "district")
        )
        _, cell_indices, tiles_per_cell = np.unique(
            cells, return_inverse=True, return_counts=True
        )
        for batch in batches:
            first_tile_ids = (
                pc.index_in(batch["cells"].flatten(), pa.array(cells))
                .fill_null(-1)
                .to_numpy()
            )
            n_tiles = np.append(tiles_per_cell[cell_indices], 0)[first_tile_ids]
            query_rows = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
            )
            query_rows = np.repeat(query_rows, n_tiles)
            tile_ids = np.arange(len(query_rows)) + np.repeat(
                first_tile_ids - (n_tiles.cumsum() - n_tiles), n_tiles
            )
            own_cell, own_tile = (
                field.fill_null(-1).to_numpy() for field in batch["home"].flatten()
            )
            is_other_tile = (cells[tile_ids] != own_cell[query_rows]) | (
                tiles[tile_ids] != own_tile[query_rows]
            )
            payload = batch.select(["doc_id", "features", "radius"])
            for district, probes in group_rows(
                np.where(is_other_tile, districts[tile_ids], -1)
            ):
                starts = np.flatnonzero(np.diff(query_rows[probes], prepend=-1))
                offsets = np.append(starts, len(probes)).astype(np.int32)
                tile_lists = pa.ListArray.from_arrays(
                    offsets, tile_ids[probes].astype(np.int32)
                )
                yield (
                    payload.take(query_rows[probes[starts]])
                    .append_column(
                        "district", pa.array(np.full(len(starts), district, np.int32))
                    )
                    .append_column("tiles", tile_lists)
                )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    count: int,
    width: int,
    report: Callable[[int], None],
) -> Iterator[pa.RecordBatch]:
    """Buffer one district's tiles, which sort first, then stream its queries against them."""
    slices = (
        (sort_key, batch.slice(rows[0], len(rows)))
        for batch in batches
        for sort_key, rows in group_rows(batch["seat"].to_numpy())
    )
    tiles = {}
    for sort_key, group in groupby(slices, key=itemgetter(0)):
        if sort_key != _QUERY_SORT_KEY:
            tile = pa.Table.from_batches([chunk for _, chunk in group]).sort_by(
                "doc_id"
            )
            tiles[sort_key] = tile["doc_id"].combine_chunks(), directions(
                tile["features"], width
            )
            continue
        for _, queries in group:
            pairs, n_comparisons = find_nearest_in_tiles(queries, tiles, count, width)
            report(n_comparisons)
            yield from pairs.to_batches()
