"""Top-k search between two bounded batches of unit vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docflock.kernels.blocks import directions, group_rows, single_precision_margin

# Process queries in chunks so that each similarity matrix fits in the CPU cache.
_SIMILARITIES_PER_CHUNK = 2**17
_MIN_CHUNK_SIZE = 32

# Up to this k, repeated argmax passes are faster than argpartition.
_SMALL_TOP_K = 12

# Queries per beam search batch. Each batch is compared with the children of all nodes in its beams.
_BEAM_SEARCH_BATCH_SIZE = 256

# The ids of the documents in a tile, in ascending order, and their unit vectors.
Tile = tuple[pa.Array, np.ndarray]

# The parent index (into the previous level) and unit vector of each centroid in a tree level.
Level = tuple[np.ndarray, np.ndarray]


def find_most_similar(
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
    excluded: np.ndarray | None = None,
    above: np.ndarray | None = None,
) -> np.ndarray:
    """Return the indices of each query's top ``count`` candidates, best first, padded with -1.

    ``excluded`` is either one candidate index to skip per query (-1 for none) or a boolean mask of
    candidates to skip. ``above`` is a per-query similarity threshold that matches must exceed.
    """
    top_k = np.full((len(queries), count), -1)
    k = min(count, len(candidates))
    candidates_t = np.ascontiguousarray(candidates.T, np.float32)
    chunk_size = max(
        _MIN_CHUNK_SIZE, _SIMILARITIES_PER_CHUNK // max(1, len(candidates))
    )
    buffer = np.empty((chunk_size, len(candidates)), np.float32)
    for start in range(0, len(queries) if k else 0, chunk_size):
        chunk = queries[start : start + chunk_size].astype(np.float32, copy=False)
        similarity = np.matmul(chunk, candidates_t, out=buffer[: len(chunk)])
        rows = np.arange(start, start + len(chunk))
        threshold = np.full(len(chunk), -np.inf)
        if excluded is not None and excluded.ndim == 2:
            similarity[excluded[rows]] = -np.inf
        elif excluded is not None:
            rows_to_mask = np.flatnonzero(excluded[rows] >= 0)
            similarity[rows_to_mask, excluded[rows][rows_to_mask]] = -np.inf
        if above is not None:
            matched = similarity.max(axis=1) > above[rows]
            similarity, rows, threshold = (
                similarity[matched],
                rows[matched],
                above[rows][matched],
            )
        row_idx = np.arange(len(rows))
        if count > _SMALL_TOP_K:
            best = np.argpartition(similarity, -k)[:, -k:]
            best = np.take_along_axis(
                best, np.argsort(-similarity[row_idx[:, None], best]), 1
            )
            above_threshold = similarity[row_idx[:, None], best] > threshold[:, None]
            top_k[rows, :k] = np.where(above_threshold, best, -1)
            continue
        for rank in range(k):
            best = similarity.argmax(axis=1)
            top_k[rows, rank] = np.where(
                similarity[row_idx, best] > threshold, best, -1
            )
            similarity[row_idx, best] = -np.inf
    return top_k


def beam_search(
    queries: np.ndarray, levels: Sequence[Level], beam_widths: Sequence[int]
) -> tuple[np.ndarray, int]:
    """Search a centroid tree, keeping the nearest ``beam_widths[i]`` children at level ``i``.

    Returns the indices selected at the last level, in the format of ``find_most_similar``, and the
    number of comparisons.
    """
    beam = np.zeros((len(queries), 1), int)
    n_parents = 1
    n_comparisons = 0
    for (parents, centroids), beam_width in zip(levels, beam_widths):
        next_beam = np.empty((len(queries), beam_width), int)
        for start in range(0, len(queries), _BEAM_SEARCH_BATCH_SIZE):
            rows = slice(start, start + _BEAM_SEARCH_BATCH_SIZE)
            # The extra column absorbs the -1 padding indices.
            in_beam = np.zeros((len(beam[rows]), n_parents + 1), bool)
            np.put_along_axis(in_beam, beam[rows], True, axis=1)
            children = np.flatnonzero(in_beam.any(axis=0)[parents])
            excluded = (
                None
                if in_beam[:, :-1].all()
                else ~in_beam.take(parents[children], axis=1)
            )
            best = find_most_similar(
                queries[rows], centroids[children], beam_width, excluded
            )
            next_beam[rows] = np.append(children, -1)[best]
            n_comparisons += len(best) * len(children)
        beam, n_parents = next_beam, len(centroids)
    return beam, n_comparisons


def find_nearest_in_tiles(
    queries: pa.RecordBatch, tiles: dict[int, Tile], count: int, width: int
) -> tuple[pa.Table, int]:
    """Find each query's ``count`` nearest neighbours within its ``radius``, excluding itself.

    Only the tiles listed in the query's ``tiles`` column are searched. Returns a table of
    (doc_id, related_id, distance) and the number of comparisons.
    """
    query_vecs = directions(queries["features"], width)
    radius = queries["radius"].to_numpy()
    query_f32 = query_vecs.astype(np.float32)
    threshold = 1 - radius - single_precision_margin(width)
    query_rows = np.repeat(
        np.arange(len(query_vecs)), queries["tiles"].value_lengths().to_numpy()
    )
    tile_results, n_comparisons = [], 0
    for tile, probe_indices in group_rows(queries["tiles"].flatten().to_numpy()):
        (ids, candidate_vecs), rows = tiles[tile], query_rows[probe_indices]
        top_k = find_most_similar(
            query_f32[rows], candidate_vecs, count, above=threshold[rows]
        )
        n_comparisons += len(rows) * len(candidate_vecs)
        rows = rows[np.nonzero(top_k >= 0)[0]]
        matches = top_k[top_k >= 0]
        distances = 1 - np.einsum("ij,ij->i", query_vecs[rows], candidate_vecs[matches])
        in_radius = distances < radius[rows]
        pairs = [rows[in_radius], ids.take(matches[in_radius]), distances[in_radius]]
        tile_results.append(pa.table(pairs, ["row", "related_id", "distance"]))
    pairs = pa.concat_tables(tile_results).combine_chunks()
    pairs = (
        pairs.append_column("doc_id", queries["doc_id"].take(pairs["row"]))
        .append_column(
            "billionths", pa.array(np.rint(pairs["distance"].to_numpy() * 1e9))
        )
        .sort_by([(name, "ascending") for name in ("row", "billionths", "related_id")])
    )
    pairs = pairs.filter(
        pc.not_equal(pairs["doc_id"], pairs["related_id"]).fill_null(True)
    )
    rows = pairs["row"].to_numpy()
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return (
        pairs.select(["doc_id", "related_id", "distance"]).filter(in_top_k),
        n_comparisons,
    )


def find_nearest_excluding_self(
    queries: pa.Table, candidates: pa.Table, count: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's nearest candidates with a different ``doc_id``.

    Returns their indices and exact distances. If there are too few candidates, the remaining
    distances are infinite.
    """
    query_vecs, candidate_vecs = (
        directions(t["features"], width) for t in (queries, candidates)
    )
    self_idx = pc.index_in(
        queries["doc_id"], candidates["doc_id"].combine_chunks()
    ).fill_null(-1)
    top_k = find_most_similar(query_vecs, candidate_vecs, count, self_idx.to_numpy())
    distances = np.full(top_k.shape, np.inf)
    for rank, matches in enumerate(top_k.T):
        found = matches >= 0
        distances[found, rank] = 1 - np.einsum(
            "ij,ij->i", query_vecs[found], candidate_vecs[matches[found]]
        )
    return top_k, distances


def to_neighbour_lists(
    ids: pa.ChunkedArray, top_k: np.ndarray, distances: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Build a list of (related_id, distance) per query from the matches selected by ``mask``."""
    related_ids = ids.take(top_k[mask]).combine_chunks()
    entries = pa.StructArray.from_arrays(
        [related_ids, distances[mask]], ["related_id", "distance"]
    )
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)
