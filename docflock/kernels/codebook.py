"""Nearest-centroid search for one batch of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docflock.kernels.blocks import (
    Block,
    DenseBlock,
    to_block,
    group_rows,
    single_precision_margin,
    normalize_rows,
)

# Distances below this are treated as 0 when reported, summed or averaged.
DISTANCE_EPSILON = 1e-9

# Distances within this tolerance are tied. Centroids with the same direction must tie, even though
# matrix multiplication may give them results that differ in the last bit.
TIE_MARGIN = 1e-13

# Process vectors in chunks so that each distance matrix fits in the CPU cache.
_DISTANCES_PER_CHUNK = 2**15
_MIN_CHUNK_SIZE = 32

# Above this many centroids, it is faster to prune candidates with a float32 pass first.
_SMALL_CODEBOOK_SIZE = 16
_SCREENED_PER_CHUNK = 2**17
_MIN_SCREENED_CHUNK_SIZE = 128


class Codebook:
    """The centroids of one or more runs, sorted by run and then by cluster id.

    ``runs`` holds the run keys, and ``run_of`` maps each centroid to its index in ``runs``. If
    ``averaged`` is set, each centroid is a mean of unit vectors and is not normalized, so the
    distance to it equals the mean cosine distance to those vectors.
    """

    def __init__(
        self,
        runs: pa.Array,
        run_of: np.ndarray,
        cluster_ids: np.ndarray,
        centroids: np.ndarray,
        averaged: bool = False,
    ):
        self.runs = runs
        self.run_of = run_of
        self.cluster_ids = cluster_ids
        self.directions = centroids if averaged else normalize_rows(centroids)
        self._coarse = {}
        self.undefined = ~(centroids.any(axis=1) | averaged)
        self.bounds = np.searchsorted(run_of, np.arange(len(runs) + 1))

    @staticmethod
    def arrays(table: pa.Table, key: str, width: int) -> tuple:
        """Build the constructor arguments from a table of (``key``, cluster_id, centroid)."""
        table = table.sort_by([(key, "ascending"), ("cluster_id", "ascending")])
        keys = table[key].combine_chunks().dictionary_encode()
        centroids = to_block(table["centroid"], width).to_matrix(width)
        return (
            keys.dictionary,
            keys.indices.to_numpy(),
            table["cluster_id"].to_numpy(),
            centroids,
        )

    def span(self, run: int) -> slice:
        """Return the slice that selects the centroids of ``run``."""
        return slice(self.bounds[run], self.bounds[run + 1])

    def locate(self, keys: pa.Array) -> np.ndarray:
        """Return the index of each key in ``runs``, or -1 if not found."""
        return pc.index_in(keys, self.runs).fill_null(-1).to_numpy()

    def distances(
        self, run: int, block: Block
    ) -> Iterator[tuple[slice, Block, np.ndarray]]:
        """Yield (row slice, vectors, distances to the run's centroids) per chunk of ``block``.

        The distance matrix has one row per centroid and one column per vector. Undefined
        distances, where either side is all zero, are set to infinity so that they rank last.
        """
        span = self.span(run)
        chunk_size = max(
            _MIN_CHUNK_SIZE, _DISTANCES_PER_CHUNK // (span.stop - span.start)
        )
        for start in range(0, len(block.norms), chunk_size):
            rows = slice(start, start + chunk_size)
            chunk = block if chunk_size >= len(block.norms) else block.take(rows)
            distances = chunk.dots(self.directions[span])
            distances /= np.where(chunk.norms > 0, -chunk.norms, 1.0)
            np.minimum(distances + 1.0, 2.0, out=distances)
            distances[self.undefined[span]] = np.inf
            distances[:, chunk.norms == 0] = np.inf
            yield rows, chunk, distances

    def assign(
        self, run: int, block: Block, tie_break: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid in ``run``, and the distance to it.

        Equivalent to applying ``find_nearest`` to the output of ``distances``. For large
        codebooks, a vector with an unambiguous match needs only the exact distance to that match.
        """
        centroids = self.directions[self.span(run)]
        n_rows = len(block.norms)
        labels = np.zeros(n_rows, int)
        min_dist = np.zeros(n_rows)
        pending = np.arange(n_rows)
        if isinstance(block, DenseBlock) and len(centroids) > _SMALL_CODEBOOK_SIZE:
            norms = np.where(block.norms > 0, block.norms, 1.0)
            labels, resolved = self._screen(
                run, (block.values / norms[:, None]).astype(np.float32)
            )
            cosines = np.einsum("ij,ij->i", block.values, centroids[labels]) / norms
            min_dist = np.minimum(1.0 - cosines, 2.0)
            pending = pending[~resolved | (block.norms == 0)]
            block = block.take(pending)
        for rows, _, distances in self.distances(run, block):
            labels[pending[rows]], min_dist[pending[rows]] = find_nearest(
                distances, tie_break
            )
        return labels, min_dist

    def _screen(
        self, run: int, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the nearest centroids in float32.

        Returns the labels and a mask that is true where the gap to the second-best centroid
        exceeds the rounding error.
        """
        span = self.span(run)
        if run not in self._coarse:
            self._coarse[run] = np.ascontiguousarray(
                self.directions[span].T, np.float32
            )
        centroids_t = self._coarse[run]
        undefined = np.flatnonzero(self.undefined[span])
        chunk_size = max(
            _MIN_SCREENED_CHUNK_SIZE, _SCREENED_PER_CHUNK // centroids_t.shape[1]
        )
        buffer = np.empty(
            (min(chunk_size, len(unit_vectors)), centroids_t.shape[1]), np.float32
        )
        labels, (best, second) = np.empty(len(unit_vectors), int), np.empty(
            (2, len(unit_vectors))
        )
        for start in range(0, len(unit_vectors), chunk_size):
            rows = slice(start, start + chunk_size)
            row_idx = np.arange(len(unit_vectors[rows]))
            similarity = np.matmul(
                unit_vectors[rows], centroids_t, out=buffer[: len(row_idx)]
            )
            similarity[:, undefined] = -np.inf
            labels[rows] = similarity.argmax(axis=1)
            best[rows] = similarity[row_idx, labels[rows]]
            similarity[row_idx, labels[rows]] = -np.inf
            second[rows] = similarity[row_idx, similarity.argmax(axis=1)]
        return labels, best > second + single_precision_margin(len(centroids_t))

    def nearest_ids(self, key: pa.Scalar, block: Block) -> np.ndarray:
        """Return each vector's nearest cluster id in run ``key``, breaking ties by highest id."""
        run = self.runs.index(key).as_py()
        labels = [
            find_nearest(distances, "last")[0]
            for _, _, distances in self.distances(run, block)
        ]
        return self.cluster_ids[self.span(run)][np.concatenate(labels)]


def find_nearest(
    distances: np.ndarray, tie_break: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of the minimum distance in each column.

    ``tie_break`` selects the "first" or "last" of the tied rows. If every distance in a column is
    undefined, the first row is selected.
    """
    min_dist = distances.min(axis=0)
    tied = distances <= min_dist + TIE_MARGIN
    if tie_break == "first":
        return tied.argmax(axis=0), min_dist
    return (
        np.where(np.isinf(min_dist), 0, len(distances) - 1 - tied[::-1].argmax(axis=0)),
        min_dist,
    )


MATCH_FIELDS = {"first_id": "bigint", "last_id": "bigint", "distance": "double"}
OTHER_CLUSTER_FIELDS = {**MATCH_FIELDS, "own_id": "bigint", "own_distance": "double"}


class CentroidSearch:
    """Find the nearest centroid in each run for each vector.

    If ``for_rivals`` is set, the vector's assigned cluster is excluded from the search and the
    distance to it is reported separately. The assigned cluster is either passed with the vectors
    or taken to be the nearest one in the ``home`` codebook. If ``decimals`` is set, distances are
    rounded to that many decimal places before checking for ties.
    """

    def __init__(
        self,
        key: str,
        for_rivals: bool = False,
        home: Codebook | None = None,
        decimals: int | None = None,
    ):
        self.key = key
        self.for_rivals = for_rivals
        self.home = home
        self.decimals = decimals
        self.fields = OTHER_CLUSTER_FIELDS if for_rivals else MATCH_FIELDS

    def __call__(
        self,
        codebook: Codebook,
        features: pa.Array,
        runs: pa.Array | None = None,
        assigned_ids: pa.Array | None = None,
    ) -> pa.ListArray:
        """Return a list of matches per vector: one per run, or only for its run in ``runs``."""
        block = to_block(features, codebook.directions.shape[1])
        if runs is None:
            sizes = np.full(len(features), len(codebook.runs))
            result_runs = np.tile(np.arange(len(codebook.runs)), len(features))
            groups = [(run, slice(len(features))) for run in range(len(codebook.runs))]
        else:
            run_indices = codebook.locate(runs)
            sizes, result_runs = run_indices >= 0, run_indices[run_indices >= 0]
            groups = group_rows(run_indices)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        dtypes = {"bigint": np.int64, "double": np.float64}
        columns = {
            name: np.zeros(len(result_runs), dtypes[t])
            for name, t in self.fields.items()
        }

        for run, run_rows in groups:
            output_indices = offsets[run_rows] + (run if runs is None else 0)
            for rows, chunk, distances in codebook.distances(run, block.take(run_rows)):
                own_ids = (
                    None
                    if assigned_ids is None
                    else assigned_ids.to_numpy()[run_rows][rows]
                )
                for name, values in self._pick(
                    codebook, run, chunk, distances, own_ids
                ).items():
                    columns[name][output_indices[rows]] = values

        arrays = [
            pa.array(values, mask=np.isinf(values)) for values in columns.values()
        ]
        keys = codebook.runs.take(result_runs)
        entries = pa.StructArray.from_arrays([keys, *arrays], [self.key, *columns])
        return pa.ListArray.from_arrays(offsets, entries)

    def _pick(
        self,
        codebook: Codebook,
        run: int,
        block: Block,
        distances: np.ndarray,
        own_ids: np.ndarray | None,
    ) -> dict[str, np.ndarray]:
        ids = codebook.cluster_ids[codebook.span(run)]
        result = {}
        if self.for_rivals:
            result["own_id"] = (
                self.home.nearest_ids(codebook.runs[run], block)
                if own_ids is None
                else own_ids
            )
            is_own = ids[:, None] == result["own_id"]
            result["own_distance"] = np.where(is_own, distances, np.inf).min(axis=0)
            distances[is_own] = np.inf
        rounded = distances if self.decimals is None else distances.round(self.decimals)
        first, last = (
            find_nearest(rounded, tie_break)[0] for tie_break in ("first", "last")
        )
        distance = distances[first, np.arange(len(first))]
        return {
            **result,
            "first_id": ids[first],
            "last_id": ids[last],
            "distance": distance,
        }


class CentroidAccumulator:
    """Per-centroid running totals, stored in one flat array that Spark can sum element-wise."""

    def __init__(self, codebook: Codebook):
        n_centroids, width = codebook.directions.shape
        self.book = codebook
        self.cells = np.zeros(n_centroids * (3 + width))
        self.size, self.n_undefined, self.sse = self.cells[: 3 * n_centroids].reshape(
            3, n_centroids
        )
        self.sums = self.cells[3 * n_centroids :].reshape(n_centroids, width)

    def add(self, run: int, block: Block, tie_break: str) -> None:
        """Add each vector in ``block`` to the totals of its nearest centroid in ``run``."""
        span = self.book.span(run)
        n_centroids = span.stop - span.start
        labels, min_dist = self.book.assign(run, block, tie_break)
        undefined = np.isinf(min_dist)
        squared_errors = (
            np.where(undefined | (min_dist < DISTANCE_EPSILON), 0.0, min_dist) ** 2
        )
        self.size[span] += np.bincount(labels, minlength=n_centroids)
        self.n_undefined[span] += np.bincount(labels[undefined], minlength=n_centroids)
        self.sse[span] += np.bincount(labels, squared_errors, n_centroids)
        block.add_to(self.sums[span], labels)
