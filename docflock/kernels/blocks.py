"""NumPy representations of batches of dense or sparse vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Norms outside this range lose precision or overflow when computed as a sum of squares.
SAFE_NORM_RANGE = (1e-150, 1e150)

# Up to this many groups, matrix multiplication sums vectors faster than an element-wise scatter.
_SMALL_SUM_COUNT = 32


def row_norms(matrix: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", under="ignore"):
        norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    out_of_range = (norms < SAFE_NORM_RANGE[0]) | (norms > SAFE_NORM_RANGE[1])
    norms[out_of_range] = np.hypot.reduce(matrix[out_of_range], axis=1, initial=0.0)
    return norms


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def single_precision_margin(width: int) -> float:
    """Return twice the float32 error bound for the dot product of two unit vectors."""
    return (width + 4) * float(np.finfo(np.float32).eps)


class DenseBlock:
    """A batch of dense vectors, stored as the rows of a matrix."""

    def __init__(self, norms: np.ndarray, values: np.ndarray):
        self.norms, self.values = norms, values

    @classmethod
    def from_arrow(cls, vectors: pa.Array, width: int) -> DenseBlock:
        if np.any(np.diff(vectors.offsets.to_numpy()) != width):
            raise ValueError(f"every vector must hold exactly {width} numbers")
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        values = values.astype(np.float64, copy=False).reshape(len(vectors), width)
        return cls(row_norms(values), values)

    @staticmethod
    def to_arrow(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    @classmethod
    def unpack(cls, buffers: list) -> DenseBlock:
        norms, values = map(np.frombuffer, buffers)
        return cls(norms, values.reshape(len(norms), -1))

    def pack(self) -> list[bytes]:
        return [self.norms.tobytes(), self.values.tobytes()]

    def take(self, rows: slice | np.ndarray) -> DenseBlock:
        return DenseBlock(self.norms[rows], self.values[rows])

    def to_matrix(self, width: int) -> np.ndarray:
        return self.values

    def dots(self, matrix: np.ndarray) -> np.ndarray:
        """Return dot products, with one row per row of ``matrix`` and one column per vector."""
        return matrix @ self.values.T

    def add_to(self, sums: np.ndarray, labels: np.ndarray) -> None:
        """Add each vector, in place, to the row of ``sums`` indexed by its label."""
        if len(sums) > _SMALL_SUM_COUNT:
            uniq, inverse = np.unique(labels, return_inverse=True)
            bins = inverse[:, None] * sums.shape[1] + np.arange(sums.shape[1])
            sums[uniq] += np.bincount(bins.ravel(), self.values.ravel()).reshape(
                -1, sums.shape[1]
            )
            return
        one_hot = np.zeros((len(sums), len(labels)))
        one_hot[labels, np.arange(len(labels))] = 1.0
        sums += one_hot @ self.values


class SparseBlock:
    """A batch of sparse vectors in a CSR-like layout, with the interface of ``DenseBlock``."""

    def __init__(
        self, norms: np.ndarray, values: np.ndarray, dims: np.ndarray, sizes: np.ndarray
    ):
        self.norms = norms
        self.values = values
        self.dims = dims
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def from_arrow(cls, vectors: pa.Array, width: int) -> SparseBlock:
        offsets = vectors.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        dims = vectors.keys.to_numpy()[entries].astype(np.int32, copy=False)
        if np.any((dims < 0) | (dims >= width)):
            raise ValueError(f"every dimension must lie between 0 and {width - 1}")
        values = vectors.items.to_numpy(zero_copy_only=False)[entries].astype(
            np.float64
        )
        sizes = np.diff(offsets)
        norms = np.zeros(len(sizes))
        starts = offsets[:-1] - offsets[0]
        norms[sizes > 0] = np.hypot.reduceat(np.abs(values), starts[sizes > 0])
        return cls(norms, values, dims, sizes)

    @staticmethod
    def to_arrow(matrix: np.ndarray) -> pa.Array:
        rows, dims = np.nonzero(matrix)
        offsets = np.searchsorted(rows, np.arange(len(matrix) + 1)).astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets, dims.astype(np.int32), matrix[rows, dims]
        )

    @classmethod
    def unpack(cls, buffers: list) -> SparseBlock:
        return cls(
            *map(np.frombuffer, buffers, (np.float64, np.float64, np.int32, np.int32))
        )

    def pack(self) -> list[bytes]:
        return [
            array.tobytes()
            for array in (self.norms, self.values, self.dims, self.sizes)
        ]

    def take(self, rows: slice | np.ndarray) -> SparseBlock:
        sizes = self.sizes[rows]
        shifts = self.starts[rows] - (np.cumsum(sizes) - sizes)
        entries = np.arange(sizes.sum()) + np.repeat(shifts, sizes)
        return SparseBlock(
            self.norms[rows], self.values[entries], self.dims[entries], sizes
        )

    def to_matrix(self, width: int) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), width))
        self.add_to(matrix, np.arange(len(matrix)))
        return matrix

    def dots(self, matrix: np.ndarray) -> np.ndarray:
        products = np.zeros((len(matrix), len(self.sizes)))
        nonempty = self.sizes > 0
        for product, row in zip(products, matrix):
            product[nonempty] = np.add.reduceat(
                row[self.dims] * self.values, self.starts[nonempty]
            )
        return products

    def add_to(self, sums: np.ndarray, labels: np.ndarray) -> None:
        flat_indices = (
            np.repeat(labels.astype(np.int64) * sums.shape[1], self.sizes) + self.dims
        )
        np.add.at(sums.reshape(-1), flat_indices, self.values)


Block = DenseBlock | SparseBlock


def to_block(vectors: pa.Array | pa.ChunkedArray, width: int) -> Block:
    """Convert an Arrow vector column to a block, rejecting null or non-finite vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    block_cls = SparseBlock if pa.types.is_map(vectors.type) else DenseBlock
    block = block_cls.from_arrow(vectors, width)
    if vectors.null_count or not np.isfinite(block.values).all():
        raise ValueError("every vector must hold finite numbers only")
    return block


def directions(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow vector column to a matrix of L2-normalized rows."""
    return normalize_rows(to_block(vectors, width).to_matrix(width))


def group_rows(labels: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return (label, row indices) for each distinct label, excluding the label -1."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    groups = zip(unique_labels.tolist(), np.split(order, starts[1:]))
    return [(label, rows) for label, rows in groups if label >= 0]
