"""Work on Arrow batches inside tasks, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows whose ``sizes`` add up to about ``most``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // most, prepend=-1)
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive rows of about ``max_bytes`` together, each weighing its text and 64 bytes."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, max_bytes
    )


def with_memory_release(step: BatchTransform) -> BatchTransform:
    """``step``, with the worker giving freed memory back as it goes instead of idling on it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in step(batches):
            yield result
            pa.default_memory_pool().release_unused()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run
