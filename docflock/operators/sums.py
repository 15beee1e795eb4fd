"""Element-wise sums of fixed-size per-partition arrays, used in each pass of the iterative fits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.operators.sizing import get_broadcast_limit

_CELL_BYTES = 16


def sum_over_partitions(
    table: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    num_partitions: int | None = None,
) -> np.ndarray:
    """Apply ``partial_sum`` to each partition of ``table`` and sum the arrays element-wise.

    The aggregation requires a shuffle, unless ``num_partitions`` is given and all partial arrays
    together fit the broadcast limit. In that case they are summed on the driver.
    """
    num_cells = int(np.prod(shape))

    def emit_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partial_sum(batches).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"cell": indices, "value": values[indices]})

    sums = table.mapInArrow(emit_nonzero_cells, "cell bigint, value double")
    if (
        num_partitions is None
        or num_partitions * num_cells * _CELL_BYTES
        > get_broadcast_limit(table.sparkSession)
    ):
        sums = sums.groupBy("cell").agg(F.sum("value").alias("value"))
    collected = sums.toArrow()
    total = np.zeros(num_cells)
    np.add.at(total, collected["cell"].to_numpy(), collected["value"].to_numpy())
    return total.reshape(shape)
