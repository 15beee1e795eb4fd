"""Skew-resistant ranking and row numbering that never shuffle a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflock.operators.sizing import collect_if_small
from docflock.storage.scratch import materialize


def add_row_numbers(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group, sorted by ``order``, and a ``group_size`` column.

    Rows are range-partitioned, so a large group spans many tasks. Each task numbers its own
    partition, and the window runs only over per-partition row counts. The ``by`` columns must not
    contain nulls.
    """
    sort_keys = [*by, *order]
    sorted_df = materialize(
        materialize(table, "unordered")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        "ordered",
    )
    group_window = Window.partitionBy(*by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    partition_offsets = (
        sorted_df.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *by,
            "_slice",
            (preceding_rows - F.col("_first")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(
        materialize(partition_offsets, "slices"), [*by, "_slice"]
    ).select(
        *table.columns,
        (F.col("_place") + F.col("_offset")).alias(output_col),
        "group_size",
    )


def add_small_table_row_numbers(
    table: DataFrame, order: Sequence[str], output_col: str, row_bytes: int
) -> DataFrame:
    """Add zero-based row numbers to a typically small table, such as seeds or configuration lines.

    If the table fits the broadcast limit, the result is a local DataFrame that downstream steps
    can read without recomputation.
    """
    rows = collect_if_small(table, row_bytes)
    if rows is None:
        return add_row_numbers(table, [], order, output_col).drop("group_size")
    rows = rows.sort_by([(column, "ascending") for column in order])
    row_numbers = pa.array(range(rows.num_rows), pa.int64())
    return table.sparkSession.createDataFrame(
        rows.append_column(output_col, row_numbers)
    )


def top_rows(
    table: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, sorted by ``order``, with a one-based ``rank``.

    Below the window group limit threshold, Spark prunes each partition to ``count`` rows per group
    before the shuffle. Otherwise a window would process whole groups, so this falls back to
    ``add_row_numbers``.
    """
    threshold = int(
        table.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count < threshold:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return table.withColumn("rank", rank).filter(F.col("rank") <= count)
    top_df = add_row_numbers(table, by, order, "rank").filter(F.col("rank") < count)
    return top_df.select(*table.columns, (F.col("rank") + 1).cast("int").alias("rank"))
