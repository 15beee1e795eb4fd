"""Helpers for keying documents and joining operator results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.llm.expressions import quoted_col, text_or_empty
from docflock.operators.sizing import get_broadcast_limit
from docflock.settings import temporarily
from docflock.storage.scratch import materialize

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each row's ``key`` (id and text hash), its ``text``, and the original ``row`` struct.

    The key is derived from the content, so it is stable across task retries. Nesting the input in
    ``row`` prevents name collisions between intermediate columns and the caller's columns.
    """
    text = text_or_empty(text_col)
    key = F.struct(quoted_col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    return docs.select(key.alias("key"), text.alias("text"), F.struct("*").alias("row"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    With Spark's default, copies of a batch use about 300 MB per task. The setting is not restored,
    because operator results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2**23)


def materialize_and_release_shuffle(table: DataFrame, label: str) -> DataFrame:
    """Materialize ``table`` to shared scratch storage and clean up its upstream shuffle files."""
    with temporarily(table.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(table, label)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return (
        F.broadcast(df) if total_bytes <= get_broadcast_limit(df.sparkSession) else df
    )
