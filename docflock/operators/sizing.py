"""The shared broadcast size limit, partition sizing, and skew-resistant joins for larger tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.settings import temporarily
from docflock.storage import files
from docflock.storage.scratch import materialize, make_scratch_path, store

BROADCAST_LIMIT_SETTING = "spark.docflock.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 200_000

# Maximum number of keys to salt. Any other key has less than 1 / MAX_SALTED_KEYS of all rows.
MAX_SALTED_KEYS = 100_000

# Target number of narrow rows to sort per task.
ROWS_PER_TASK = 1_000_000

# Approximate size of one narrow row in Parquet.
_STORED_ROW_BYTES = 3


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_vector_bytes(width: int) -> int:
    """Estimate the size in bytes of a row containing one dense vector and its ids."""
    return 8 * width + 64


def collect_if_small(table: DataFrame, row_bytes: int) -> pa.Table | None:
    """Collect ``table`` if it fits the broadcast limit, otherwise return None.

    Fetches at most one row beyond the limit.
    """
    max_rows = get_broadcast_limit(table.sparkSession) // row_bytes
    rows = table.limit(max_rows + 1).toArrow()
    return rows if rows.num_rows <= max_rows else None


def to_local_if_small(table: DataFrame, row_bytes: int) -> DataFrame | None:
    """Like ``collect_if_small``, but return a local DataFrame that needs no recomputation."""
    rows = collect_if_small(table, row_bytes)
    return (
        None
        if rows is None
        else table.sparkSession.createDataFrame(rows.combine_chunks())
    )


def collect_or_materialize(table: DataFrame, row_bytes: int, label: str) -> DataFrame:
    """Collect a typically small table as a local DataFrame, or materialize it if it is too large."""
    local_df = to_local_if_small(table, row_bytes)
    return materialize(table, label) if local_df is None else local_df


def spread(table: DataFrame, *key: str) -> DataFrame:
    """Repartition ``table`` to one partition per core if it has fewer partitions than cores.

    Otherwise return it unchanged. If given, ``key`` should be nearly unique.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores, *key)
        if table.rdd.getNumPartitions() < num_cores
        else table
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and bounds the number of rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def store_splittable(table: DataFrame, path: str) -> DataFrame:
    """Call ``store`` with Parquet row groups small enough for ``override_split_size``."""
    with temporarily(
        table.sparkSession, {"parquet.block.size": _STORED_ROW_BYTES * ROWS_PER_TASK}
    ):
        return store(table, path)


def override_split_size(
    spark: SparkSession, path: str, rows: int
) -> AbstractContextManager:
    """Temporarily size the input splits of ``path`` for the number of ``rows`` it expands to."""
    split_bytes = math.ceil(
        files.get_size_in_bytes(spark, path) / estimate_num_partitions(spark, rows)
    )
    return temporarily(
        spark, {"spark.sql.files.maxPartitionBytes": max(1, split_bytes)}
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    size: str,
    identity: Sequence[str],
    how: str = "inner",
    row_bytes: int = 64,
    expect_few: bool = False,
) -> DataFrame:
    """Join a lookup table with one row per key onto ``rows``, whose join keys may be skewed.

    ``lookup`` is materialized once and broadcast if it fits the broadcast limit. Otherwise, hot
    keys are identified by the row counts in its ``size`` column and salted: their rows are
    distributed by the hash of ``identity``, and their lookup row is replicated for each salt. If
    the session has too few shuffle partitions for the sum of ``size``, both sides are repartitioned.

    Set ``expect_few`` for small lookups, such as one row per cluster or run, to collect the lookup
    instead of writing it to storage. If it turns out to be too large, it is recomputed.
    """
    spark, on = rows.sparkSession, list(on)
    if (
        expect_few
        and (local_lookup := to_local_if_small(lookup, row_bytes)) is not None
    ):
        return rows.join(F.broadcast(local_lookup), on, how)
    path = make_scratch_path(spark, "lookup")
    lookup = store(lookup, path)
    broadcast_limit = get_broadcast_limit(spark)
    if (
        files.get_size_in_bytes(spark, path) <= broadcast_limit
        and lookup.count() * row_bytes <= broadcast_limit
    ):
        return rows.join(F.broadcast(lookup), on, how)

    hot_keys = F.broadcast(
        lookup.filter(F.col(size) > ROWS_PER_SALT)
        .select(*on, F.ceil(F.col(size) / ROWS_PER_SALT).alias("_salts"))
        .orderBy(F.desc("_salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    left = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*identity), num_salts)
    )
    right = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left, right, join_keys = left.drop("_salts"), right.drop("_salts"), [*on, "_salt"]
    total_rows = lookup.agg(F.sum(size)).first()[0] or 0
    if total_rows > ROWS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")):
        left, right = (
            df.repartition(estimate_num_partitions(spark, total_rows), *join_keys)
            for df in (left, right)
        )
    return left.join(right, join_keys, how).drop("_salt")
