"""Streaming jobs over a file-based change feed of new, edited and deleted posts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docflock.functions.time import utc_hour
from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.operators.assignment import assign_clusters
from docflock.operators.documents import to_documents
from docflock.operators.features import IdfWeights
from docflock.operators.sizing import collect_or_materialize
from docflock.plans.model import Model
from docflock.plans.refresh import FrequencyTable
from docflock.plans.vectorize import vectorize_with
from docflock.sources.tables import SCHEMAS
from docflock.storage import files
from docflock.storage.keyed_table import KeyedTable
from docflock.storage.scratch import materialize
from docflock.streaming.runner import TriggerOptions, append_once

_ASSIGNMENT_SCHEMA = "change_id bigint, doc_id string, changed_at timestamp, cluster_id bigint, distance double"
_ACTIVITY_SCHEMA = (
    "hour_start timestamp, cluster_id bigint, n_changes bigint, n_measured bigint, "
    "total_distance double, batch bigint, is_deleted boolean"
)
_HOURLY_ACTIVITY_KEY = ["hour_start", "cluster_id"]


def read_feed(
    spark: SparkSession, folder: str, trigger: TriggerOptions = TriggerOptions()
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream with the feed schema."""
    files.require_path_exists(spark, folder, "the feed folder")
    reader = trigger.reader(spark).schema(SCHEMAS["post_feed"])
    return reader.parquet(folder, recursiveFileLookup=True)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["change_id"].to_numpy(), return_index=True)[1])


def vectorize_feed(
    feed_df: DataFrame, weights: IdfWeights, *passthrough_cols: Column | str
) -> DataFrame:
    """Vectorize new and edited posts, deduplicating by ``change_id`` with no lateness bound.

    Streaming deduplication has no partial aggregation step, so each Arrow batch is deduplicated
    before the shuffle. This keeps a hot key from overloading the task that holds its state.
    """
    vectors_df = vectorize_with(
        to_documents(feed_df.filter(~F.col("is_deleted"))), weights
    )
    vectors_df = vectors_df.select("change_id", "features", *passthrough_cols)
    return vectors_df.mapInArrow(
        _deduplicate_within_batches, vectors_df.schema
    ).dropDuplicates(["change_id"])


def _start_assignment_stream(
    spark: SparkSession,
    feed_path: str,
    model: Model,
    output_path: str,
    trigger: TriggerOptions,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Assign clusters to each micro-batch as a static DataFrame, to support models of any size."""

    def assign_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing consumes the whole batch, which deduplication needs to commit its state.
        materialized_df = materialize(batch_df, "batch")
        assigned_df = assign_clusters(
            materialized_df, model.centroids, model.weights.width
        )
        batch_handler(assigned_df.drop("features", "run_id"), batch_id)

    vectors_df = vectorize_feed(
        read_feed(spark, feed_path, trigger), model.weights, "doc_id", "changed_at"
    )
    return trigger.start(
        spark, vectors_df.writeStream.foreachBatch(assign_batch), output_path
    )


def assign_feed(
    spark: SparkSession,
    feed_path: str,
    model: Model,
    output_path: str,
    trigger: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Write each incoming post's cluster exactly once. Read the result with ``read_assignments``."""
    files.require_path_exists(spark, feed_path, "the feed folder")
    files.make_folder(spark, f"{output_path}/assignments")
    append_batch = partial(append_once, table=f"{output_path}/assignments")
    return _start_assignment_stream(
        spark, feed_path, model, output_path, trigger, append_batch
    )


def read_assignments(spark: SparkSession, output_path: str) -> DataFrame:
    return (
        spark.read.schema(_ASSIGNMENT_SCHEMA)
        .parquet(f"{output_path}/assignments")
        .drop("batch")
    )


def _open_activity_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Open the activity table. Rows are versioned by batch ID, which makes replays idempotent."""
    return KeyedTable(
        spark, f"{output_path}/hours", _ACTIVITY_SCHEMA, _HOURLY_ACTIVITY_KEY, ["batch"]
    )


def track_activity(
    spark: SparkSession,
    feed_path: str,
    model: Model,
    output_path: str,
    trigger: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Maintain hourly post counts and centroid distance totals for each cluster.

    A late-arriving change updates the hour of its event time. Read the result with
    ``read_activity``.
    """
    if not _open_activity_table(spark, output_path).exists():
        _open_activity_table(spark, output_path).create()

    def upsert_activity(assigned_df: DataFrame, batch_id: int) -> None:
        table = _open_activity_table(assigned_df.sparkSession, output_path)
        delta_df = assigned_df.groupBy(
            utc_hour("changed_at").alias("hour_start"), "cluster_id"
        ).agg(
            F.count("*").alias("n_changes"),
            F.count("distance").alias("n_measured"),
            F.sum("distance").alias("total_distance"),
        )
        delta_df = collect_or_materialize(delta_df, 64, "hours")
        sum_exprs = [
            F.sum(name).alias(name)
            for name in delta_df.columns
            if name not in _HOURLY_ACTIVITY_KEY
        ]
        totals_df = (
            delta_df.unionByName(table.lookup(delta_df).drop("batch"))
            .groupBy(*_HOURLY_ACTIVITY_KEY)
            .agg(*sum_exprs)
        )
        batch_col = F.lit(batch_id).cast("bigint")
        table.merge(
            totals_df.withColumns({"batch": batch_col, "is_deleted": F.lit(False)})
        )

    return _start_assignment_stream(
        spark, feed_path, model, output_path, trigger, upsert_activity
    )


def read_activity(spark: SparkSession, output_path: str) -> DataFrame:
    mean_distance = F.try_divide("total_distance", "n_measured").alias("mean_distance")
    return (
        _open_activity_table(spark, output_path)
        .read()
        .select(*_HOURLY_ACTIVITY_KEY, "n_changes", mean_distance)
    )


def track_weights(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    width: int = DEFAULT_WIDTH,
    trigger: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Publish per-bucket IDF weights for the feed's current documents after every batch.

    The corpus starts empty unless ``output_path/frequencies`` already holds a ``FrequencyTable``.
    Read the latest weights with ``read_weights``.
    """
    folder = f"{output_path}/frequencies"
    if not FrequencyTable(spark, folder, width).table.exists():
        FrequencyTable(spark, folder, width).create()

    def merge_batch(changes_df: DataFrame, batch_id: int) -> None:
        FrequencyTable(changes_df.sparkSession, folder, width).merge(changes_df)

    return trigger.start(
        spark,
        read_feed(spark, feed_path, trigger).writeStream.foreachBatch(merge_batch),
        output_path,
    )


def read_weights(spark: SparkSession, output_path: str) -> DataFrame:
    return FrequencyTable(spark, f"{output_path}/frequencies").weights()
