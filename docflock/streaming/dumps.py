"""Ingest XML dumps as they arrive in a folder, processing each file exactly once."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docflock.jobs.ingest import POST_COLUMNS
from docflock.operators.documents import to_documents
from docflock.sources.dumps import (
    ROW_START,
    parse_dumps,
    records_to_pieces,
    unread_files,
)
from docflock.storage import files
from docflock.streaming.runner import TriggerOptions, append_once

# Spark's default file open cost of 4 MB would spread small dumps across far too many tasks.
_OPEN_COST_BYTES = 2**15


def watch_dumps(
    spark: SparkSession, data: str, output: str, pace: TriggerOptions = TriggerOptions()
) -> StreamingQuery:
    """Append posts from new dumps to ``output/posts``, and record bad files in ``rejected_files``.

    Both tables are partitioned by ``batch``. Partitions are committed by rename and never
    rewritten, so replaying a batch after a restart creates no duplicates. Dumps must be fully
    written before they are moved into ``data``. Spark's file source skips zero-byte and hidden
    files, so the folder is scanned for those as often as Spark lists it: once with an
    ``availableNow`` trigger, and on every batch with a ``processingTime`` trigger.
    """
    files.require_path_exists(spark, data, "the watched folder")
    for table_name in ("posts", "rejected_files"):
        files.make_folder(spark, f"{output}/{table_name}")
    skipped_files_recorded = False

    def append_batch(fragments_df: DataFrame, batch_id: int) -> None:
        nonlocal skipped_files_recorded
        batch_session, parsed_dumps = fragments_df.sparkSession, parse_dumps(
            fragments_df, to_documents
        )
        rejected_df = parsed_dumps.rejected
        if pace.every or not skipped_files_recorded:
            already_rejected_df = read_rejected_files(batch_session, output)
            skipped_df = unread_files(batch_session, data).join(
                already_rejected_df, "file_name", "left_anti"
            )
            rejected_df = rejected_df.union(skipped_df)
        skipped_files_recorded |= append_once(
            rejected_df, batch_id, f"{output}/rejected_files"
        )
        append_once(
            parsed_dumps.posts.select(*POST_COLUMNS), batch_id, f"{output}/posts"
        )

    return pace.start(
        spark,
        _read_dump_stream(spark, data, pace).writeStream.foreachBatch(append_batch),
        output,
    )


def _read_dump_stream(
    spark: SparkSession, data: str, pace: TriggerOptions
) -> DataFrame:
    """Return a stream of dump fragments, listing and reading many files per task.

    By default, Spark launches one task per file in a batch just to look up its size. A file source
    rereads the relevant settings from its originating session on every batch, so it is created in
    a dedicated session. A global temp view passes the stream back to the caller's session, where
    the query runs.
    """
    source_session = spark.newSession()
    settings = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in settings.items() - source_session.conf.getAll.items():
        # Spark rejects cluster-level settings, but readers do not take those from the session.
        with suppress(AnalysisException):
            source_session.conf.set(name, value)
    view_name = f"dumps_{uuid.uuid4().hex}"
    records_to_pieces(
        pace.reader(source_session).text(data, lineSep=ROW_START)
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_rejected_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the files that ``watch_dumps`` has rejected so far."""
    reader = spark.read.schema("file_name string, status string, reason string")
    return reader.parquet(f"{output}/rejected_files").drop("batch")


def read_loaded_posts(spark: SparkSession, output: str) -> DataFrame:
    """Return the posts that ``watch_dumps`` has loaded so far."""
    ddl_fields = (
        f"{name} {'bigint' if name == 'row_no' else 'string'}" for name in POST_COLUMNS
    )
    return (
        spark.read.schema(", ".join(ddl_fields))
        .parquet(f"{output}/posts")
        .select(*POST_COLUMNS)
    )
