"""Line-level deduplication across documents, using only built-in DataFrame functions.

Only line hashes are sorted. The result for each document is a run-length encoded bitmap of the
lines to keep, which can be stored and applied the next time the text is read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflock.llm.documents import (
    broadcast_if_small,
    with_row_key,
    materialize_and_release_shuffle,
)
from docflock.llm.expressions import bind_once, runs

WHITE_SPACE = " \t\n\x0b\x0c\r"


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document and materialize the result.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key
    of at least ``min_chars`` code points is kept only in the document with the smallest id that
    contains it, where all its occurrences are kept. Shorter lines are always kept.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``, the runs of set
    bits as zero-based ``(first, last)`` line indices. A null or empty text counts as one empty
    line. Duplicate rows share one bitmap. Rows with the same id are never deduplicated against each
    other, and null ids are treated as a single id that sorts last.
    """
    line_hashes = F.transform(_split_lines(), lambda line: _line_hash(line, min_chars))
    hashed_docs = (
        with_row_key(docs, id_col, text_col)
        .select("key", line_hashes.alias("hashes"))
        .distinct()
    )
    hashed_docs = materialize_and_release_shuffle(hashed_docs, "line-hashes")
    occurrences = hashed_docs.select(
        "key.*", F.posexplode("hashes").alias("position", "hash")
    ).filter(F.col("hash").isNotNull())

    # Salt to avoid skew from very common lines; only each bucket's first document reaches stage two.
    num_salt_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = occurrences.withColumn(
        "lane", F.pmod(F.hash("id"), F.lit(num_salt_buckets))
    )
    first_occurrences = _first_holders(
        _first_holders(salted, "hash", "lane").drop("lane"), "hash"
    )

    short_line_positions = F.transform(
        "hashes", lambda line_hash, position: F.when(line_hash.isNull(), position)
    )
    kept_positions = hashed_docs.select(
        "key.*",
        F.array_compact(short_line_positions).alias("kept"),
        F.size("hashes").alias("n_lines"),
    ).unionByName(
        first_occurrences.select("id", "text_hash", F.array("position").alias("kept")),
        allowMissingColumns=True,
    )
    positions_by_doc = kept_positions.groupBy("id", "text_hash").agg(
        F.max("n_lines").cast("long").alias("n_lines"),
        F.sort_array(F.flatten(F.collect_list("kept"))).alias("kept"),
    )
    bitmaps = positions_by_doc.select(
        F.col("id").alias("doc_id"),
        "text_hash",
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        runs(F.col("kept")).alias("keep_runs"),
    )
    return materialize_and_release_shuffle(bitmaps, "keep-bitmaps")


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply the output of ``keep_bitmaps`` to ``docs``.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` for each input row.
    """
    return _with_kept_text(docs, bitmaps, id_col, text_col).select(
        F.col("key.id").alias("doc_id"),
        F.coalesce("n_lines", F.size(_split_lines()).cast("long")).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.coalesce("kept_text", "text").alias("kept_text"),
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """Return ``docs`` with cross-document duplicate lines removed from the text column.

    Every row is kept, even if all its lines are removed. Null texts remain null.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars)
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns[text_col] = F.coalesce("kept_text", columns[text_col])
    deduplicated = _with_kept_text(docs, bitmaps, id_col, text_col)
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column, min_chars: int) -> Column:
    """Return a 128-bit hash of the normalized line, or null if it is shorter than ``min_chars``."""

    def hash_trimmed_line(trimmed: Column) -> Column:
        # lower() is much faster than translate(), but would also change non-ASCII letters.
        dedup_key = F.when(
            F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)
        ).otherwise(
            F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
        )
        return F.when(
            F.length(trimmed) >= min_chars,
            F.unhex(F.substring(F.sha2(dedup_key, 256), 1, 32)),
        )

    return bind_once(F.btrim(line, F.lit(WHITE_SPACE)), hash_trimmed_line)


def _first_holders(occurrences: DataFrame, *group: str) -> DataFrame:
    """Keep the occurrences with each group's smallest id; Spark skips the rest without buffering."""
    id_order = F.asc_nulls_last("id")
    return (
        occurrences.repartitionByRange(*group)
        .sortWithinPartitions(*group, id_order, "position")
        .withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(id_order)))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


def _with_kept_text(
    docs: DataFrame, bitmaps: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left join the keyed rows to their bitmaps and add ``kept_text``.

    The added columns are null for rows with no dropped lines.
    """
    bitmaps_with_drops = bitmaps.filter(F.col("n_dropped") > 0).select(
        F.struct(F.col("doc_id").alias("id"), "text_hash").alias("key"),
        "n_lines",
        "n_dropped",
        "keep_runs",
    )
    bitmaps_with_drops = broadcast_if_small(
        bitmaps_with_drops, 96 + 32 * F.size("keep_runs")
    )
    positions = F.flatten(
        F.transform("keep_runs", lambda run: F.sequence(run["first"], run["last"]))
    )
    kept_lines = bind_once(
        _split_lines(),
        lambda lines: F.transform(positions, lambda position: lines[position]),
    )
    kept_text = F.when(F.col("keep_runs").isNotNull(), F.array_join(kept_lines, "\n"))
    joined = with_row_key(docs, id_col, text_col).join(
        bitmaps_with_drops, "key", "left"
    )
    return joined.withColumn("kept_text", kept_text)
