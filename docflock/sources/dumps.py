"""Read XML post dumps, producing one post for each ``row`` element directly under the root.

A file is accepted only if it is entirely well-formed. Spark's XML source cannot check this because
it silently skips a truncated last row, and it also reads each file in a single task. Instead, the
text source splits files at ``<row``, the splits are parsed independently, and an aggregation checks
that they form a valid document. This lets many tasks read one large dump in parallel.

A split boundary can fall inside a comment or a nested element, in which case the adjacent splits
are merged and reparsed. Likewise, if the DOCTYPE contains declarations, later splits are reparsed
with the prolog prepended. Only if the file's status is still undecided is the whole file streamed
through a single parser.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docflock.functions.text import extract_file_name
from docflock.kernels import xml_split
from docflock.operators.documents import document_ids
from docflock.operators.sizing import to_local_if_small
from docflock.settings import get_size_setting_bytes, temporarily
from docflock.storage import files
from docflock.storage.scratch import materialize

ROW_START = xml_split.ROW_START.decode()
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Hidden files that are not dumps: writer markers, checksums, and OS or Git metadata files.
_MARKER_FILE_PATTERN = (
    r"^(_SUCCESS|_temporary|_(common_|spark_)?metadata|_(committed|started)_.*|_draft-.*"
    r"|\..*\.crc|\.DS_Store|\.(git)?keep)$"
)
_BOM_BYTES = len(BYTE_ORDER_MARK.encode())
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_MIN_SPLIT_BYTES = 2**20
_OPEN_COST_BYTES = 2**13
_NUM_PATH_BUCKETS = 2**16
_CORRECTION_ROW_BYTES = 256
_SPLIT_KEY = ["path", "split_start"]
_PIECE_COLUMNS = ("path", "file_name", "file_size", "split_start", "piece", "prolog")

DataFrameTransform = Callable[[DataFrame], DataFrame]


class MalformedDumpError(ValueError):
    """Raised in strict mode when a dump is unreadable or is not well-formed XML."""


@dataclass(frozen=True)
class ParsedDumps:
    """The posts from all well-formed files, and the validation status of each file.

    ``posts`` has (file_name, row_no, post_id, post_type, body), where ``row_no`` is 1-based.
    ``files`` has (file_name, status, reason, has_bom); the status is ok, empty, malformed, or
    hidden for a file that Spark skips because of its name.
    """

    posts: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.files.where(F.col("status") != "ok").select(
            "file_name", "status", "reason"
        )

    def require_well_formed(self) -> None:
        rejected_file = self.rejected.orderBy("file_name").first()
        if rejected_file:
            problem = (
                "cannot be read"
                if rejected_file.status == "hidden"
                else "is not well-formed XML"
            )
            raise MalformedDumpError(
                f"{rejected_file.file_name} {problem}: {rejected_file.reason}"
            )


def read_posts(
    spark: SparkSession, folder: str, prepare: DataFrameTransform | None = None
) -> ParsedDumps:
    """Read every dump in ``folder``; see ``parse_dumps`` for ``prepare``."""
    files.require_path_exists(spark, folder, "the data folder")
    records = spark.read.text(folder, lineSep=ROW_START)
    total_bytes = files.get_size_in_bytes(spark, folder)
    target_split_bytes = max(
        _MIN_SPLIT_BYTES, 2 * total_bytes // spark.sparkContext.defaultParallelism
    )
    # Split boundaries must stay the same when only a subset of the files is reread. Also, Spark's
    # default file open cost of 4 MB would spread small dumps over far too many tasks.
    split_settings = {
        _SPLIT_SIZE_SETTING: min(
            target_split_bytes, get_size_setting_bytes(spark, _SPLIT_SIZE_SETTING)
        ),
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    max_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_SPLIT_BYTES
    )
    with temporarily(spark, split_settings):
        pieces = records_to_pieces(records).coalesce(max_partitions)
        return parse_dumps(pieces, prepare, _list_dump_files(records, folder))


def unread_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in ``folder`` that scans skip, with the schema of ``ParsedDumps.rejected``."""
    scan = spark.read.format("binaryFile").load(folder)
    scanned_paths = scan.select(F.col("_metadata.file_path").alias("path"))
    skipped_files = _get_skipped_file_statuses(
        _list_dump_files(scan, folder),
        scanned_paths.coalesce(spark.sparkContext.defaultParallelism),
    )
    return skipped_files.select("file_name", "status", "reason")


def records_to_pieces(records: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan split on ``ROW_START`` to ``parse_dumps`` input."""
    return records.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("string").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("piece"),
    )


def files_to_pieces(dump_files: DataFrame) -> DataFrame:
    """Convert a table of whole files, as (file_name, xml_text), to ``parse_dumps`` input."""
    text = F.col("xml_text")
    content = F.col("xml_text").cast("binary")
    content_without_bom = F.substr(content, F.lit(_BOM_BYTES + 1))
    return dump_files.select(
        F.col("file_name").alias("path"),
        "file_name",
        F.octet_length(text).cast("bigint").alias("file_size"),
        F.lit(0).cast("bigint").alias("split_start"),
        F.when(text.startswith(BYTE_ORDER_MARK), content_without_bom)
        .otherwise(content)
        .alias("piece"),
    )


def parse_dumps(
    pieces: DataFrame,
    prepare: DataFrameTransform | None = None,
    listing: DataFrame | None = None,
) -> ParsedDumps:
    """Parse dumps once, and determine whether each file is well-formed.

    Posts are materialized until their file's status is known. ``prepare`` is a row-wise transform
    applied before materialization, so jobs that do not need the raw text can avoid storing it.
    ``listing`` contains all files as (path, file_name), so that files skipped by the scan are also
    reported.
    """
    pieces = pieces.withColumn("prolog", F.lit(None).cast("binary"))
    parsed = _parse_and_materialize(pieces, prepare)
    splits = initial_splits = _compute_split_statuses(parsed)
    corrections = _find_split_corrections(splits)
    for group_splits in (_group_across_invalid_boundaries, _group_splits_by_file):
        undecided_splits = corrections.where(F.col("status") == "undecided")
        if undecided_splits.isEmpty():
            break
        groups = materialize(
            group_splits(initial_splits.join(undecided_splits, "path", "left_semi")),
            "groups",
        )
        reparsed = _parse_and_materialize(_regroup_pieces(pieces, groups), prepare)
        parsed = parsed.join(groups, _SPLIT_KEY, "left_anti").unionByName(reparsed)
        splits = _compute_split_statuses(parsed)
        corrections = _find_split_corrections(splits)

    posts = (
        parsed.where(F.col("split.state").isNull())
        .join(corrections, _SPLIT_KEY, "left")
        .where(F.coalesce("status", F.lit("ok")) == "ok")
        .withColumn("row_no", F.col("row_no") + F.coalesce("rows_before", F.lit(0)))
        .drop("path", "split_start", "split", "status", "rows_before")
    )
    file_statuses = splits.where("leads").select(
        "path", "file_name", "status", "reason", "has_bom"
    )
    if listing is not None:
        file_statuses = file_statuses.unionByName(
            _get_skipped_file_statuses(listing, file_statuses)
        )
    return ParsedDumps(posts, file_statuses.drop("path"))


def validation_flags(posts: DataFrame) -> DataFrame:
    """Add validation flags and drop the text, as ``prepare`` for ``build_validation_report``."""
    flags = {
        "missing_id": (F.col("post_id") == "") | (F.col("post_type") == ""),
        "empty_body": F.col("body") == "",
    }
    return (
        document_ids(posts)
        .withColumns(flags)
        .drop("site", "post_id", "post_type", "body")
    )


def build_validation_report(dumps: ParsedDumps) -> DataFrame:
    """Report each file's status and, if ok, its missing id, empty body and duplicate id counts."""
    counts = dumps.posts.groupBy("file_name").agg(
        F.count("*").alias("n_posts"),
        F.count_if("missing_id").alias("n_missing_id"),
        F.count_if("empty_body").alias("n_empty_body"),
        (F.count("*") - F.count_distinct("doc_id")).alias("n_repeats"),
    )
    is_ok = F.col("status") == "ok"
    return dumps.files.join(counts, "file_name", "left").withColumns(
        {name: F.when(is_ok, F.coalesce(name, F.lit(0))) for name in counts.columns[1:]}
    )


def _list_dump_files(scan: DataFrame, folder: str) -> DataFrame:
    """List all dumps in ``folder`` as (path, file_name). Hidden files have a null path."""
    # Normalize local URIs: listings use three slashes after the scheme, while scans use one.
    path = F.regexp_replace("value", "^file:/+", "file:/").alias("path")
    visible_files = files.list_input_files(scan).select(
        path, extract_file_name("value").alias("file_name")
    )
    hidden_files = files.list_hidden_paths(scan.sparkSession, folder).select(
        F.substring_index("value", "/", -1).alias("file_name")
    )
    hidden_dumps = hidden_files.where(~F.col("file_name").rlike(_MARKER_FILE_PATTERN))
    return visible_files.unionByName(hidden_dumps, allowMissingColumns=True)


def _get_skipped_file_statuses(
    listing: DataFrame, scanned_files: DataFrame
) -> DataFrame:
    """Return the statuses of the hidden and zero-byte files that a scan skipped."""
    is_hidden = F.col("path").isNull()
    status_columns = {
        "status": F.when(is_hidden, "hidden").otherwise("empty"),
        "reason": F.when(is_hidden, "its name starts with _ or a dot").otherwise(
            "no content"
        ),
        "has_bom": F.lit(False),
    }
    return listing.join(scanned_files, "path", "left_anti").withColumns(status_columns)


def _parse_and_materialize(
    pieces: DataFrame, prepare: DataFrameTransform | None
) -> DataFrame:
    parsed = pieces.select(*_PIECE_COLUMNS).mapInArrow(
        xml_split.parse_splits, from_arrow_schema(xml_split.SCHEMA)
    )
    parsed = parsed.withColumn(
        "file_name", F.coalesce("file_name", extract_file_name("path"))
    )
    return materialize(prepare(parsed) if prepare else parsed, "parsed")


def _find_split_corrections(splits: DataFrame) -> DataFrame:
    """Return splits whose posts must be dropped or renumbered, with a broadcast hint if small.

    Most splits are complete, valid files and need no correction. If the result is too large to
    broadcast, the join key is the split, whose bounded size limits skew.
    """
    affected_splits = splits.where(
        (F.col("status") != "ok") | (F.col("rows_before") > 0)
    )
    corrections = affected_splits.select("path", "split_start", "status", "rows_before")
    local_corrections = to_local_if_small(corrections, _CORRECTION_ROW_BYTES)
    return corrections if local_corrections is None else F.broadcast(local_corrections)


def _group_across_invalid_boundaries(splits: DataFrame) -> DataFrame:
    """Group each split that does not end directly under the root element with the next split.

    In a file with a prolog, each remaining split forms its own group.
    """
    file_window = Window.partitionBy("path").orderBy("split_start")
    continues_previous = F.lag("ends_inside", default=False).over(file_window)
    group_start = F.max(F.when(~F.col("continues"), F.col("split_start"))).over(
        file_window
    )
    return (
        splits.withColumn("continues", continues_previous)
        .where(F.col("ends_inside") | F.col("continues") | F.col("prolog").isNotNull())
        .select(*_SPLIT_KEY, group_start.alias("group_start"), "prolog")
    )


def _group_splits_by_file(splits: DataFrame) -> DataFrame:
    return splits.select(
        *_SPLIT_KEY, F.lit(0).cast("bigint").alias("group_start"), "prolog"
    )


def _path_bucket() -> Column:
    return F.expr(f"pmod(xxhash64(path), {_NUM_PATH_BUCKETS}) AS bucket")


def prune_files(pieces: DataFrame, target_files: DataFrame) -> DataFrame:
    """Prune a scan to the files whose ``path`` shares a hash bucket with one in ``target_files``.

    Spark pushes path filters down to the file listing, so pruned files are never opened. Filtering
    by bucket bounds the predicate size for any number of target files, at the cost of also keeping
    about 1 in 65,536 other files per selected bucket.
    """
    buckets = [
        str(row.bucket)
        for row in target_files.select(_path_bucket()).distinct().collect()
    ]
    pruned_pieces = pieces.select("*", _path_bucket()).where(
        f"bucket IN ({', '.join(buckets)})"
    )
    return pruned_pieces.drop("bucket")


def _regroup_pieces(pieces: DataFrame, groups: DataFrame) -> DataFrame:
    """Repartition and sort the pieces in ``groups`` so that each group is parsed as one split."""
    group_keys = ["path", "group_start"]
    indexed_pieces = prune_files(pieces, groups).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    indexed_pieces = indexed_pieces.join(groups.drop("prolog"), _SPLIT_KEY)
    # Shuffle the prolog only once per group, in a row that has a null piece and sorts first.
    prologs = (
        groups.where(F.col("prolog").isNotNull())
        .select(*group_keys, "prolog")
        .distinct()
    )
    return (
        indexed_pieces.unionByName(prologs, allowMissingColumns=True)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "split_start", "_place")
        .withColumn("split_start", F.col("group_start"))
    )


def _compute_split_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per split, with its file's status and the number of posts in earlier splits.

    A split was parsed correctly if all preceding splits ended in the ``open`` state. The file's
    status is therefore determined by the first split that ends in another state, or by the last
    split if there is none.
    """
    file_window = Window.partitionBy("path")
    split_start = F.col("split_start")
    splits = parsed.where(F.col("split.state").isNotNull()).select(
        "path",
        "file_name",
        "split_start",
        "split",
        (
            F.sum("row_no").over(file_window.orderBy(split_start)) - F.col("row_no")
        ).alias("rows_before"),
        F.col("split.state").isin("cut", "blank").alias("ends_inside"),
        (split_start == F.min(split_start).over(file_window)).alias("leads"),
        (split_start == F.max(split_start).over(file_window)).alias("is_last"),
        F.min_by("split.root", split_start).over(file_window).alias("root"),
        F.min_by("split.prolog", split_start).over(file_window).alias("prolog"),
        F.bool_or(F.col("split.prolog").isNull())
        .over(file_window)
        .alias("lacks_prolog"),
        (F.col("split.file_size") - F.sum("split.n_bytes").over(file_window)).alias(
            "unread"
        ),
    )
    is_terminal = (F.col("split.state") != "open") | F.col("is_last")
    split_summary = F.struct("split.*", "split_start", "ends_inside", "is_last")
    splits = splits.withColumn(
        "end",
        F.min_by(split_summary, F.when(is_terminal, split_start)).over(file_window),
    )

    # The text source strips a byte-order mark, and a "<row" at the very end of a file. Both show
    # up as unread bytes, except in compressed files, where the file size is the compressed size.
    is_compressed = (F.col("path") != F.col("file_name")) & F.col("path").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    unread_bytes = F.when(is_compressed, 0).otherwise(F.col("unread"))
    has_bom = unread_bytes.isin(_BOM_BYTES, _BOM_BYTES + len(ROW_START))
    has_trailing_content = ~F.col("end.is_last") | (unread_bytes >= len(ROW_START))

    state = F.col("end.state")
    in_later_split = F.col("end.split_start") > 0
    has_invalid_boundary = F.col("end.ends_inside") & ~F.col("end.is_last")
    needs_prolog = F.col("prolog").isNotNull() & F.col("lacks_prolog")
    is_undecided = (
        has_invalid_boundary | needs_prolog | ((state == "unsure") & in_later_split)
    )
    error_location = F.when(
        in_later_split, F.format_string(" of the split at byte %d", "end.split_start")
    )
    reason = (
        F.when(
            F.col("end.reason").isNotNull(),
            F.concat_ws("", "end.reason", error_location),
        )
        .when((state == "blank") & ~has_trailing_content, "no content")
        .when(state != "closed", "the file ends before its root element does")
        .when(
            F.col("end.root") != F.col("root"), "mismatched end tag of the root element"
        )
        .when(has_trailing_content, "content after the root element")
    )
    status = (
        F.when(is_undecided, "undecided")
        .when((state == "blank") & ~has_trailing_content, "empty")
        .when(reason.isNull(), "ok")
        .otherwise("malformed")
    )
    status_columns = {"status": status, "reason": reason, "has_bom": has_bom}
    output_columns = [
        *_SPLIT_KEY,
        "file_name",
        "rows_before",
        "leads",
        "ends_inside",
        "prolog",
        *status_columns,
    ]
    return materialize(
        splits.withColumns(status_columns).select(*output_columns), "splits"
    )
