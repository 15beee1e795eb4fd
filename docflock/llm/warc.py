"""A deterministic, sharded WARC writer, and a reader for its archives.

A first pass computes payload digests and sizes, which determine the revisit records and the shard
bounds. The payloads are then shuffled once, by shard. Each task streams its sorted records into
temporary files, which are renamed once complete. The manifest of those files commits the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docflock.functions.chance import deterministic_uniform
from docflock.llm import warc_format
from docflock.llm.documents import materialize_and_release_shuffle
from docflock.llm.expressions import quoted_col, text_or_empty
from docflock.operators.sizing import join_lookup
from docflock.storage import files
from docflock.storage.task_files import TaskFolder

MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "file_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 16
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ArchiveOptions:
    """Layout options for an archive.

    The writer rolls over to a new file before the compressed size would exceed ``max_file_bytes``.
    A shard holds about ``shard_bytes`` of payload; by default both the size and the number of
    shards grow with the square root of the data size, to about 40,000 shards of 2.5 GB at 100 TB.
    Pages have no timestamp, so all records use ``date``.
    """

    max_file_bytes: int = 10**9
    shard_bytes: int | None = None
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write one record per row, sorted by id, to the new folder ``path`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the rows with the largest id become
    response records, and the others become revisit records. Null HTML is written as an empty
    payload, a null or empty URL becomes ``about:blank``, and null ids sort first. Duplicate rows
    each get a record. Empty input produces an empty manifest. The folder is published atomically,
    and must be on a file system that both Spark and PyArrow can access.
    """
    spark = pages.sparkSession
    rows = pages.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        quoted_col(url_col).cast("string").alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("key", _sort_key())
    index = rows.withColumns(
        {"digest": F.sha1("payload"), "bytes": F.length("payload")}
    )
    index = materialize_and_release_shuffle(index.drop("payload"), "page-index")
    bounds = _compute_shard_bounds(index, options.shard_bytes)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, np.array(keys.to_pylist(), "S")), pa.int32()
        )

    # A revisit marker row has its page's key and a null payload, so it sorts just before the page.
    sorted_rows = (
        rows.unionByName(
            _find_revisits(index, options.min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", assign_shard("key"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", F.isnotnull("payload"))
    )
    with files.publish(spark, path) as staging_path:
        files.make_folder(spark, staging_path)
        write_partition = partial(
            _write_shards, folder=TaskFolder(spark, staging_path), options=options
        )
        sorted_rows.mapInArrow(
            write_partition, from_arrow_schema(MANIFEST_SCHEMA)
        ).hint("rebalance").write.parquet(f"{staging_path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive file, with its size, checksum, page count and id range."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{path}/manifest"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as one row per page, with the columns of ``RECORDS_SCHEMA``.

    Only files listed in the manifest are read, each as a stream. A revisit has a null ``payload``,
    but the size and digest of the original payload. A corrupt or missing record fails the read.
    """
    manifest = read_manifest(spark, path)
    num_files, total_bytes = manifest.agg(F.count("*"), F.sum("file_bytes")).first()
    num_partitions = max(
        1,
        min(
            num_files,
            max(2 * spark.sparkContext.defaultParallelism, (total_bytes or 0) // 2**27),
        ),
    )
    read_partition = partial(_read_files, folder=TaskFolder(spark, path))
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def _sort_key() -> Column:
    """Build a hex key that sorts by id, with a content hash to distinguish pages sharing an id."""
    min_long = F.lit(-(2**63))
    unsigned_id = F.coalesce("page_id", min_long).bitwiseXOR(min_long)
    parts = [unsigned_id, F.xxhash64("page_id", "url", "payload")]
    return F.concat(*(F.lpad(F.hex(part), 16, "0") for part in parts))


def _compute_shard_bounds(index: DataFrame, shard_bytes: int | None) -> np.ndarray:
    """Return the boundary keys that range-partition the pages into shards of similar size.

    Spark's own range partitioning resamples its bounds on each run. Here keys are sampled by hash,
    with probability proportional to record size, giving about 16 samples per shard.
    """
    weight = F.col("bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    shard_bytes = shard_bytes or math.isqrt(total_bytes * 2**16)
    sample = index.where(
        deterministic_uniform(0, "key") < weight * (_SAMPLES_PER_SHARD / shard_bytes)
    )
    keys = np.sort(
        np.array(sample.select("key").distinct().toArrow()["key"].to_pylist(), "S32")
    )
    return keys[_SAMPLES_PER_SHARD - 1 : -1 : _SAMPLES_PER_SHARD].copy()


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page to write as a revisit, and the ``original`` it refers to."""
    eligible = index.where(F.col("bytes") >= min_bytes)
    original = F.max(F.struct("page_id", "key", "url")).alias("original")
    payloads = eligible.groupBy("digest", "bytes").agg(
        original, F.count("*").alias("copies")
    )
    duplicates = payloads.where(F.col("copies") > 1)
    row_bytes = 192 + (index.agg(F.max(F.octet_length("url"))).first()[0] or 0)
    return (
        join_lookup(
            eligible,
            duplicates,
            ["digest", "bytes"],
            "copies",
            ["key"],
            row_bytes=row_bytes,
        )
        .where(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
        .select("key", "original")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder, options: ArchiveOptions
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, batch.num_rows, _BATCH_ROWS)
        for row in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        entries = _write_rolling_files(
            folder, shard, _build_records(shard_rows, options), options
        )
        yield pa.RecordBatch.from_pylist(list(entries), MANIFEST_SCHEMA)


def _build_records(
    rows: Iterable[dict], options: ArchiveOptions
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and compressed record, regenerating all headers and digests."""
    for key, group in groupby(rows, itemgetter("key")):
        original, occurrence = None, 0
        for row in group:
            if row["payload"] is None:
                original = row["original"]
                continue
            payload = row["payload"]
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": warc_format.build_record_id(f"{key}/{occurrence}"),
                "WARC-Date": options.date,
                "WARC-Target-URI": warc_format.encode_target_uri(row["url"]),
                "WARC-Payload-Digest": warc_format.format_digest(
                    hashlib.sha1(payload).digest()
                ),
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": row["page_id"],
            }
            if original:
                fields |= {
                    "WARC-Profile": warc_format.REVISIT_PROFILE,
                    "WARC-Refers-To": warc_format.build_record_id(
                        f"{original['key']}/0"
                    ),
                    "WARC-Refers-To-Target-URI": warc_format.encode_target_uri(
                        original["url"]
                    ),
                    "WARC-Refers-To-Date": options.date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            block = warc_format.build_http_header(len(payload)) + (
                b"" if original else payload
            )
            occurrence += 1
            yield row["page_id"], warc_format.pack_record(
                fields, block, options.compression_level
            )


def _write_rolling_files(
    folder: TaskFolder,
    shard: int,
    records: Iterator[tuple[int | None, bytes]],
    options: ArchiveOptions,
) -> Iterator[dict]:
    """Write a shard's records, and yield the manifest entry of each file.

    Retries are idempotent: each task attempt writes the same bytes under its own temporary names,
    so it does not matter which renames last. A record over the size limit gets a file of its own.
    """
    pending, file_index = next(records, None), 0
    while pending:
        file_name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
        warcinfo = _build_warcinfo_record(file_name, options)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        first_id = pending[0]
        with folder.create(file_name) as stream:
            stream.write(warcinfo)
            while pending and (
                count == 0 or size + len(pending[1]) <= options.max_file_bytes
            ):
                (last_id, record), pending = pending, next(records, None)
                stream.write(record)
                checksum.update(record)
                size, count = size + len(record), count + 1
        file_index += 1
        values = file_name, shard, count, size, checksum.hexdigest(), first_id, last_id
        yield dict(zip(MANIFEST_SCHEMA.names, values))


def _build_warcinfo_record(file_name: str, options: ArchiveOptions) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_format.build_record_id(f"{options.date}/{file_name}"),
        "WARC-Date": options.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: docflock\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.pack_record(fields, block, options.compression_level)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_name, count = entry["file_name"], 0
        with folder.open(file_name) as raw, gzip.open(raw) as stream:
            pages = _parse_pages(file_name, warc_format.read_records(stream))
            while rows := list(islice(pages, _BATCH_ROWS)):
                count += len(rows)
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
        if count != entry["n_records"]:
            raise ValueError(
                f"{file_name} holds {count} records instead of {entry['n_records']}"
            )


def _parse_pages(
    file_name: str, records: Iterator[tuple[dict[str, str], bytes]]
) -> Iterator[dict]:
    for fields, block in records:
        if fields["WARC-Type"] == "warcinfo":
            continue
        http_header, _, payload = block.partition(warc_format.BLANK_LINE)
        digest = warc_format.digest_to_hex(fields["WARC-Payload-Digest"])
        is_response = fields["WARC-Type"] == "response"
        if is_response and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} in {file_name} is damaged"
            )
        page_id, refers_to = (
            fields.get(field) for field in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "file_name": file_name,
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
            "payload": payload if is_response else None,
        }
