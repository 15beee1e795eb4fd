"""Read and write text output whose lines may be too large for a single task.

Each line consists of many small pieces. The pieces are range-partitioned and sorted, and each task
writes its partition to a part file without adding separators. Concatenating the part files in name
order therefore yields the same text for any number of tasks. An index records the file names and
byte ranges of each line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from docflock.storage import files
from docflock.storage.task_files import TaskFolder

PIECES_PER_FRAGMENT = 2_000

_INDEX_SCHEMA = pa.schema(
    {
        "line": pa.int64(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def write_lines(
    pieces: DataFrame,
    order_by: Sequence[str],
    path: str,
    fragment_size: int = PIECES_PER_FRAGMENT,
) -> None:
    """Write the ``text`` of all pieces, sorted by the numeric ``line`` and then by ``order_by``.

    The last piece of each line must include the line terminator. The index has one entry per
    fragment, which is a sequence of at most ``fragment_size`` consecutive pieces of one line.
    """
    spark = pieces.sparkSession
    with files.publish(spark, path) as staging_path:
        files.make_folder(spark, staging_path)
        write_partition = partial(
            _write_part_file,
            folder=TaskFolder(spark, staging_path),
            fragment_size=fragment_size,
        )
        sorted_pieces = pieces.orderBy("line", *order_by).select("line", "text")
        sorted_pieces.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(_index_path(staging_path))


def read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read the text as bounded-size rows of (line, file_name, offset, text).

    Sort by ``file_name`` and ``offset`` to restore the original order.
    """
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        _index_path(path)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_partition = partial(_read_fragments, folder=TaskFolder(spark, path))
    schema = "line bigint, file_name string, offset bigint, text string"
    return index.repartition(num_partitions, "file_name", "offset").mapInArrow(
        read_partition, schema
    )


def _index_path(path: str) -> str:
    return f"{path}/_index/fragments"


def _write_part_file(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder, fragment_size: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.txt"
    offset = 0
    with folder.create(file_name) as stream:
        for batch in chain([first_batch], batches):
            line_ids, index_entries = batch["line"].to_numpy(), []
            fragment_starts = {
                *range(0, len(line_ids), fragment_size),
                *np.flatnonzero(np.diff(line_ids)) + 1,
            }
            for start, end in pairwise([*sorted(fragment_starts), len(line_ids)]):
                bytes_written = stream.write(
                    "".join(batch["text"][start:end].to_pylist()).encode()
                )
                index_entries.append(
                    (line_ids[start], file_name, offset, bytes_written)
                )
                offset += bytes_written
            yield pa.record_batch(list(zip(*index_entries)), schema=_INDEX_SCHEMA)


def _read_fragments(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["file_name"]) as part_file:
            text = part_file.read_at(entry.pop("n_bytes"), entry["offset"]).decode()
        yield pa.RecordBatch.from_pylist([{**entry, "text": text}])
