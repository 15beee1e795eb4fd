"""File utilities for any file system that Spark supports (local, HDFS, object stores).

Nothing in this module deletes or overwrites data. New content is written to a hidden staging path
and then renamed into place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so tasks resolve the same file system as Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} does not exist: {path}")


def require_path_absent(spark: SparkSession, path: str, description: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{description} already exists: {path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _java_array_to_df(spark: SparkSession, java_array) -> DataFrame:
    """Convert a JVM array to a DataFrame of ``value`` strings, without copying it into Python."""
    collections4 = spark._jvm.org.apache.commons.collections4
    string_iterator = collections4.IteratorUtils.transformedIterator(
        collections4.IteratorUtils.getIterator(java_array),
        collections4.TransformerUtils.stringValueTransformer(),
    )
    values = collections4.IteratorUtils.toList(string_iterator)
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(values, encoder).toDF(), spark)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the URIs in Spark's file listing for a scan, including those of empty files."""
    return _java_array_to_df(scan.sparkSession, scan._jdf.inputFiles())


def list_hidden_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paths directly inside ``folder`` that Spark's readers treat as hidden."""
    fs, pattern = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/[_.]*"
    )
    matches = fs.globStatus(pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    return _java_array_to_df(spark, paths)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating any missing parent folders. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_small_table(spark: SparkSession, folder: str, table: pa.Table) -> None:
    """Write an in-memory Arrow table as a Parquet folder, without triggering a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_bytes(spark, f"{folder}/part-00000.parquet", buffer.getvalue().to_pybytes())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    require_path_absent(spark, target, "the target")
    fs, target_path = _resolve_hadoop_path(spark, target)
    make_folder(spark, fs.makeQualified(target_path).getParent().toString())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def make_staging_path(path: str) -> str:
    """Return a unique sibling of ``path``, hidden from Spark's readers by a leading underscore."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"


@contextmanager
def publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds."""
    require_path_absent(spark, path, "the output")
    staging_path = make_staging_path(path)
    yield staging_path
    rename(spark, staging_path, path)
