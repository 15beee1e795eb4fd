"""Executor-side file access for formats that Spark's built-in writers do not support."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from docflock.storage import files


class TaskFolder:
    """A serializable folder handle for use in tasks. PyArrow must support its file system.

    Spark resolves the path first, so a path without a scheme refers to the cluster's default file
    system rather than an executor's local disk.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.uri = re.sub("^s3[an]:", "s3:", files.uri(spark, path))

    def open(self, name: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden staging file unique to this attempt, and rename it on success.

        A retried task overwrites the earlier attempt's file, so its output must be deterministic.
        """
        fs, root = FileSystem.from_uri(self.uri)
        staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=2**16
        ) as stream:
            yield stream
        fs.move(staging_path, f"{root}/{name}")
