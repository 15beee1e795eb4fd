"""Versioned storage as numbered subfolders, each committed atomically."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from docflock.storage import files


class VersionStore:
    """A versioned folder, used for iteration checkpoints, table versions and daily centroids.

    Committed versions are immutable. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_names(self.spark, self.folder)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v-?\d+", name))

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"

    def commit(self, version: int) -> AbstractContextManager[str]:
        """Yield a staging folder that is committed as ``version`` if the block succeeds."""
        return files.publish(self.spark, self.path(version))
