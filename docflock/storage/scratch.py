"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from docflock.settings import temporarily

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may leave the setting out.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docflock-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/docflock-{app_id}/{label}-{uuid.uuid4().hex}"


def store(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as Parquet to a new folder and read it back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``table`` once and truncate its lineage. Later scans benefit from column pruning."""
    return store(table, make_scratch_path(table.sparkSession, label))


def materialize_and_release(table: DataFrame, label: str = "table") -> DataFrame:
    """Materialize ``table`` and have Spark clean up the resulting shuffle files.

    They would otherwise remain on disk until the JVM runs garbage collection.
    """
    with temporarily(table.sparkSession, _RELEASE_SHUFFLES):
        return materialize(table, label)
