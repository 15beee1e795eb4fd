"""Resumable job output that is written in checkpointed stages and published only when complete."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.text import extract_file_name
from docflock.storage import files

_INPUTS_FILE = "_inputs.json"


class CheckpointMismatchError(ValueError):
    """Raised when a checkpoint was saved with different inputs or settings."""


def fingerprint_table(table: DataFrame) -> str:
    """Compute an order-independent fingerprint of a table's rows."""
    checksum = F.sum(F.xxhash64(*table.columns).cast("decimal(38, 0)"))
    return "{} rows, digest {}".format(*table.agg(F.count("*"), checksum).first())


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Fingerprint a folder's file names, sizes and modification times without reading contents."""
    listing = spark.read.format("binaryFile").load(folder)
    parallelism = spark.sparkContext.defaultParallelism
    name = extract_file_name("_metadata.file_path").alias("name")
    return fingerprint_table(
        listing.select(name, "length", "modificationTime").coalesce(parallelism)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps in parallel threads, so small jobs do not underutilize the cluster."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [pool.submit(inherit_properties(step)) for step in steps]:
            future.result()


class Workspace:
    """Stages job output in ``<output>.partial``, which ``finish`` renames to ``output``.

    A restarted job skips the stages that it has already completed.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")
        self.folder = f"{self.output}.partial"
        files.require_path_absent(spark, self.output, "the output folder")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def stage(
        self, name: str, write_fn: Callable[[str], object], **inputs: object
    ) -> str:
        """Run ``write_fn`` on a new folder unless the stage is complete; return the stage's path.

        ``inputs`` describe the data and settings that this stage and all later ones depend on. They
        are saved with the stage, and resuming with different inputs raises
        ``CheckpointMismatchError``.
        """
        path = self.path(name)
        if not files.exists(self.spark, path):
            with files.publish(self.spark, path) as staging_dir:
                write_fn(staging_dir)
                if inputs:
                    files.write_bytes(
                        self.spark,
                        f"{staging_dir}/{_INPUTS_FILE}",
                        json.dumps(inputs).encode(),
                    )
        elif inputs:
            saved_inputs = json.loads(
                files.read_text(self.spark, f"{path}/{_INPUTS_FILE}")
            )
            mismatched_keys = [
                key for key in inputs if saved_inputs.get(key) != inputs[key]
            ]
            if mismatched_keys:
                raise CheckpointMismatchError(
                    f"the progress in {self.folder} was saved for other inputs "
                    f"({', '.join(mismatched_keys)}); move it away or choose another output folder"
                )
        return path

    def table(
        self, name: str, compute_fn: Callable[[], DataFrame], **inputs: object
    ) -> str:
        """Run a stage that writes a single Parquet table, and return its path."""
        return self.stage(name, lambda path: compute_fn().write.parquet(path), **inputs)

    def finish(self) -> None:
        """Publish the output, with a ``_SUCCESS`` marker for stores without atomic renames."""
        files.rename(self.spark, self.folder, self.output)
        files.write_bytes(self.spark, f"{self.output}/_SUCCESS", b"")
