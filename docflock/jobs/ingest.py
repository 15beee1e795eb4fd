"""Jobs that read a folder of XML dumps into tables: posts, a validation report, or vectors."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.jobs.workspace import Workspace, fingerprint_folder, run_concurrently
from docflock.operators.documents import to_documents
from docflock.operators.features import IdfWeights, validate_width, compute_term_counts
from docflock.plans.vectorize import build_corpus_from_counts
from docflock.sources.dumps import (
    ParsedDumps,
    read_posts,
    validation_flags,
    build_validation_report,
)
from docflock.storage import files
from docflock.storage.scratch import store

logger = logging.getLogger(__name__)

POST_COLUMNS = (
    "file_name",
    "row_no",
    "site",
    "post_id",
    "post_type",
    "doc_id",
    "content",
)
POST_ORDER = ("file_name", "row_no")


def _quarantine_rejected_files(dumps: ParsedDumps, folder: str) -> None:
    n_rejected = store(dumps.rejected, f"{folder}/rejected_files").count()
    if n_rejected:
        logger.warning(
            "%d files are not well-formed; see the table rejected_files", n_rejected
        )


def ingest_job(
    spark: SparkSession, data: str, output: str, strict: bool = False
) -> None:
    """Write the dumps' posts to ``output/posts``, with document ids added and HTML tags stripped.

    Malformed files are skipped and listed, with the reason, in ``output/rejected_files``. In
    ``strict`` mode they fail the job.
    """
    with files.publish(spark, output) as staging_dir:
        dumps = read_posts(spark, data, to_documents)
        if strict:
            dumps.require_well_formed()
        _quarantine_rejected_files(dumps, staging_dir)
        dumps.posts.select(*POST_COLUMNS).write.parquet(f"{staging_dir}/posts")


def validate_job(spark: SparkSession, data: str, output: str) -> None:
    """Validate all dumps, continuing past invalid ones, and write one report row per file."""
    with files.publish(spark, output) as staging_dir:
        build_validation_report(
            read_posts(spark, data, validation_flags)
        ).write.parquet(staging_dir)


def _write_corpus(
    spark: SparkSession, data: str, folder: str, width: int, strict: bool
) -> None:
    """Write the ``vectorize_job`` tables to ``folder``. The post text is never persisted."""

    def count_terms(posts: DataFrame) -> DataFrame:
        return compute_term_counts(to_documents(posts), width).drop(
            "site", "post_id", "post_type"
        )

    dumps = read_posts(spark, data, count_terms)
    if strict:
        dumps.require_well_formed()

    def write_vectors() -> None:
        corpus = build_corpus_from_counts(dumps.posts, width)
        corpus.weights.save(spark, f"{folder}/weights")
        corpus.vectors.write.parquet(f"{folder}/vectors")

    run_concurrently(
        spark, write_vectors, lambda: _quarantine_rejected_files(dumps, folder)
    )


def vectorize_job(
    spark: SparkSession,
    data: str,
    output: str,
    width: int = DEFAULT_WIDTH,
    strict: bool = False,
) -> None:
    """Convert dumps to TF-IDF vectors that can be reused across clustering runs.

    Writes ``vectors`` (file_name, row_no, doc_id, features), the per-bucket IDF ``weights`` and,
    like ``ingest_job``, ``rejected_files``.
    """
    validate_width(width)
    with files.publish(spark, output) as staging_dir:
        _write_corpus(spark, data, staging_dir, width, strict)


def run_corpus_stage(workspace: Workspace, data: str, width: int, strict: bool) -> str:
    """Vectorize ``data`` as the first stage of a larger job and return the corpus folder.

    If ``data`` is already the output of ``vectorize_job``, it is reused in place.
    """
    spark = workspace.spark
    if all(files.exists(spark, f"{data}/{table}") for table in ("vectors", "weights")):
        weights = IdfWeights.load(spark, f"{data}/weights", width)
        vectors_fingerprint = fingerprint_folder(spark, f"{data}/vectors")
        workspace.stage(
            "corpus",
            lambda path: weights.save(spark, f"{path}/weights"),
            data=vectors_fingerprint,
        )
        return data
    write_fn = partial(_write_corpus, spark, data, width=width, strict=strict)
    dumps_fingerprint = fingerprint_folder(spark, data)
    return workspace.stage(
        "corpus", write_fn, data=dumps_fingerprint, width=width, strict=strict
    )
