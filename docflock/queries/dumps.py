"""Validation of XML dumps stored in a table, one complete file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflock.queries import inputs
from docflock.sources.dumps import (
    parse_dumps,
    files_to_pieces,
    validation_flags,
    build_validation_report,
)
from docflock.sources.tables import load_table
from docflock.storage.scratch import store


def validate_dump_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check each dump for malformed XML, a byte order mark, and missing ids or bodies.

    Use this before a long run. The report in ``output`` also gives the reason a file is malformed.
    """
    output = inputs.resolve_output_folder(spark, output, "validation")
    dumps = parse_dumps(
        files_to_pieces(load_table(spark, folder, "dump_files")), validation_flags
    )
    return store(build_validation_report(dumps), output).drop("reason")
