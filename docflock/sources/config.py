"""Read and parse seed lists and sweep configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.text import extract_file_name, trim_blanks
from docflock.operators.ranking import add_small_table_row_numbers
from docflock.storage import files

# Memory budget per configuration line when row numbers are assigned in memory.
_LINE_BYTES = 16 * 2**10


def read_seed_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``doc_id`` per line of a text file, exactly as written."""
    files.require_path_exists(spark, path, "the seed list")
    return spark.read.text(path).withColumnRenamed("value", "doc_id")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in ``folder`` as rows of (file_name, line_no, line_text)."""
    files.require_path_exists(spark, folder, "the configuration")
    text = F.regexp_replace("value", r"\A\x{FEFF}|(\r\n|\n|\r)\z", "")
    lines = spark.read.text(folder, wholetext=True).select(
        extract_file_name("_metadata.file_path").alias("file_name"),
        F.posexplode(F.split(text, r"\r\n|\n|\r")).alias("position", "line_text"),
    )
    line_no = (F.col("position") + 1).cast("bigint").alias("line_no")
    return lines.select("file_name", line_no, "line_text")


def number_runs(lines: DataFrame) -> DataFrame:
    """Assign each line a zero-based ``run_id`` to distinguish runs with the same k."""
    return add_small_table_row_numbers(
        lines, ["file_name", "line_no"], "run_id", _LINE_BYTES
    )


def parse_runs(lines: DataFrame) -> DataFrame:
    """Parse ``k`` or ``k|id,id,...`` lines into ``run_id``, ``status``, ``k`` and ``seed_ids``.

    A run with seed ids has status ``listed``, and its k is only a label. A run without them has
    status ``random``. A line is ``invalid`` if k is not a 32-bit integer, or if k is below 1 and
    there are no ids. Fields are trimmed and empty ids are dropped. If a line has several pipes,
    only the first and last fields are used.
    """
    line = F.col("line_text")
    k_field = trim_blanks(F.substring_index(line, "|", 1))
    k = F.when(k_field.rlike(r"\A[+-]?[0-9]+\z"), k_field.try_cast("int"))
    seeds_field = F.when(
        line.contains("|"), F.substring_index(line, "|", -1)
    ).otherwise("")
    seed_ids = F.array_remove(F.transform(F.split(seeds_field, ","), trim_blanks), "")
    status = (
        F.when(F.col("k").isNotNull() & (F.size("seed_ids") > 0), "listed")
        .when(F.col("k") >= 1, "random")
        .otherwise("invalid")
    )
    is_valid = F.col("status") != "invalid"
    return (
        number_runs(lines)
        .withColumns({"k": k, "seed_ids": seed_ids})
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("k", "seed_ids")}
        )
        .select(
            "run_id", "file_name", "line_no", "line_text", "status", "k", "seed_ids"
        )
    )


def validate_runs(runs: DataFrame) -> None:
    invalid_run = runs.filter(F.col("status") == "invalid").orderBy("run_id").first()
    if invalid_run:
        raise ValueError(
            f"line {invalid_run.line_no} of {invalid_run.file_name} is invalid: {invalid_run.line_text!r}"
        )


def read_runs(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Read a folder of configuration files, one run per line; see ``parse_runs``.

    In ``strict`` mode, an invalid line raises ``ValueError``.
    """
    runs = parse_runs(read_lines(spark, folder))
    if strict:
        validate_runs(runs)
    return runs
