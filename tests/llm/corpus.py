"""Synthetic text and edge-case tables that every operator must handle."""

import random

from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row id words hashes hash position lane rank fingerprint leader count spans ids rare item "
    "size score lang_pred verdict result grade level n_lines keep_runs kept_text draw a.b"
).split()

PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow", "ExistingRDD")


def make_random_text(count, seed, letters="aeinorstlh"):
    """Return ``count`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)
    )


def add_conflicting_columns(table):
    extra_cols = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in table.columns
    ]
    return table.select("*", *extra_cols)


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with extra columns that conflict with the operators' intermediate ones."""
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def make_edge_case_rows(long_text_words=30_000):
    """Return null and duplicate ids, duplicate rows, and null, empty, blank and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, make_random_text(30, "no id")),
        (None, None),
        (903, make_random_text(25, "twice")),
        (903, make_random_text(25, "twice")),
        (904, make_random_text(20, "one id")),
        (904, make_random_text(20, "two texts")),
        (-905, make_random_text(long_text_words, "long")),
    ]
