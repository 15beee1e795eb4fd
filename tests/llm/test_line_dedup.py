import math
import random

import pytest
from pyspark.sql import functions as F

from docflock.llm import line_dedup
from docflock.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

LINES = [
    "A shared Line",
    " \ta SHARED line\r",
    "a shared line\xa0",
    "Élan vital 1",
    "élan vital 1",
    "ÉLAN VITAL 1",
    "nine 😀 ch",
    "ten  😀 ch.",
    "",
    *(make_random_text(4, seed) for seed in range(20)),
]


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def nulls_last_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "shuffled"])
def test_line_dedup_matches_brute_force(spark, configure, limit):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices(LINES, k=rng.randint(1, 9))))
        for n in range(60, 0, -1)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, LINES[0]),
        (3, "\n".join(rng.choices(LINES, k=20_000))),
    ]
    configure(BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(spark, rows)
    assert_same_rows(
        line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs)),
        brute_force(rows),
    )


def test_bitmap_encodes_runs_of_kept_lines(spark):
    rows = [
        (1, "a repeated line"),
        (2, "x\ny\na repeated line\nz"),
        (3, "a repeated line"),
    ]
    bitmaps = (
        line_dedup.keep_bitmaps(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.keep_runs for row in bitmaps] == [[(0, 0)], [(0, 1), (3, 3)], []]


def test_drop_repeated_lines_only_modifies_text_column(spark):
    docs = documents(
        spark, [(1, "a repeated line"), (2, "own\na repeated line"), (3, None)]
    )
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    expected_df = documents(spark, [(1, "a repeated line"), (2, "own"), (3, None)])
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, expected_df.collect())


def test_skewed_line_is_distributed_across_tasks(spark, configure, monkeypatch):
    max_group_sizes = []
    original_first_holders = line_dedup._first_holders

    def record_max_group_size(occurrences, *group_cols):
        max_group_sizes.append(
            occurrences.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        )
        return original_first_holders(occurrences, *group_cols)

    monkeypatch.setattr(line_dedup, "_first_holders", record_max_group_size)
    configure("spark.sql.shuffle.partitions", 10)
    bitmaps_df = line_dedup.keep_bitmaps(
        documents(spark, [(n, "the same line") for n in range(1000)])
    )
    assert bitmaps_df.agg(F.sum("n_dropped")).first()[0] == 999
    assert max(max_group_sizes) < 150


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).collect() == []
