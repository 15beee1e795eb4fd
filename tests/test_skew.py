"""A hot key with a third of all rows must be spread across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

import docflock
from docflock.operators import sizing
from docflock.operators.ranking import add_row_numbers, top_rows
from docflock.operators.sizing import BROADCAST_LIMIT_SETTING, join_lookup
from tests.comparison import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, configure):
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(NUM_ROWS).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 600)")
    )


def make_skewed_key(row_id):
    return row_id % 600 if row_id % 3 else 0


def test_hot_key_is_salted_when_lookup_exceeds_broadcast_limit(
    skewed, configure, monkeypatch
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    monkeypatch.setattr(sizing, "ROWS_PER_SALT", 50)
    joined_df = join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"], "count", ["id"]
    )
    pdf = joined_df.select(
        "id", "count", F.spark_partition_id().alias("task")
    ).toPandas()
    assert pdf.task.value_counts().max() < NUM_ROWS / 6
    assert sorted(zip(pdf.id, pdf["count"])) == [
        (n, 10 if n % 3 else 2000) for n in range(NUM_ROWS)
    ]


def test_rows_are_numbered_across_range_partitions(skewed):
    ids_by_key = {}
    for row_id in reversed(range(NUM_ROWS)):
        ids_by_key.setdefault(make_skewed_key(row_id), []).append(row_id)
    assert_same_rows(
        add_row_numbers(skewed, ["key"], [F.desc("id")], "number"),
        [
            (n, key, rank, len(ids))
            for key, ids in ids_by_key.items()
            for rank, n in enumerate(ids)
        ],
    )


def test_top_rows_applies_group_limit_before_shuffle(skewed, capsys):
    top_rows(skewed, ["key"], ["id"], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_assignment_avoids_shuffle_and_evaluates_udf_once(spark, capsys):
    vectors_df = spark.range(9).select(
        "id", F.array(F.col("id") * 1.0, F.lit(1.0)).alias("features")
    )
    centroids_df = spark.createDataFrame(
        [(0, 0, [1.0, 0.0])], ["run_id", "cluster_id", "centroid"]
    )
    docflock.assign_clusters(vectors_df, centroids_df, 2).where(
        "distance > 0.1"
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_cluster_with_hot_doc_id_is_paginated_into_full_pages(skewed):
    members_df = skewed.selectExpr(
        "0 AS run_id", "0 AS cluster_id", "key AS doc_id", "id"
    )
    pages = docflock.cluster_members(members_df, ["doc_id", "id"], page_size=700)
    pages = [row.members for row in pages.orderBy("page_no").collect()]
    assert list(map(len, pages)) == [700] * 8 + [400]
    all_members = [tuple(member) for page in pages for member in page]
    assert all_members == sorted(
        (make_skewed_key(row_id), row_id) for row_id in range(NUM_ROWS)
    )


def test_expected_small_lookup_is_materialized_only_above_broadcast_limit(
    skewed, configure
):
    def join_key_counts():
        counts_df = skewed.groupBy("key").count()
        return join_lookup(skewed, counts_df, ["key"], "count", ["id"], expect_few=True)

    in_memory_df = join_key_counts()
    configure(BROADCAST_LIMIT_SETTING, 640)
    materialized_df = join_key_counts()
    assert materialized_df.inputFiles() and not in_memory_df.inputFiles()
    assert_same_rows(materialized_df, in_memory_df.collect())
