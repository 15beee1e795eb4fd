"""Words ranked per task must stay bounded as the corpus grows, with or without a broadcast join."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docflock.analysis import vocabulary
from docflock.operators import sizing
from tests.comparison import assert_same_rows, collect_rows

# Synthetic words whose document frequency ranges from every document to only a few.
TEXTS = [[f"w{step}x{n % step}" for step in range(1, 400, 50)] for n in range(2000)]


def get_max_task_rows(table):
    partition_sizes = Counter(
        row[0] for row in table.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values(), default=0)


@pytest.mark.parametrize("limit", [sizing.DEFAULT_BROADCAST_LIMIT, 50_000, 0])
def test_keyword_ranking_bounds_partition_size(spark, configure, monkeypatch, limit):
    configure(sizing.BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    max_partition_sizes = []
    original_top_rows = vocabulary.top_rows

    def spy_top_rows(table, *args):
        max_partition_sizes.append(get_max_task_rows(table))
        return original_top_rows(table, *args)

    monkeypatch.setattr(vocabulary, "top_rows", spy_top_rows)
    texts = [(row, " ".join(words)) for row, words in enumerate(TEXTS)]

    keywords_df = vocabulary.keywords(
        spark.createDataFrame(texts, "row int, content string"), "row"
    )

    doc_freq = Counter(word for words in TEXTS for word in words)
    expected = []
    for row, words in enumerate(TEXTS):
        for rank, word in enumerate(
            sorted(words, key=lambda w: (doc_freq[w], w))[:3], 1
        ):
            expected.append(
                (row, rank, word, math.log((len(TEXTS) + 1) / (doc_freq[word] + 1)))
            )
    assert_same_rows(collect_rows(keywords_df), expected)
    assert 0 < max(max_partition_sizes) < 2000


def test_large_lookup_join_bounds_partition_size(spark, configure, monkeypatch):
    configure(sizing.BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    df = spark.range(10_000).withColumn("key", F.col("id") % 2000)
    joined_df = sizing.join_lookup(
        df, df.groupBy("key").count(), ["key"], "count", ["id"]
    )
    assert (
        get_max_task_rows(joined_df) < 2000
        and joined_df.filter("count = 5").count() == 10_000
    )
