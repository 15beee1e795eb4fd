import math

import numpy as np
import pyarrow as pa
import pytest

from docflock.llm import vector_search
from docflock.llm.vector_search import build_vector_file, search
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents


def make_embeddings_df(spark, rows, element_type="long"):
    return documents(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force(rows, queries, k, skip_own_id=True):
    def filter_valid(records):
        non_null = ((n, v) for n, v in records if n is not None and v is not None)
        return [
            (n, tuple(v))
            for n, v in non_null
            if None not in v and all(map(math.isfinite, v))
        ]

    for query_id, query in set(filter_valid(queries)):
        candidates = (
            row for row in filter_valid(rows) if row[0] != query_id or not skip_own_id
        )
        scores = [
            (sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        ]
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), n) for score, n in scores
        )[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    "bits, page_rows, k", [(6, 2048, 10), (1, 16, 3), (8, 50, 500)]
)
def test_search_matches_brute_force_with_ties_and_duplicates(
    spark, monkeypatch, bits, page_rows, k
):
    vectors = np.random.default_rng(bits).integers(-4, 5, (200, 6)).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 100))
    rows += [
        rows[7],
        (None, [9] * 6),
        (400, None),
        (407, [1, None]),
        (414, []),
        (421, [3, 1]),
    ]
    rows += [(428, [1] * 9), (435, [2**62, 2**53 + 1]), (442, [2**62, 2**53])]
    queries = [
        row for row in rows if row[0] is None or row[0] % 7 == 0 or row[0] >= 400
    ]
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vector_search, "BLOCK_PAGES", 4)
    vector_file = build_vector_file(
        make_embeddings_df(spark, rows), bits=bits, page_rows=page_rows
    )
    assert_same_rows(
        search(vector_file, make_embeddings_df(spark, queries), k),
        brute_force(rows, queries, k),
    )


def test_float_vectors_match_brute_force_with_self_matches_allowed(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(300, 8)).tolist()))
    rows += [(300, [math.nan] * 8), (301, [math.inf] * 8), (302, rows[299][1])]
    vector_file = build_vector_file(
        make_embeddings_df(spark, rows, "double"), page_rows=64
    )
    result_df = search(
        vector_file,
        make_embeddings_df(spark, rows[280:], "double"),
        5,
        skip_own_id=False,
    )
    assert_same_rows(result_df, brute_force(rows, rows[280:], 5, skip_own_id=False))


def test_pruning_limits_exact_vector_reads(monkeypatch):
    vectors = np.random.default_rng(2).integers(-500, 500, (2000, 32)).tolist()
    batch = pa.record_batch({"id": range(2000), "vector": vectors})
    page = pa.Table.from_batches(vector_search._pack_pages(iter([batch]), 6, 2000))
    queries = pa.table(
        {**batch[:20].to_pydict(), "query": range(20), "floor": [-math.inf] * 20}
    )
    read_counts = []
    original_scores = vector_search._scores
    monkeypatch.setattr(
        vector_search,
        "_scores",
        lambda m, v: read_counts.append(len(m)) or original_scores(m, v),
    )
    result = vector_search._compute_exact_scores(
        queries, page, k=10, skip_own_id=True, stored_integral=True
    )
    assert result.num_rows == 200 and sum(read_counts) < 0.03 * 20 * 2000


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])],) * 2]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, queries):
    vector_file = build_vector_file(make_embeddings_df(spark, rows))
    assert search(vector_file, make_embeddings_df(spark, queries)).collect() == []
