"""Compare the built-in queries with their brute-force reference versions on edge-case data."""

import pytest

from docflock.operators import assignment, sizing
from docflock.operators.sizing import BROADCAST_LIMIT_SETTING, estimate_vector_bytes
from docflock.queries.catalog import get_available_queries
from tests.brute_force import guarantees, posts, vectors
from tests.brute_force.dataset import Dataset
from tests.comparison import assert_same_rows, format_schema, collect_rows
from tests.query_columns import EXPECTED_SCHEMAS

QUERIES = get_available_queries()


def assert_query_matches_reference(spark, folder, query_name):
    result_df = QUERIES[query_name](spark, folder)
    assert format_schema(result_df) == EXPECTED_SCHEMAS[query_name]
    rows = collect_rows(result_df)
    data = Dataset(folder)
    reference_fn = getattr(posts, query_name, None) or getattr(
        vectors, query_name, None
    )
    if reference_fn:
        assert_same_rows(rows, reference_fn(data))
    else:
        getattr(guarantees, query_name)(data, rows)
    return result_df


@pytest.mark.parametrize(
    "name",
    [
        "assign_clusters",
        "cluster_silhouette",
        "clustering_agreement",
        "off_topic_posts",
        "seed_centroids",
    ],
)
def test_query_matches_reference_with_low_broadcast_limit(
    spark, odd_folder, name, configure, monkeypatch
):
    configure(BROADCAST_LIMIT_SETTING, 3 * estimate_vector_bytes(50))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sizing, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(assignment, "VECTORS_PER_TILE", 30)
    assert_query_matches_reference(spark, odd_folder, name)


def test_query_matches_reference_when_runs_are_searched_in_batches(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(assignment, "MAX_RUNS_AT_ONCE", 3)
    assert_query_matches_reference(spark, odd_folder, "site_distances")
