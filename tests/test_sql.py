"""Compare the queries with their SQL equivalents, run in DuckDB on the sample tables."""

import duckdb
import pytest

from docflock.queries import sql
from docflock.queries.catalog import get_available_queries
from docflock.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def database(sample_folder):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql(spark, sample_folder, database, name):
    result_df = get_available_queries()[name](spark, sample_folder)
    expected = database.sql(sql.build_statement(name))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
