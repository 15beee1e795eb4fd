"""Check each built-in query on the sample tables against an independent reference result."""

import hashlib
import os
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from docflock.llm import bpe, queries, sql
from tests.comparison import assert_same_rows, format_schema
from tests.llm import test_secret_scan, test_simhash
from tests.llm.corpus import PYTHON_PLAN_NODES


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()


@pytest.fixture
def run(spark, folder, plans):
    """Return a function that runs a query and validates its schema and all its query plans."""

    def run_and_validate(query, schema, native=False):
        result_df = query(spark, folder)
        assert format_schema(result_df) == schema
        plan = plans(result_df)
        for node in (
            "CartesianProduct",
            "NestedLoop",
            "BatchEvalPython",
            *PYTHON_PLAN_NODES * native,
        ):
            assert node not in plan
        return result_df

    return run_and_validate


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_repeated_lines(run, database):
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    result_df = run(queries.repeated_lines, schema, native=True)
    assert_same_rows(result_df, database.sql(sql.REPEATED_LINES).fetchall())


def test_top_inner_products(run, database):
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    result_df = run(queries.top_inner_products, schema)
    assert_same_rows(result_df, database.sql(sql.TOP_INNER_PRODUCTS).fetchall())


def test_archived_pages(run, database):
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string"
    result_df = run(queries.archived_pages, f"{schema}, refers_to bigint")
    assert_same_rows(result_df, database.sql(sql.ARCHIVED_PAGES).fetchall())


def test_benchmark_leaks(run, database):
    schema = "doc_id bigint, item_id bigint, similarity double, start_word int"
    actual_pairs = {
        row[:2] for row in run(queries.benchmark_leaks, schema, native=True).collect()
    }
    letters_expr = (
        r"regexp_replace(replace(lower(text), 'ß', 'ss'), '\PL', '', 'g') AS letters"
    )
    expected_pairs = database.sql(
        f"SELECT doc_id, item_id FROM (SELECT *, {letters_expr} FROM documents) AS d "
        f"JOIN (SELECT *, {letters_expr} FROM benchmark) AS b ON contains(d.letters, b.letters)"
    ).fetchall()
    assert actual_pairs and actual_pairs == set(expected_pairs)


def test_license_statements(run, database):
    schema = (
        "doc_id bigint, license string, start int, end int, saved_bytes int, similarity double, "
        "missing_words string, added_words string"
    )
    phrases = {
        "MIT": "released under the mit license",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    normalized_text_sql = (
        r"SELECT doc_id, regexp_replace(lower(text), '\W+', ' ', 'g') FROM documents"
    )
    expected = [
        (doc_id, license_id)
        for doc_id, text in database.sql(normalized_text_sql).fetchall()
        for license_id, phrase in phrases.items()
        for _ in range((text or "").count(phrase))
    ]
    assert_same_rows(
        run(queries.license_statements, schema).select("doc_id", "license"), expected
    )


def test_toxicity_scores(run, database, texts):
    schema = "doc_id bigint, toxic boolean, grade int, expected_severity double"
    predictions = dict(
        run(queries.toxicity_scores, schema).select("doc_id", "toxic").collect()
    )
    label_rows = database.sql(
        "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"
    ).fetchall()
    assert len(predictions) == len(texts)
    assert sum(
        predictions[doc_id] == label for doc_id, label in label_rows
    ) > 0.97 * len(label_rows)


def test_simhash_groups(run, texts):
    result_df = run(
        queries.simhash_groups, "doc_id bigint, fingerprint string, component_id bigint"
    )
    expected = [
        (n, f"{fingerprint:016x}", component_id)
        for n, fingerprint, component_id in test_simhash.brute_force(texts)
    ]
    assert_same_rows(result_df, expected)


def test_secret_spans(run, texts):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    expected = []
    for doc_id, text in texts:
        spans = [
            "{}:{}:{}".format(*span) for span in test_secret_scan.brute_force(text)
        ]
        pattern_spans = [span for span in spans if not span.startswith("entropy")]
        counts = map(
            [span.split(":")[0] for span in pattern_spans].count,
            ("assign", "access", "hex"),
        )
        expected.append(
            (doc_id, *counts, sha256(",".join(pattern_spans)), ",".join(spans))
        )
    assert_same_rows(
        run(queries.secret_spans, f"{schema}, spans string", native=True), expected
    )


def test_language_predictions(run, database):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = run(queries.language_predictions, schema).collect()
    lang_by_doc_id = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    assert_same_rows(
        [r[:2] for r in rows],
        [(n, zlib.crc32(b"%d" % n) % 5 == 0) for n in lang_by_doc_id],
    )
    is_correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_token_round_trip(run, texts):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference_tokenizer.decode(ids, False)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded)))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_same_rows(run(queries.token_round_trip, schema), expected)
