from types import SimpleNamespace

import pytest

from docflock.plans.refresh import AssignmentTable, FrequencyTable
from docflock.queries import inputs
from docflock.sources.tables import load_table
from docflock.storage.keyed_table import KeyedTable
from docflock.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from docflock.storage.task_files import TaskFolder
from tests.brute_force.basics import compute_idf_rows
from tests.brute_force.dataset import Dataset
from tests.comparison import assert_same_rows

SCHEMA = "name string, revision int, is_deleted boolean, text string"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/t", SCHEMA, ["name"], ["revision"], rows_per_partition=2
    )
    table.create(
        spark.createDataFrame([(name, None, False, "old") for name in "abc"], SCHEMA)
    )
    return table


def test_merge_ignores_stale_and_duplicate_changes_even_after_compaction(spark, table):
    newer_rows = [("a", 4, False, "x"), ("a", 5, False, "new"), ("b", 5, True, "")]
    newer_rows += [("d", 5, False, "new")]
    older_rows = [("a", 1, True, ""), ("b", 1, False, "late"), ("c", 1, False, "late")]
    applied_df = table.merge(spark.createDataFrame(newer_rows, SCHEMA)).select(
        "name", "operation"
    )
    assert_same_rows(applied_df, [("a", "update"), ("b", "delete"), ("d", "insert")])
    assert table.merge(spark.createDataFrame(newer_rows, SCHEMA)).isEmpty()
    assert table.merge(spark.createDataFrame(older_rows, SCHEMA)).count() == 1
    assert_same_rows(table.read(), [("a", 5, "new"), ("c", 1, "late"), ("d", 5, "new")])
    assert_same_rows(table.read(version=0), [(name, None, "old") for name in "abc"])


def test_interrupted_merge_leaves_table_unchanged(spark, table):
    def interrupt(staging_path, applied_df):
        raise InterruptedError

    deletion_df = spark.createDataFrame([("a", 1, True, "")], SCHEMA)
    with pytest.raises(InterruptedError):
        table.merge(deletion_df, also=interrupt)
    assert table.read().count() == 3
    table.merge(deletion_df)
    assert table.read().count() == 2


def test_incremental_frequencies_match_full_refit_regardless_of_batch_order(
    spark, odd_folder, tmp_path
):
    frequencies = FrequencyTable(spark, f"{tmp_path}/frequencies")
    frequencies.create(load_table(spark, odd_folder, "posts"))
    feed_df = load_table(spark, odd_folder, "post_feed")
    for batch_df in (feed_df.filter("change_id BETWEEN 15 AND 30"), feed_df, feed_df):
        frequencies.merge(batch_df)
    assert_same_rows(
        frequencies.weights(), compute_idf_rows(Dataset(odd_folder).merged)
    )


def test_small_merge_reads_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["name"], ["revision"], rows_per_partition=50
    )
    table.create(
        spark.createDataFrame([(f"n{n}", 1, False, "old") for n in range(400)], SCHEMA)
    )
    change_df = spark.createDataFrame([("n7", 2, False, "new")], SCHEMA)
    (affected_file,) = table.lookup(change_df).inputFiles()
    part_files = list(tmp_path.glob("v000000/*/**/*.parquet"))
    assert len(part_files) > 8
    # Corrupt the other files so that reading any of them fails the test.
    for part in part_files:
        if not affected_file.endswith(f"{part.parent.name}/{part.name}"):
            part.write_bytes(b"spoilt")
    assert [row.operation for row in table.merge(change_df).collect()] == ["update"]
    assert_same_rows(table.lookup(change_df), [("n7", 2, "new")])


def test_assignment_merge_is_idempotent(spark, odd_folder, tmp_path):
    corpus = inputs.build_post_corpus(spark, odd_folder, "doc_id")
    centroids_df = inputs.load_serving_centroids(spark, odd_folder)
    table = AssignmentTable(
        spark, f"{tmp_path}/assignments", corpus.weights, centroids_df
    )
    table.create(corpus.vectors)
    feed_df = load_table(spark, odd_folder, "post_feed")
    assert not table.merge(feed_df).isEmpty()
    assert table.merge(feed_df).isEmpty()
    assert table.moves_since(1).filter("outcome != 'stayed'").isEmpty()


def test_task_folder_resolves_path_on_default_file_system(spark, tmp_path):
    folder = TaskFolder(spark, f"{tmp_path}/a b%é")
    assert folder.uri.startswith("file:/")
    (tmp_path / "a b%é").mkdir()
    with folder.create("x") as stream:
        stream.write(b"content")
    assert [path.read_text() for path in (tmp_path / "a b%é").iterdir()] == ["content"]


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(f"{shared_folder}/" in path for path in written_files)


def test_shared_folder_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
