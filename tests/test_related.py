"""Related-document search must keep shuffle disk usage low, however many cells it probes."""

from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from docflock.analysis import districts, related
from docflock.storage import scratch
from tests.comparison import assert_same_rows, collect_rows
from tests.test_discovery import make_vectors_df

UNCLUSTERED_VECTORS = np.random.default_rng(3).normal(size=(3000, 50))


@pytest.fixture
def local_folders(spark):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return list(manager.localDirsString())


def get_shuffle_file_sizes(folders):
    sizes = {}
    for folder in folders:
        for path in Path(folder).rglob("shuffle*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_vectors_are_not_shuffled_once_per_probed_cell(
    spark, local_folders, monkeypatch
):
    monkeypatch.setattr(scratch, "_RELEASE_SHUFFLES", {})
    initial_sizes = get_shuffle_file_sizes(local_folders)
    observed_sizes = {}
    original_store = scratch.store

    def spy_store(table, path):
        stored_df = original_store(table, path)
        observed_sizes.update(get_shuffle_file_sizes(local_folders))
        return stored_df

    monkeypatch.setattr(scratch, "store", spy_store)
    pairs_df = related.find_related_documents(
        make_vectors_df(spark, UNCLUSTERED_VECTORS), leaf_size=30, fan_out=12
    )
    assert len(pairs_df.collect()) == 5 * len(UNCLUSTERED_VECTORS)
    observed_sizes.update(get_shuffle_file_sizes(local_folders))
    shuffle_bytes = sum(
        size for path, size in observed_sizes.items() if path not in initial_sizes
    )
    assert UNCLUSTERED_VECTORS.nbytes < shuffle_bytes < 10 * UNCLUSTERED_VECTORS.nbytes


def test_shuffle_files_are_released_after_materialization(spark, local_folders):
    initial_sizes = get_shuffle_file_sizes(local_folders)
    stored_df = scratch.materialize_and_release(spark.range(1000).repartition(3))
    assert (
        len(stored_df.collect()) == 1000
        and get_shuffle_file_sizes(local_folders).keys() <= initial_sizes.keys()
    )


def test_pairs_are_unchanged_by_partitioning_batching_and_distributed_levels(
    spark, monkeypatch
):
    def collect_pairs():
        documents_df = make_vectors_df(spark, UNCLUSTERED_VECTORS[:400])
        return collect_rows(
            related.find_related_documents(
                documents_df, recall=0.4, leaf_size=40, fan_out=4
            )
        )

    baseline_pairs = collect_pairs()
    monkeypatch.setattr(related, "DISTRICT_RESIDENTS", 100)
    monkeypatch.setattr(related, "collect_if_small", lambda table, row_bytes: None)
    monkeypatch.setattr(districts, "COPIES_PER_TURN", 1)
    assert_same_rows(collect_pairs(), baseline_pairs)
