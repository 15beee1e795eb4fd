from collections import Counter

import pytest
from pyspark.sql import functions as F

import docflock
from docflock.functions.chance import deterministic_uniform
from docflock.operators import seeding
from docflock.operators.seeding import select_farthest_first_seeds
from docflock.queries import seeds
from tests.comparison import assert_same_rows, collect_rows


def documents(spark, count, partitions=2):
    return spark.range(0, count, 1, partitions).select(
        F.col("id").cast("string").alias("doc_id")
    )


def runs(spark, count, k):
    return spark.range(count).select(F.col("id").alias("run_id"), F.lit(k).alias("k"))


def test_sampling_is_uniform_independent_and_deterministic(spark):
    sampled_df = docflock.sample_centroids(documents(spark, 100), runs(spark, 2000, 2))
    rows = sampled_df.collect()
    counts = Counter(row.doc_id for row in rows)
    # With 99 degrees of freedom, chi-squared lies in this range in over 99.9% of cases.
    assert 55 < sum((counts[str(n)] - 40) ** 2 / 40 for n in range(100)) < 155
    assert len({(row.run_id, row.doc_id) for row in rows}) == 4000
    resampled_df = docflock.sample_centroids(
        documents(spark, 100, partitions=5), runs(spark, 2000, 2)
    )
    assert_same_rows(resampled_df, collect_rows(sampled_df))


@pytest.mark.parametrize("population, k", [(5, 2**31 - 1), (5000, 1200), (0, 3)])
def test_samples_k_distinct_documents_capped_at_population_size(spark, population, k):
    rows = docflock.sample_centroids(
        documents(spark, population), runs(spark, 1, k)
    ).collect()
    assert sorted(row.cluster_id for row in rows) == list(range(min(population, k)))
    assert len({row.doc_id for row in rows}) == len(rows)


@pytest.mark.parametrize("runs_per_scan", [1, 100])
def test_sparse_run_ids_generate_one_random_key_per_document_and_select_lowest(
    spark, monkeypatch, runs_per_scan
):
    key_dfs, generate_keys = [], seeding.tickets
    monkeypatch.setattr(
        seeding,
        "tickets",
        lambda *args: key_dfs.append(generate_keys(*args)) or key_dfs[-1],
    )
    monkeypatch.setattr(seeding, "_RUNS_PER_SCAN", runs_per_scan)
    documents_df = documents(spark, 500)
    run_specs = [(0, 4), (20_000, 60)]

    sampled_df = docflock.sample_centroids(
        documents_df, spark.createDataFrame(run_specs, "run_id long, k int")
    )

    assert sum(key_df.count() for key_df in key_dfs) == 2 * 500
    expected = [
        (run_id, rank, row.doc_id)
        for run_id, k in run_specs
        for rank, row in enumerate(
            documents_df.orderBy(
                deterministic_uniform(0, F.lit(run_id).cast("long"), "doc_id")
            ).take(k)
        )
    ]
    assert_same_rows(sampled_df.select("run_id", "cluster_id", "doc_id"), expected)


def test_strict_lookup_reports_unknown_doc_id(spark, odd_folder):
    with pytest.raises(ValueError, match="run 1 names the unknown document 'gone'"):
        seeds.run_seed_lookup(spark, odd_folder, strict=True)


def test_farthest_first_stops_when_only_duplicate_directions_remain(spark):
    rows = [
        (1, [0.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [5.0, 0.0]),
        (4, [0.0, 2.0]),
        (5, [0.0, 1.0]),
    ]
    seeds_df = select_farthest_first_seeds(
        spark.createDataFrame(rows, ["row", "features"]), 6, "row", 2
    )
    assert_same_rows(
        seeds_df.select("cluster_id", "row", "gap"), [(0, 2, None), (1, 4, 1.0)]
    )


def test_proposed_seeds_can_be_read_as_a_seed_list(spark, odd_folder, tmp_path):
    proposed_df = seeds.farthest_first_seeds(spark, odd_folder, str(tmp_path / "seeds"))
    saved_df = docflock.read_seed_ids(spark, str(tmp_path / "seeds"))
    assert_same_rows(saved_df, collect_rows(proposed_df.select("doc_id")))


def test_invalid_vectors_are_quarantined_with_a_reason(spark, odd_folder, tmp_path):
    seeds.distinct_vectors(spark, odd_folder, str(tmp_path / "unusable"))
    reasons = Counter(
        row.reason for row in spark.read.parquet(f"{tmp_path}/unusable").collect()
    )
    assert reasons == {
        "missing": 1,
        "wrong_length": 3,
        "null_entry": 1,
        "not_finite": 3,
    }
