"""The outputs that queries persist must be sufficient input for downstream jobs."""

import pytest

import docflock
from docflock.queries import inputs, post_clusters, sweeps
from tests.comparison import assert_same_rows, collect_rows


def test_saved_model_reproduces_saved_assignments(spark, odd_folder, tmp_path):
    output_path = f"{tmp_path}/out"
    saved_df = post_clusters.cluster_posts(spark, odd_folder, output_path)
    model = docflock.Model.load(spark, output_path)
    texts_df = inputs.load_post_texts(spark, odd_folder, "post_row", "doc_id")
    reassigned_df = docflock.assign_clusters(
        docflock.vectorize_with(texts_df, model.weights), model.centroids
    )
    assert_same_rows(reassigned_df.select(*saved_df.columns), collect_rows(saved_df))
    with pytest.raises(FileExistsError):
        post_clusters.cluster_posts(spark, odd_folder, output_path)


def test_sweep_scores_match_saved_assignments(spark, odd_folder, tmp_path):
    scores_df = sweeps.sweep_scores(spark, odd_folder, f"{tmp_path}/out")
    rescored_df = docflock.cluster_sse(
        spark.read.parquet(f"{tmp_path}/out/assignments")
    )
    columns = ["run_id", "n_clusters", "n_undefined", "sse"]
    assert_same_rows(
        rescored_df.select(*columns), collect_rows(scores_df.select(*columns))
    )
    assert spark.read.parquet(f"{tmp_path}/out/rejected_runs").count() == 7
