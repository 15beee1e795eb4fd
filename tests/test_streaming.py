"""Streaming tests covering out-of-order input, restarts and replay of the last micro-batch."""

import os

import pytest
from pyspark.sql import functions as F

import docflock
from docflock import Model
from docflock.operators.sizing import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    estimate_vector_bytes,
)
from docflock.operators.vectors import explode_vector
from docflock.plans.refresh import live_changes
from docflock.plans.vectorize import vectorize_with
from docflock.queries import inputs
from docflock.sources.tables import load_table
from docflock.streaming import dumps, feed, online_centroids
from docflock.streaming.online_centroids import OnlineCentroids
from docflock.streaming.runner import TriggerOptions
from tests.brute_force import jobs
from tests.brute_force.dataset import Dataset
from tests.brute_force.posts import validate_dump_files
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def data(spark, odd_folder):
    return Dataset(odd_folder)


@pytest.fixture(scope="module")
def model(spark, odd_folder):
    weights = inputs.fit_post_idf(spark, odd_folder)
    return Model(weights, inputs.load_serving_centroids(spark, odd_folder))


def delete_last_commit(output_path):
    """Delete the checkpoint's latest commit to simulate a crash before the last batch committed."""
    commits_dir = output_path / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.fixture
def replay(spark, odd_folder, tmp_path):
    """Return a function that runs ``start_query(feed, output)`` before and after a simulated crash.

    The first run sees only the newer changes. The second runs once all changes have arrived.
    """

    def run_with_replay(start_query):
        changes_df = load_table(spark, odd_folder, "post_feed")
        output = tmp_path / "out"
        changes_df.filter("change_id > 17").write.parquet(f"{tmp_path}/feed/newer")
        start_query(f"{tmp_path}/feed", str(output)).awaitTermination()
        delete_last_commit(output)
        changes_df.filter("change_id < 25").write.parquet(f"{tmp_path}/feed/older")
        start_query(f"{tmp_path}/feed", str(output)).awaitTermination()
        return str(output)

    return run_with_replay


@pytest.fixture(
    params=[DEFAULT_BROADCAST_LIMIT, estimate_vector_bytes(50)],
    ids=["broadcast", "tiled"],
)
def any_model_size(request, configure):
    configure(BROADCAST_LIMIT_SETTING, request.param)


def test_each_change_is_assigned_exactly_once(
    spark, data, model, replay, any_model_size
):
    output = replay(
        lambda folder, output: feed.assign_feed(spark, folder, model, output)
    )
    assignments_df = feed.read_assignments(spark, output).drop("changed_at")
    assert_same_rows(assignments_df, jobs.stream_assign_feed(data))


def test_late_changes_update_their_hourly_window(
    spark, data, model, replay, any_model_size
):
    output = replay(
        lambda folder, output: feed.track_activity(spark, folder, model, output)
    )
    assert_same_rows(
        feed.read_activity(spark, output), jobs.stream_cluster_activity(data)
    )


def test_idf_weights_retract_superseded_records(spark, data, replay):
    output = replay(lambda folder, output: feed.track_weights(spark, folder, output))
    assert_same_rows(feed.read_weights(spark, output), jobs.stream_idf(data))


def test_daily_updates_are_applied_once_in_chronological_order(
    spark, data, model, replay
):
    output = replay(
        lambda folder, output: OnlineCentroids(spark, model, output).follow(folder)
    )
    values_df = explode_vector(
        OnlineCentroids(spark, model, output).centroids(), "centroid"
    )
    expected = jobs.stream_online_centroids(data)
    assert_same_rows(values_df.select("cluster_id", "dim", "value", "mass"), expected)


def load_single_day_feed(spark, folder):
    changes_df = load_table(spark, folder, "post_feed")
    return changes_df.withColumn("logged_at", F.timestamp_seconds(F.lit(0)))


def test_same_day_micro_batches_assign_each_change_once(
    spark, odd_folder, data, model, tmp_path, monkeypatch
):
    batch_sizes = []

    def spy_assign_clusters(vectors_df, *args):
        batch_sizes.append(vectors_df.count())
        return docflock.assign_clusters(vectors_df, *args)

    changes_df = load_single_day_feed(spark, odd_folder)
    changes_df.repartition(10).write.parquet(f"{tmp_path}/feed")
    single_batch, multi_batch = (
        OnlineCentroids(spark, model, f"{tmp_path}/{name}") for name in "ab"
    )
    single_batch.follow(f"{tmp_path}/feed").awaitTermination()
    monkeypatch.setattr(online_centroids, "assign_clusters", spy_assign_clusters)
    multi_batch.follow(
        f"{tmp_path}/feed", TriggerOptions(max_files=1)
    ).awaitTermination()

    assert len(batch_sizes) == 10
    assert sum(batch_sizes) == sum(
        change.features.any() for change in data.live_changes
    )
    results = (
        explode_vector(run.centroids(), "centroid")
        for run in (multi_batch, single_batch)
    )
    assert_same_rows(next(results), collect_rows(next(results)))


def test_all_streams_support_high_dimensional_model(spark, odd_folder, tmp_path):
    corpus = inputs.build_post_corpus(spark, odd_folder, "doc_id", width=2048)
    model = Model(corpus.weights, inputs.fit_posts(spark, odd_folder, corpus).centroids)
    changes_df = load_single_day_feed(spark, odd_folder)
    changes_df.write.parquet(folder := f"{tmp_path}/feed")
    vectors_df = vectorize_with(live_changes(changes_df), model.weights)
    expected_df = docflock.assign_clusters(vectors_df, model.centroids, 2048)

    feed.assign_feed(spark, folder, model, f"{tmp_path}/a").awaitTermination()
    feed.track_activity(spark, folder, model, f"{tmp_path}/b").awaitTermination()
    online = OnlineCentroids(spark, model, f"{tmp_path}/c")
    online.follow(folder).awaitTermination()

    assignments_df = feed.read_assignments(spark, f"{tmp_path}/a").drop("changed_at")
    assert_same_rows(
        assignments_df, collect_rows(expected_df.select(*assignments_df.columns))
    )
    activity_df = (
        feed.read_activity(spark, f"{tmp_path}/b")
        .groupBy("cluster_id")
        .sum("n_changes")
    )
    assert_same_rows(
        activity_df, collect_rows(expected_df.groupBy("cluster_id").count())
    )
    updated_df = online.centroids().select("cluster_id", "mass", F.explode("centroid"))
    contributions_df = expected_df.filter("distance IS NOT NULL").select(
        "cluster_id", "features"
    )
    contributions_df = contributions_df.union(
        model.centroids.select("cluster_id", "centroid")
    )
    exploded_df = contributions_df.select("cluster_id", F.explode("features"))
    sums_df = exploded_df.groupBy("cluster_id", "key").sum("value")
    assert_same_rows(
        updated_df.selectExpr("cluster_id", "key", "mass * value"),
        collect_rows(sums_df),
    )


def test_running_stream_quarantines_zero_byte_file(spark, tmp_path):
    folder = tmp_path / "data"
    output = str(tmp_path / "out")
    folder.mkdir()
    (folder / "first.xml").write_text("<posts><row/></posts>")
    query = dumps.watch_dumps(
        spark, str(folder), output, TriggerOptions(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        (folder / "nothing.xml").touch()
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    rejected_df = dumps.read_rejected_files(spark, output).drop("reason")
    assert_same_rows(rejected_df, [("nothing.xml", "empty")])


def test_each_dump_is_loaded_exactly_once(spark, data, tmp_path):
    folder = tmp_path / "data"
    output = tmp_path / "out"
    folder.mkdir()
    files = data.table("dump_files", "modified_at")
    # The second batch of files arrives late, with modification times years before the first.
    for file_batch, mtime in ((files[:5], 1.7e9), (files[5:], 1.5e9)):
        for dump in file_batch:
            (folder / dump.file_name).write_bytes(dump.xml_text.encode())
            os.utime(folder / dump.file_name, (mtime, mtime))
        dumps.watch_dumps(
            spark, str(folder), str(output), TriggerOptions(max_files=5)
        ).awaitTermination()
        delete_last_commit(output)
    posts_df = dumps.read_loaded_posts(spark, str(output))
    loaded_df = posts_df.select("file_name", "row_no", "doc_id", F.length("content"))
    assert_same_rows(loaded_df, jobs.stream_dump_ingest(data))
    assert_same_rows(
        dumps.read_rejected_files(spark, str(output)).drop("reason"),
        [row[:2] for row in validate_dump_files(data) if row[1] != "ok"],
    )


def test_small_file_backlog_uses_few_partitions_and_one_file_listing(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "data"
    output = str(tmp_path / "out")
    folder.mkdir()
    for number in range(449):
        (folder / f"{number}.xml").write_text("<posts><row/></posts>")
    (folder / "nothing.xml").touch()
    listing_calls = []
    partition_counts = []
    list_unread = dumps.unread_files
    original_parse = dumps.parse_dumps

    def spy_parse_dumps(splits_df, prepare):
        partition_counts.append(splits_df.rdd.getNumPartitions())
        return original_parse(splits_df, prepare)

    monkeypatch.setattr(
        dumps,
        "unread_files",
        lambda *args: listing_calls.append(args) or list_unread(*args),
    )
    monkeypatch.setattr(dumps, "parse_dumps", spy_parse_dumps)
    query = dumps.watch_dumps(spark, str(folder), output, TriggerOptions(max_files=150))
    assert query.id in [active.id for active in spark.streams.active]
    query.awaitTermination()

    assert (
        len(listing_calls) == 1
        and len(partition_counts) == 3
        and max(partition_counts) <= 3
    )
    assert dumps.read_loaded_posts(spark, output).count() == 449
    rejected_df = dumps.read_rejected_files(spark, output).drop("reason")
    assert_same_rows(rejected_df, [("nothing.xml", "empty")])
