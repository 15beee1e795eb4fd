"""End-to-end tests for the file-based batch jobs, run through the CLI where possible."""

import json
import os

import pytest
from pyspark.sql import functions as F

import docflock
from docflock.cli import main
from docflock.jobs.workspace import CheckpointMismatchError
from docflock.operators.vectors import explode_vector, explode_positive_weights
from docflock.sinks.clusters import read_sweep_assignments
from docflock.sinks.long_lines import read_fragments
from tests.brute_force import jobs, posts
from tests.brute_force.basics import group_by_key
from tests.brute_force.dataset import Dataset
from tests.comparison import assert_same_rows, collect_rows

MEMBER_COLUMNS = [
    "file_name",
    "row_no",
    "doc_id",
    "cluster_id",
    "distance",
    "cluster_size",
]


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def data(spark, odd_folder):
    return Dataset(odd_folder)


@pytest.fixture
def source(data, tmp_path):
    """Write the edge-case tables as job input files and return their root directory."""
    for folder in ("data", "configuration"):
        (tmp_path / folder).mkdir()
    for dump in data.table("dump_files"):
        (tmp_path / "data" / dump.file_name).write_bytes(dump.xml_text.encode())
    rows_by_file = group_by_key(data.runs, lambda run: f"configuration/{run.file_name}")
    for name, rows in (
        rows_by_file | {"seeds.txt": data.table("center_lines")}
    ).items():
        (tmp_path / name).write_bytes(
            "".join(f"{row.line_text}\n" for row in rows).encode()
        )
    return tmp_path


def read_output_lines(folder):
    return "".join(
        part.read_text() for part in sorted(folder.glob("part-*"))
    ).splitlines()


def test_ingest_quarantines_invalid_files(spark, data, source):
    assert main(["ingest", f"{source}/data", f"{source}/out"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{source}/out/posts"), jobs.ingest_dump_posts(data)
    )
    assert_same_rows(
        spark.read.parquet(f"{source}/out/rejected_files").select(
            "file_name", "status"
        ),
        [row[:2] for row in posts.validate_dump_files(data) if row[1] != "ok"],
    )


def test_validate_reports_on_every_file(spark, data, source):
    assert main(["validate", f"{source}/data", f"{source}/out"]) == 0
    report_df = spark.read.parquet(f"{source}/out").drop("reason")
    assert_same_rows(report_df, posts.validate_dump_files(data))


def test_vectorize_writes_reusable_vectors_and_weights(spark, data, source):
    assert main(["vectorize", f"{source}/data", f"{source}/out"]) == 0
    weights_df = explode_positive_weights(spark.read.parquet(f"{source}/out/vectors"))
    columns = ["file_name", "row_no", "dim", "doc_id", "weight"]
    assert_same_rows(weights_df.select(*columns), jobs.vectorize_job(data))
    assert docflock.IdfWeights.load(spark, f"{source}/out/weights").n_docs == len(
        data.dump_posts
    )

    assert (
        main(["single-run", f"{source}/seeds.txt", f"{source}/out", f"{source}/run"])
        == 0
    )
    members_df = spark.read.parquet(f"{source}/run/clusters/members")
    assert_same_rows(members_df.select(*MEMBER_COLUMNS), jobs.single_run_job(data))


def test_single_run_resumed_after_every_iteration_matches_uninterrupted_run(
    spark, data, source
):
    paths = (f"{source}/seeds.txt", f"{source}/data", f"{source}/out")
    iterations = []

    def interrupt(progress):
        iterations.append(progress.iteration)
        raise SimulatedInterruption

    for _ in range(data.dump_fit.iterations):
        with pytest.raises(SimulatedInterruption):
            docflock.single_run_job(spark, *paths, listener=interrupt)
        assert not (source / "out").exists()
    assert main(["single-run", *paths, "--text"]) == 0

    assert iterations == list(range(1, data.dump_fit.iterations + 1))
    members_df = spark.read.parquet(f"{source}/out/clusters/members")
    assert_same_rows(members_df.select(*MEMBER_COLUMNS), jobs.single_run_job(data))
    values_df = explode_vector(
        spark.read.parquet(f"{source}/out/clusters/centroids"), "centroid"
    )
    columns = ["cluster_id", "dim", "value", "cluster_size", "iterations"]
    assert_same_rows(values_df.select(*columns), jobs.single_run_restart(data))
    records = map(json.loads, read_output_lines(source / "out/text"))
    sizes = {record["cluster_id"]: len(record["members"]) for record in records}
    assert sizes == {key: len(group) for key, group in data.dump_fit.clusters.items()}
    assert spark.read.parquet(f"{source}/out/history").filter(
        "seconds > 0"
    ).count() == len(iterations)
    assert docflock.Model.load(spark, f"{source}/out/model").centroids.count() == len(
        sizes
    )
    assert (source / "out/_SUCCESS").exists()


def test_rejects_checkpoint_when_inputs_change(spark, source):
    paths = (f"{source}/seeds.txt", f"{source}/data", f"{source}/out")

    def interrupt(progress):
        raise SimulatedInterruption

    with pytest.raises(SimulatedInterruption):
        docflock.single_run_job(spark, *paths, listener=interrupt)
    with pytest.raises(CheckpointMismatchError, match=r"\(width\)"):
        docflock.single_run_job(spark, *paths, width=60)
    (source / "seeds.txt").write_text("bake--1--1\n")
    with pytest.raises(CheckpointMismatchError, match=r"\(seeds\)"):
        docflock.single_run_job(spark, *paths)
    os.utime(source / "data/copy.xml", (1, 1))
    with pytest.raises(CheckpointMismatchError, match=r"\(data\)"):
        docflock.single_run_job(spark, *paths)


def test_rerun_succeeds_after_fixing_unmatched_seed_list(spark, source, capsys):
    paths = (f"{source}/seeds.txt", f"{source}/data", f"{source}/out")
    command = ["single-run", *paths, "--width=2048"]
    (source / "seeds.txt").write_text("nope\n")
    assert main(command) == 1
    assert "no line of the seed list" in capsys.readouterr().err
    (source / "seeds.txt").write_text("bake--1--1\nRome--1--1\n")
    assert main([*command, "--max-iter=1"]) == 0
    assert spark.read.parquet(f"{source}/out/history").count() == 1


def test_resumed_sweep_reuses_sampled_seeds_without_refitting(spark, data, source):
    iterations = []

    def interrupt_after_first_run(progress):
        iterations.append(progress.iteration)
        if progress.some_run_finished:
            raise SimulatedInterruption

    with pytest.raises(SimulatedInterruption):
        docflock.sweep_job(
            spark, str(source), f"{source}/out", listener=interrupt_after_first_run
        )
    sampled_seeds = collect_rows(
        spark.read.parquet(f"{source}/out.partial/seeds").drop("centroid")
    )
    docflock.sweep_job(
        spark,
        str(source),
        f"{source}/out",
        text=True,
        listener=lambda p: iterations.append(p.iteration),
    )

    assert iterations == list(range(1, len(iterations) + 1))
    assert_same_rows(
        spark.read.parquet(f"{source}/out/seeds").drop("centroid"), sampled_seeds
    )
    members_df = read_sweep_assignments(spark, f"{source}/out/assignments")
    random_run_ids = [run.run_id for run in data.runs if run.status == "random"]
    listed_df = members_df.filter(~F.col("run_id").isin(random_run_ids))
    assert_same_rows(
        listed_df.select("run_id", "doc_id", "k", "cluster_id"), jobs.sweep_job(data)
    )
    lines = read_output_lines(source / "out/text")
    assert len(lines) == len(data.dump_sweep) + len(random_run_ids)
    assert set(jobs.listed_sweep_lines(data)) <= set(lines)
    reasons = [
        row.reason
        for row in spark.read.parquet(f"{source}/out/rejected_runs").collect()
    ]
    assert sorted(reasons) == ["invalid line"] * 6 + ["unknown document gone"]


@pytest.mark.parametrize(
    "command, message",
    [
        ("single-run seeds.txt missing out", "the data folder does not exist"),
        ("single-run missing data out", "the seed list does not exist"),
        ("single-run seeds.txt data configuration", "the output folder already exists"),
        ("single-run seeds.txt data out --strict", "ampersand.xml is not well-formed"),
        ("sweep missing out", "the data folder does not exist"),
        ("sweep . data", "the output folder already exists"),
        ("sweep . out --strict", "line 1 of A +1.txt is invalid"),
        ("vectorize data configuration", "already exists"),
    ],
)
def test_invalid_input_or_output_fails_with_error_message(
    spark, source, capsys, command, message
):
    subcommand, *args = command.split()
    assert (
        main(
            [
                subcommand,
                *(arg if arg.startswith("-") else str(source / arg) for arg in args),
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err
    assert not (source / "out").exists()


@pytest.mark.parametrize(
    "command", ["", "single-run a b", "sweep a", "vectorize a b --width 0"]
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


@pytest.fixture(params=[(1, 1000), (5, 3)], ids=["one-task", "five-tasks"])
def cutting(request, configure):
    """Set the shuffle partition count and return (partition count, members per fragment)."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", request.param[0])
    return request.param


def test_writes_one_line_per_run_regardless_of_partitioning(spark, tmp_path, cutting):
    ids = [f"é{number:02d}" for number in range(40)]
    rows = [(0, 2, n % 2, doc_id) for n, doc_id in enumerate(ids)] + [
        (1, 7, 4, "a")
    ] * 2
    members_df = spark.createDataFrame(
        rows, "run_id long, k int, cluster_id long, doc_id string"
    )
    docflock.write_sweep(
        members_df, f"{tmp_path}/text", "text", fragment_size=cutting[1]
    )

    lines = [f"(2,({','.join(ids[::2])}),({','.join(ids[1::2])}))\n", "(7,(a,a))\n"]
    part_files = sorted((tmp_path / "text").glob("part-*"))
    assert len(part_files) == cutting[0]
    assert b"".join(part.read_bytes() for part in part_files) == "".join(lines).encode()
    fragments = group_by_key(
        sorted(collect_rows(read_fragments(spark, f"{tmp_path}/text"))), lambda f: f[0]
    )
    assert [
        "".join(fragment[3] for fragment in run) for run in fragments.values()
    ] == lines


def test_writes_one_line_per_cluster_regardless_of_partitioning(
    spark, tmp_path, cutting
):
    clusters = {
        3: [f"{number:02d}" for number in range(40)],
        8: ['line\nbreak "quoted"'],
    }
    rows = [
        (0, key, doc_id, [1.0]) for key, ids in clusters.items() for doc_id in ids[::-1]
    ]
    members_df = spark.createDataFrame(
        rows, ["run_id", "cluster_id", "doc_id", "features"]
    )
    centroid_rows = [(key, len(ids), [1.0]) for key, ids in clusters.items()]
    centroids_df = spark.createDataFrame(
        centroid_rows, ["cluster_id", "cluster_size", "centroid"]
    )
    docflock.write_clusters(
        members_df, centroids_df, f"{tmp_path}/text", "text", (), cutting[1]
    )

    records = [
        row.asDict()
        | {"members": [{"doc_id": i, "features": [1.0]} for i in clusters[row[0]]]}
        for row in centroids_df.collect()
    ]
    expected = "".join(
        json.dumps(record, separators=(",", ":")) + "\n" for record in records
    )
    part_files = sorted((tmp_path / "text").glob("part-*"))
    assert len(part_files) == cutting[0]
    assert b"".join(part.read_bytes() for part in part_files) == expected.encode()
