"""Command-line interface for all jobs. Spark itself is configured through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.jobs.ingest import ingest_job, validate_job, vectorize_job
from docflock.jobs.single_run import single_run_job
from docflock.jobs.sweep import sweep_job
from docflock.plans.clustering import SINGLE_RUN_RULES, SWEEP_RULES
from docflock.plans.iterations import FitRules
from docflock.plans.model import Model
from docflock.queries.catalog import get_available_queries
from docflock.storage import files
from docflock.streaming.dumps import watch_dumps
from docflock.streaming.feed import assign_feed, track_activity, track_weights
from docflock.streaming.online_centroids import OnlineCentroids
from docflock.streaming.runner import TriggerOptions


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_ARGUMENTS = {
    "seeds": {"help": "text file with one document id per line"},
    "data": {"help": "folder of XML post dumps"},
    "input": {"help": "folder that holds data/ and configuration/"},
    "feed": {"help": "folder into which the feed's Parquet files arrive"},
    "model": {"help": "folder with weights and centroids, as a single run writes it"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": get_available_queries(),
        "metavar": "name",
    },
    "tables": {"help": "folder of the standard Parquet tables"},
    "output": {"help": "folder to write to"},
    "--width": {
        "help": "number of hash buckets",
        "type": _positive_int,
        "default": DEFAULT_WIDTH,
    },
    "--max-iter": {"help": "most iterations of a run", "type": _positive_int},
    "--tol": {
        "help": "largest move of a coordinate that counts as converged",
        "type": float,
    },
    "--seed": {
        "help": "seed of the draws for runs without ids",
        "type": int,
        "default": 0,
    },
    "--text": {"help": "also write the clusters as text", "action": "store_true"},
    "--strict": {
        "help": "fail on bad input instead of setting it aside",
        "action": "store_true",
    },
    "--every": {
        "help": "keep running, with a batch at this interval (such as '1 minute')"
    },
    "--max-files": {
        "help": "most files per batch",
        "type": _positive_int,
        "default": TriggerOptions.max_files,
    },
    "--state-partitions": {
        "help": "partitions of a new stream's state",
        "type": _positive_int,
    },
}
_FIT_OPTIONS = ("--width", "--max-iter", "--tol", "--text", "--strict")
_STREAM_OPTIONS = ("--every", "--max-files", "--state-partitions")
_MODEL_STREAM = ("feed", "model", "output", "--width", *_STREAM_OPTIONS)


def _build_fit_rules(defaults: FitRules, args: argparse.Namespace) -> FitRules:
    return replace(defaults, max_iter=args.max_iter or defaults.max_iter, tol=args.tol)


def _build_stream_settings(args: argparse.Namespace) -> TriggerOptions:
    return TriggerOptions(args.every, args.max_files, args.state_partitions)


def _cmd_single_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster XML dumps around listed seed documents."""
    rules = _build_fit_rules(SINGLE_RUN_RULES, args)
    paths = (args.seeds, args.data, args.output)
    single_run_job(spark, *paths, args.width, rules, args.text, args.strict)


def _cmd_sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster XML dumps once per configuration line."""
    rules = _build_fit_rules(SWEEP_RULES, args)
    sweep_job(
        spark,
        args.input,
        args.output,
        args.width,
        rules,
        args.seed,
        args.text,
        args.strict,
    )


def _cmd_vectorize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn XML dumps into a table of TF-IDF vectors."""
    vectorize_job(spark, args.data, args.output, args.width, args.strict)


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read XML dumps into a table of posts."""
    ingest_job(spark, args.data, args.output, args.strict)


def _cmd_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report which XML dumps are broken or hold incomplete posts."""
    validate_job(spark, args.data, args.output)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the standard tables, and write its result as Parquet."""
    files.require_path_exists(spark, args.tables, "the folder of tables")
    with files.publish(spark, args.output) as staging_dir:
        get_available_queries()[args.name](spark, args.tables).write.parquet(
            staging_dir
        )


def _cmd_watch_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load XML dumps as they land in a folder."""
    watch_dumps(
        spark, args.data, args.output, _build_stream_settings(args)
    ).awaitTermination()


def _cmd_assign_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign arriving posts to stored centroids."""
    model = Model.load(spark, args.model, args.width)
    assign_feed(
        spark, args.feed, model, args.output, _build_stream_settings(args)
    ).awaitTermination()


def _cmd_track_activity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count arriving posts per hour and cluster."""
    model = Model.load(spark, args.model, args.width)
    track_activity(
        spark, args.feed, model, args.output, _build_stream_settings(args)
    ).awaitTermination()


def _cmd_track_weights(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep bucket weights current over arriving posts."""
    track_weights(
        spark, args.feed, args.output, args.width, _build_stream_settings(args)
    ).awaitTermination()


def _cmd_follow_centroids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let stored centroids follow arriving posts day by day."""
    centroids = OnlineCentroids(
        spark, Model.load(spark, args.model, args.width), args.output
    )
    centroids.follow(args.feed, _build_stream_settings(args)).awaitTermination()


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "single-run": (_cmd_single_run, ("seeds", "data", "output", *_FIT_OPTIONS)),
    "sweep": (_cmd_sweep, ("input", "output", *_FIT_OPTIONS, "--seed")),
    "vectorize": (_cmd_vectorize, ("data", "output", "--width", "--strict")),
    "ingest": (_cmd_ingest, ("data", "output", "--strict")),
    "validate": (_cmd_validate, ("data", "output")),
    "query": (_cmd_query, ("name", "tables", "output")),
    "watch-dumps": (_cmd_watch_dumps, ("data", "output", *_STREAM_OPTIONS)),
    "assign-feed": (_cmd_assign_feed, _MODEL_STREAM),
    "track-activity": (_cmd_track_activity, _MODEL_STREAM),
    "track-weights": (
        _cmd_track_weights,
        ("feed", "output", "--width", *_STREAM_OPTIONS),
    ),
    "follow-centroids": (_cmd_follow_centroids, _MODEL_STREAM),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docflock", description="Cluster documents on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 2 for usage errors and 1 for invalid input or output."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docflock").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"docflock {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"docflock {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
