"""CLI entry point, subcommand handlers and argument parsing."""

import argparse
import logging
import os
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barsmith.cli.environment import Environment
from barsmith.cli.live_jobs import LIVE_JOBS
from barsmith.jobs import backfill, files, maintenance, redrive, reports
from barsmith.models import bad_ticks, bar_shapes, range_forecast, regimes
from barsmith.operators.exports import parse_lines, check_event_times
from barsmith.plans.catalog import discover_queries
from barsmith.session import session_builder
from barsmith.sinks.tables import TimePartitionedTable, write_snapshot
from barsmith.sources.datasets import read_with_table_schema
from barsmith.sources.feeds import FolderFeed
from barsmith.sources.line_files import read_lines
from barsmith.streaming import bar_jobs
from barsmith.streaming.job import JobSettings, request_job_stop
from barsmith.streaming.monitor import JobMonitor

# Commands that take input paths and an output folder, mapped to (job function, *input dataset names).
_FOLDER_JOBS = {
    "clean": (backfill.store_clean_ticks, "ticks"),
    "rejects": (backfill.store_rejects, "ticks"),
    "despike": (backfill.filter_spikes, "ticks"),
    "export": (files.export_bars, "exports"),
    "repair": (files.repair_bars, "exports", "ticks"),
    "redrive": (redrive.redrive, "ticks", "tick_corrections"),
    "stalls": (reports.report_stalls, "ticks"),
    "versions": (reports.store_bar_versions, "bar_messages"),
    "restore": (maintenance.restore_state, "state_changelog"),
    "rollup": (maintenance.store_rollup, "bar_history"),
}
_TRAINING_JOBS = {
    "train-bad-ticks": (bad_ticks.train_and_score, "ticks", "tick_labels"),
    "train-ranges": (range_forecast.train_and_forecast, "bar_history"),
    "train-shapes": (bar_shapes.cluster_shapes, "bar_history"),
    "train-regimes": (regimes.label_regimes, "bar_history"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession()
        or session_builder(f"barsmith {args.command}").getOrCreate(),
        args,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, configured by environment variables, until it is stopped or receives SIGTERM or SIGINT."""
    env = Environment(args.job, os.environ)
    job = LIVE_JOBS[args.job](spark, env)
    monitor = JobMonitor(
        spark, job.settings.job_id, env.monitor_folder(), env.monitor_drain_timeout()
    )
    with _on_stop_signal(job.request_stop), monitor:
        job.run()


def _stop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Request that a local or remote streaming job stop after its current micro-batch."""
    request_job_stop(spark, JobSettings(args.job_id, args.state_dir))


def _show_open_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the unpublished bars in a job's saved state."""
    bar_jobs.read_open_bars(spark, JobSettings(args.job_id, args.state_dir)).show(
        args.rows, truncate=False
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the streaming job's bars from a captured topic."""
    job = backfill.backfill_symbol_bars if args.by_symbol else backfill.backfill_bars
    job(
        FolderFeed(args.input, file_format=args.format).read(spark),
        args.output,
        args.window,
        args.grace,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge new records from a captured topic into a table of event-time bars."""
    maintenance.load_new_days(
        read_with_table_schema(spark, args.input, "ticks"),
        TimePartitionedTable(spark, args.table),
    )


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete bars past the retention period from a table and list its unused folders."""
    table = TimePartitionedTable(spark, args.table)
    maintenance.expire_bars(table, timedelta(hours=args.hours))
    print(*table.unused_folders(), sep="\n")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON-lines exports into a tick table."""
    files.ingest_files(spark, args.input, args.output)


def _check_event_times(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look for invalid event times in a folder of JSON-lines exports."""
    check_event_times(parse_lines(read_lines(spark, args.input)), args.fail).orderBy(
        "partition_id"
    ).show(args.rows)


def _run_folder_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = {dataset: getattr(args, dataset) for dataset in args.inputs}
    inputs = (
        (
            read_lines(spark, path)
            if dataset == "exports"
            else read_with_table_schema(spark, path, dataset)
        )
        for dataset, path in paths.items()
    )
    return args.job(*inputs, args.output)


def _run_training_job(spark: SparkSession, args: argparse.Namespace) -> None:
    write_snapshot(_run_folder_job(spark, args), f"{args.output}/result")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a data folder and write or show the result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_snapshot(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsmith", description="Open/high/low/close bars on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print where a result is shown"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str, **defaults
    ) -> argparse.ArgumentParser:
        description = defaults.get("job", handler).__doc__.replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler, **defaults)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    def parse_seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    add_command("stream", _run_stream).add_argument("job", choices=LIVE_JOBS)
    add_command("stop", _stop, "job_id").add_argument("--state-dir")
    add_command("open-bars", _show_open_bars, "job_id").add_argument("--state-dir")
    backfill_parser = add_command("backfill", _run_backfill, "input", "output")
    backfill_parser.add_argument(
        "--window", type=parse_seconds, default="60", help="in seconds (default: 60)"
    )
    backfill_parser.add_argument(
        "--grace", type=parse_seconds, default="0", help="in seconds (default: 0)"
    )
    backfill_parser.add_argument("--by-symbol", action="store_true")
    backfill_parser.add_argument(
        "--format", default="parquet", help="of the input (default: parquet)"
    )
    add_command("load", _run_load, "input", "table")
    add_command("expire", _run_expire, "table").add_argument(
        "--hours", type=float, default=24
    )
    add_command("ingest", _run_ingest, "input", "output")
    add_command("check-times", _check_event_times, "input").add_argument(
        "--fail", action="store_true", help="fail on any"
    )
    for handler, jobs in (
        (_run_folder_job, _FOLDER_JOBS),
        (_run_training_job, _TRAINING_JOBS),
    ):
        for name, (job, *inputs) in jobs.items():
            add_command(name, handler, *inputs, "output", job=job, inputs=inputs)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="a table to store the result in")
    return parser


@contextmanager
def _on_stop_signal(callback: Callable[[], None]) -> Iterator[None]:
    old_handlers = {
        signum: signal.signal(signum, lambda *_: callback())
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)
