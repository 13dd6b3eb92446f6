"""Registry of streaming job builders, keyed by job name. Each builds its job from an ``Environment``."""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from barsmith.cli.environment import Environment
from barsmith.sinks.tables import AppendTable, SnapshotTable
from barsmith.sources.datasets import read_with_table_schema
from barsmith.streaming import bar_jobs, record_jobs, table_jobs
from barsmith.streaming.job import StreamJob
from barsmith.streaming.partition_clocks import partition_clock_job
from barsmith.streaming.reject_warnings import warning_table

JobBuilder = Callable[[SparkSession, Environment], StreamJob]


def _build_final_bars_job(spark: SparkSession, env: Environment) -> StreamJob:
    settings = env.settings()
    warnings = warning_table(
        spark,
        env.variables.get("WARNINGS_DIR")
        or settings.state_path(spark, "warning-table"),
    )
    sinks = env.output(), env.dead_letters()
    return bar_jobs.final_bars_job(
        spark, env.feed(), *sinks, settings, env.windowing(), warnings
    )


def _build_symbol_bars_job(spark: SparkSession, env: Environment) -> StreamJob:
    sinks = env.output(), env.dead_letters()
    return bar_jobs.symbol_bars_job(
        spark, env.feed(), *sinks, env.settings(), env.windowing()
    )


def _build_partition_bars_job(spark: SparkSession, env: Environment) -> StreamJob:
    partitions = [
        int(partition_id)
        for partition_id in env.required("SOURCE_PARTITIONS").split(",")
    ]
    bars_table = AppendTable(spark, env.required("OUTPUT_DIR"))
    return partition_clock_job(
        spark, env.feed(), partitions, bars_table, env.dead_letters(), env.settings()
    )


def _make_windowed_job_builder(factory: Callable[..., StreamJob]) -> JobBuilder:
    return lambda spark, env: factory(
        spark, env.feed(), env.output(), env.settings(), env.windowing()
    )


def _make_output_dir_job_builder(factory: Callable[..., StreamJob]) -> JobBuilder:
    return lambda spark, env: factory(
        spark, env.feed(), env.required("OUTPUT_DIR"), env.settings()
    )


def _make_append_job_builder(factory: Callable[..., StreamJob]) -> JobBuilder:
    return lambda spark, env: factory(
        spark,
        env.feed(),
        AppendTable(spark, env.required("OUTPUT_DIR")),
        env.settings(),
    )


def _build_takeover_job(spark: SparkSession, env: Environment) -> StreamJob:
    changelog = read_with_table_schema(
        spark, env.required("STATE_LOG_DIR"), "state_changelog"
    )
    quarantine = SnapshotTable(spark, env.required("QUARANTINE_DIR"))
    return bar_jobs.takeover_job(
        changelog, env.feed(), env.output(), quarantine, env.settings()
    )


def _build_resume_reader_job(spark: SparkSession, env: Environment) -> StreamJob:
    commits = read_with_table_schema(
        spark, env.required("COMMITS_DIR"), "offset_commits"
    )
    group_id = env.required("READER_GROUP")
    output_table = AppendTable(spark, env.required("OUTPUT_DIR"))
    positions_table = SnapshotTable(spark, env.required("POSITIONS_DIR"))
    return record_jobs.resume_reader_job(
        commits, group_id, env.feed(), output_table, positions_table, env.settings()
    )


def _build_topic_merge_job(spark: SparkSession, env: Environment) -> StreamJob:
    history = read_with_table_schema(spark, env.required("HISTORY_DIR"), "bar_history")
    table_path = env.required("OUTPUT_DIR")
    quarantine = AppendTable(spark, env.required("QUARANTINE_DIR"))
    return table_jobs.topic_merge_job(
        history, env.folder_feed("bar_messages"), table_path, quarantine, env.settings()
    )


LIVE_JOBS: Mapping[str, JobBuilder] = {
    "final-bars": _build_final_bars_job,
    "symbol-bars": _build_symbol_bars_job,
    "partition-bars": _build_partition_bars_job,
    "live-bars": _make_windowed_job_builder(bar_jobs.updating_bars_job),
    "relaxed-bars": _make_windowed_job_builder(bar_jobs.relaxed_bars_job),
    "takeover": _build_takeover_job,
    "dead-letters": lambda spark, env: bar_jobs.dead_letter_job(
        spark, env.feed(), env.dead_letters(), env.settings()
    ),
    "bar-table": _make_output_dir_job_builder(table_jobs.minute_bars().job),
    "sliding-bars": _make_output_dir_job_builder(table_jobs.sliding_bars().job),
    "session-bars": _make_output_dir_job_builder(table_jobs.session_bars().job),
    "routing-counts": _make_output_dir_job_builder(table_jobs.route_counts().job),
    "ticker-board": _make_output_dir_job_builder(table_jobs.ticker_board_job),
    "topic-merge": _build_topic_merge_job,
    "resend-filter": _make_append_job_builder(record_jobs.resend_filter_job),
    "silence-alerts": _make_append_job_builder(record_jobs.silence_alerts_job),
    "price-jumps": _make_append_job_builder(record_jobs.price_jump_job),
    "resume-reader": _build_resume_reader_job,
}
