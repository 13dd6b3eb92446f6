"""Queries that run a streaming job over a stored table and return the job's output.

When micro-batch order matters, the table is replayed in arrival order. Other jobs stream the table's files directly.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.folders import Folder, create_scratch_folder
from barsmith.functions.columns import BAR_KEY, PRICES
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import HOUR, MINUTE, window_index
from barsmith.operators.alerts import current_silences
from barsmith.operators.ticks import parse_symbol_ticks
from barsmith.sinks.streams import FolderSink
from barsmith.sinks.tables import AppendTable, SnapshotTable
from barsmith.sources.datasets import read_table
from barsmith.sources.feeds import Feed, create_table_feed
from barsmith.sources.replay import Replay
from barsmith.streaming import bar_jobs, record_jobs, table_jobs
from barsmith.streaming.exact_bars import Windowing
from barsmith.streaming.job import JobSettings
from barsmith.streaming.monitor import JobMonitor, read_job_log
from barsmith.streaming.partition_clocks import partition_clock_job
from barsmith.streaming.recovery import run_recovery_drill
from barsmith.streaming.reject_warnings import warning_table
from barsmith.streaming.table_jobs import LiveTable

_FILES_PER_CORE = 4


def _create_run(spark: SparkSession, name: str) -> tuple[JobSettings, Folder]:
    """Create settings that stop a job once its input is consumed, and a scratch folder for its state and outputs."""
    run_dir = create_scratch_folder(spark, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        JobSettings(
            run_dir.name, run_dir.path("state"), commit_interval=None, parallelism=cores
        ),
        run_dir,
    )


def _create_table_run(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Feed, JobSettings, Folder]:
    settings, run_dir = _create_run(spark, name)
    return (
        create_table_feed(data_dir, "ticks", _FILES_PER_CORE * settings.tasks(spark)),
        settings,
        run_dir,
    )


@contextmanager
def _create_replay_run(
    spark: SparkSession, data_dir: str, name: str, table: str = "ticks"
) -> Iterator[tuple[Feed, JobSettings, Folder]]:
    with Replay(read_table(spark, data_dir, table)) as replay:
        yield replay.release(), *_create_run(spark, name)


def _run_live_table(
    spark: SparkSession,
    table: LiveTable,
    feed: Feed,
    settings: JobSettings,
    run_dir: Folder,
) -> DataFrame:
    table.job(spark, feed, run_dir.path("table"), settings).run()
    return table.read(spark, run_dir.path("table"))


def final_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production job, which emits one text record per closed minute, aggregated across all symbols."""
    with _create_replay_run(spark, data_dir, "final-bars") as (feed, settings, run_dir):
        bar_sink = FolderSink(run_dir.path("bars"))
        bar_jobs.final_bars_job(
            spark, feed, bar_sink, FolderSink(run_dir.path("dead-letters")), settings
        ).run()
    return bar_sink.read(spark)


def reject_warnings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production job's warnings: each symbol's runs of rejected prices, and when valid prices resumed."""
    with _create_replay_run(spark, data_dir, "reject-warnings") as (
        feed,
        settings,
        run_dir,
    ):
        bar_sink = FolderSink(run_dir.path("bars"))
        dead_letter_sink = FolderSink(run_dir.path("dead-letters"))
        warnings = warning_table(spark, run_dir.path("warnings"))
        with JobMonitor(spark, settings.job_id, run_dir.path("log")):
            bar_jobs.final_bars_job(
                spark, feed, bar_sink, dead_letter_sink, settings, warnings=warnings
            ).run()
    return warnings.read()


def updating_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the simple job, which publishes every update, and return the latest record for each minute."""
    with _create_replay_run(spark, data_dir, "updating-bars") as (
        feed,
        settings,
        run_dir,
    ):
        update_sink = FolderSink(run_dir.path("updates"))
        bar_jobs.updating_bars_job(spark, feed, update_sink, settings).run()
    return (
        update_sink.read(spark)
        .groupBy("minute_key")
        .agg(F.max_by("bar_text", "tick_count").alias("bar_text"))
    )


def symbol_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-symbol production job, which emits final one-minute bars as typed rows."""
    with _create_replay_run(spark, data_dir, "symbol-bars") as (
        feed,
        settings,
        run_dir,
    ):
        bar_sink = FolderSink(run_dir.path("bars"))
        bar_jobs.symbol_bars_job(
            spark, feed, bar_sink, FolderSink(run_dir.path("dead-letters")), settings
        ).run()
    return bar_sink.read(spark)


def partition_clock_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the same closed per-symbol bars as ``symbol_bars_backfill``, tracking stream time per source partition."""
    ticks = parse_symbol_ticks(read_table(spark, data_dir, "ticks"), PriceRule.POSITIVE)
    partitions = [
        partition for (partition,) in ticks.select("partition_id").distinct().collect()
    ]
    with _create_replay_run(spark, data_dir, "partition-clocks") as (
        feed,
        settings,
        run_dir,
    ):
        bar_table = AppendTable(spark, run_dir.path("bars"))
        partition_clock_job(
            spark,
            feed,
            partitions,
            bar_table,
            FolderSink(run_dir.path("dead-letters")),
            settings,
        ).run()
    return bar_table.read()


def grace_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final per-symbol bars with a 30-second grace period for late ticks."""
    with _create_replay_run(spark, data_dir, "grace-bars") as (feed, settings, run_dir):
        bar_sink = FolderSink(run_dir.path("bars"))
        windowing = Windowing(grace=timedelta(seconds=30))
        bar_jobs.symbol_bars_job(
            spark, feed, bar_sink, None, settings, windowing, check_times=False
        ).run()
    return bar_sink.read(spark).drop("window_end")


def cascaded_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final 1-, 5- and 60-minute bars per symbol from the same ticks, so the timeframes are consistent."""
    with _create_replay_run(spark, data_dir, "cascaded-bars") as (
        feed,
        settings,
        run_dir,
    ):
        bar_sink = FolderSink(run_dir.path("bars"))
        windowing = Windowing(longer=(5 * MINUTE, HOUR))
        job = bar_jobs.symbol_bars_job(
            spark,
            feed,
            bar_sink,
            None,
            settings,
            windowing,
            PriceRule.FINITE,
            check_times=False,
        )
        job.run()
    frame_minutes = (
        window_index("window_end", MINUTE) - window_index("window_start", MINUTE)
    ).cast("int")
    return bar_sink.read(spark).select(
        "symbol",
        frame_minutes.alias("frame_minutes"),
        "window_start",
        *PRICES,
        "tick_count",
    )


def relaxed_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final per-symbol bars using Spark's watermark, trading exact late-data handling for throughput."""
    with _create_replay_run(spark, data_dir, "relaxed-bars") as (
        feed,
        settings,
        run_dir,
    ):
        bar_sink = FolderSink(run_dir.path("bars"))
        bar_jobs.relaxed_bars_job(spark, feed, bar_sink, settings).run()
    return bar_sink.read(spark).drop("window_end")


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records with a missing or blank value to the dead-letter sink and return its contents."""
    feed, settings, run_dir = _create_table_run(spark, data_dir, "dead-letters")
    dead_letter_sink = FolderSink(run_dir.path("dead-letters"))
    with JobMonitor(spark, settings.job_id, run_dir.path("log")):
        bar_jobs.dead_letter_job(spark, feed, dead_letter_sink, settings).run()
    return dead_letter_sink.read(spark)


def final_bars_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both outputs of the production job after a crash and a rescale; they match an uninterrupted run."""
    return run_recovery_drill(read_table(spark, data_dir, "ticks"))


def job_progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production job's start, batch, stop and error events, with throughput and state size metrics."""
    with _create_replay_run(spark, data_dir, "monitored-bars") as (
        feed,
        settings,
        run_dir,
    ):
        bar_sink = FolderSink(run_dir.path("bars"))
        dead_letter_sink = FolderSink(run_dir.path("dead-letters"))
        with JobMonitor(spark, settings.job_id, run_dir.path("log")):
            bar_jobs.final_bars_job(
                spark, feed, bar_sink, dead_letter_sink, settings
            ).run()
    return read_job_log(spark, run_dir.path("log"))


def open_bars_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each symbol's stream time and unpublished bar from the per-symbol job's saved state."""
    with _create_replay_run(spark, data_dir, "open-bars") as (feed, settings, run_dir):
        bar_jobs.symbol_bars_job(
            spark,
            feed,
            FolderSink(run_dir.path("bars")),
            None,
            settings,
            check_times=False,
        ).run()
    return bar_jobs.read_open_bars(spark, settings).drop("window_end")


def resume_from_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build final per-symbol bars, bootstrapping the open bars from another job's state changelog."""
    with _create_replay_run(spark, data_dir, "takeover") as (feed, settings, run_dir):
        bar_sink = FolderSink(run_dir.path("bars"))
        unreadable_state = SnapshotTable(spark, run_dir.path("unreadable-state"))
        bar_jobs.takeover_job(
            read_table(spark, data_dir, "state_changelog"),
            feed,
            bar_sink,
            unreadable_state,
            settings,
        ).run()
    return bar_sink.read(spark).select(*BAR_KEY, *PRICES)


def resume_from_offsets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the committed offsets of consumer group ``final-bars`` and return the remaining records."""
    feed, settings, run_dir = _create_table_run(spark, data_dir, "resumed-reader")
    record_table = AppendTable(spark, run_dir.path("records"))
    offset_table = SnapshotTable(spark, run_dir.path("positions"))
    commits = read_table(spark, data_dir, "offset_commits")
    record_jobs.resume_reader_job(
        commits, "final-bars", feed, record_table, offset_table, settings
    ).run()
    return record_table.read()


def bar_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into a per-symbol bar table, no matter how late its ticks are."""
    with _create_replay_run(spark, data_dir, "bar-upsert") as run:
        return _run_live_table(spark, table_jobs.minute_bars(), *run)


def bar_topic_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bar topic's inserts, updates and deletes into the bar history."""
    with _create_replay_run(spark, data_dir, "topic-merge", "bar_messages") as (
        feed,
        settings,
        run_dir,
    ):
        bars_path = run_dir.path("bars")
        quarantine = AppendTable(spark, run_dir.path("quarantine"))
        table_jobs.topic_merge_job(
            read_table(spark, data_dir, "bar_history"),
            feed,
            bars_path,
            quarantine,
            settings,
        ).run()
    return table_jobs.read_merged_bars(spark, bars_path)


def sliding_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-symbol bars over five-minute windows that slide by one minute."""
    return _run_live_table(
        spark,
        table_jobs.sliding_bars(),
        *_create_table_run(spark, data_dir, "sliding-bars"),
    )


def session_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per symbol and session window; an inactivity gap of more than five minutes ends a session."""
    return _run_live_table(
        spark,
        table_jobs.session_bars(),
        *_create_table_run(spark, data_dir, "session-bars"),
    )


def ticker_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last price, and its open, high and low over its latest 24 hours."""
    feed, settings, run_dir = _create_table_run(spark, data_dir, "ticker-board")
    table_jobs.ticker_board_job(spark, feed, run_dir.path("board"), settings).run()
    return table_jobs.read_board(spark, run_dir.path("board"))


def routing_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-letter, unparseable, non-positive and valid records per partition and hour."""
    return _run_live_table(
        spark,
        table_jobs.route_counts(),
        *_create_table_run(spark, data_dir, "routing-counts"),
    )


def resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by dropping records that a producer resent within ten minutes."""
    with _create_replay_run(spark, data_dir, "resend-filter") as (
        feed,
        settings,
        run_dir,
    ):
        record_table = AppendTable(spark, run_dir.path("records"))
        record_jobs.resend_filter_job(spark, feed, record_table, settings).run()
    return record_table.read()


def silence_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each period in which a symbol was inactive for more than five minutes, and when it resumed."""
    with _create_replay_run(spark, data_dir, "silence-alerts") as (
        feed,
        settings,
        run_dir,
    ):
        alert_table = AppendTable(spark, run_dir.path("alerts"))
        record_jobs.silence_alerts_job(spark, feed, alert_table, settings).run()
    return current_silences(alert_table.read())


def price_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticks that deviate by more than 5% from the close of their symbol's previous bar."""
    with _create_replay_run(spark, data_dir, "price-jumps") as (
        feed,
        settings,
        run_dir,
    ):
        alert_table = AppendTable(spark, run_dir.path("alerts"))
        record_jobs.price_jump_job(spark, feed, alert_table, settings).run()
    return alert_table.read()
