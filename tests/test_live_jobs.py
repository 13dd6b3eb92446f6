"""Tests for streaming jobs: crash recovery, incremental output, state eviction and shutdown."""

import logging
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barsmith.functions.prices import PriceRule
from barsmith.functions.times import HOUR, MINUTE
from barsmith.operators.alerts import current_silences
from barsmith.plans.live import queries as live
from barsmith.plans.plain_sql import plain_sql
from barsmith.session import session_settings
from barsmith.sinks import tables
from barsmith.sinks.streams import FolderSink
from barsmith.sinks.tables import AppendTable, CheckpointMismatchError, SnapshotTable
from barsmith.sources.datasets import read_table
from barsmith.streaming import bar_jobs, record_jobs, reject_warnings, table_jobs
from barsmith.streaming.exact_bars import Windowing
from barsmith.streaming.job import StreamJob, request_job_stop
from barsmith.streaming.monitor import JobMonitor, read_job_log
from barsmith.streaming.partition_clocks import partition_clock_job
from barsmith.streaming.recovery import run_recovery_drill
from barsmith.streaming.reject_warnings import warning_table
from tests.compare import (
    to_sorted_rows,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    select,
)
from tests.rows import (
    BASE_TIME,
    Inbox,
    make_tick_records,
    timestamp_at,
    read_in_arrival_order,
    delete_last_commits,
)

# (job, table reader, reference query) for each job that incrementally maintains a table.
TABLE_JOBS = [
    (
        table_jobs.minute_bars().job,
        table_jobs.minute_bars().read,
        live.bar_upsert_stream,
    ),
    (
        table_jobs.sliding_bars().job,
        table_jobs.sliding_bars().read,
        live.sliding_bars_stream,
    ),
    (
        table_jobs.session_bars().job,
        table_jobs.session_bars().read,
        live.session_bars_stream,
    ),
    (
        table_jobs.route_counts().job,
        table_jobs.route_counts().read,
        live.routing_counts_stream,
    ),
    (table_jobs.ticker_board_job, table_jobs.read_board, live.ticker_board_stream),
]


def make_received_records(*records: tuple[float, str, str]) -> list[tuple]:
    """Build tick records from (arrival second, symbol, price text) tuples, all with the same event time."""
    return [
        (0, int(second), symbol, text, timestamp_at(0), timestamp_at(second))
        for second, symbol, text in records
    ]


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path / "in")


class TestCrashAndRestart:
    """A job that crashes after a third of its input and restarts must match the output of an uninterrupted run."""

    @pytest.fixture
    def interrupted(self, awkward_dir, tmp_path, job_settings, monkeypatch):
        def run_with_restart(
            make_job, table: str = "ticks", shuffled: bool = False
        ) -> None:
            records = read_in_arrival_order(awkward_dir, table)
            inbox = Inbox(tmp_path / "in", table)
            if shuffled:
                monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
                records = records.take(
                    random.Random(2).sample(range(len(records)), len(records))
                )
            inbox.deliver(records[: len(records) // 3])
            make_job(inbox.feed, job_settings).run()
            delete_last_commits(job_settings)
            inbox.deliver(records[len(records) // 3 :])
            make_job(inbox.feed, replace(job_settings, parallelism=2)).run()

        return run_with_restart

    @pytest.fixture
    def assert_like(self, awkward_dir):
        def assert_matches_query(actual_df, query) -> None:
            expected = (
                connect_duckdb(awkward_dir).sql(plain_sql(query)).to_arrow_table()
            )
            assert len(expected) > 0
            assert_same_rows(actual_df.select(*expected.column_names), expected)

        return assert_matches_query

    def test_symbol_bars(self, spark, out, job_settings, interrupted, assert_like):
        bar_sink = FolderSink(f"{out}/bars")
        dlq_sink = FolderSink(f"{out}/dead")
        interrupted(
            lambda feed, settings: bar_jobs.symbol_bars_job(
                spark, feed, bar_sink, dlq_sink, settings
            )
        )
        assert_like(bar_sink.read(spark), live.symbol_bars_stream)
        assert_like(dlq_sink.read(spark), live.dead_letter_stream)
        mtimes = {
            path: path.stat().st_mtime_ns
            for path in Path(job_settings.state_dir).rglob("*.changelog")
        }
        assert_like(bar_jobs.read_open_bars(spark, job_settings), live.open_bars_state)
        assert mtimes == {
            path: path.stat().st_mtime_ns
            for path in Path(job_settings.state_dir).rglob("*.changelog")
        }

    @pytest.mark.parametrize(
        ("query", "options"),
        [
            (live.grace_bars_stream, [Windowing(grace=timedelta(seconds=30))]),
            (
                live.cascaded_bars_stream,
                [Windowing(longer=(5 * MINUTE, HOUR)), PriceRule.FINITE],
            ),
        ],
    )
    def test_grace_and_cascaded_windows(
        self, spark, out, interrupted, assert_like, query, options
    ):
        bar_sink = FolderSink(out)
        interrupted(
            lambda feed, settings: bar_jobs.symbol_bars_job(
                spark, feed, bar_sink, None, settings, *options
            )
        )
        frame_minutes = F.expr(
            "(unix_seconds(window_end) - unix_seconds(window_start)) div 60"
        )
        assert_like(
            bar_sink.read(spark).withColumn("frame_minutes", frame_minutes), query
        )

    def test_updating_bars(self, spark, out, interrupted, assert_like):
        interrupted(
            lambda feed, settings: bar_jobs.updating_bars_job(
                spark, feed, FolderSink(out), settings
            )
        )
        latest_text = F.max_by("bar_text", "tick_count").alias("bar_text")
        assert_like(
            FolderSink(out).read(spark).groupBy("minute_key").agg(latest_text),
            live.updating_bars_stream,
        )

    def test_resume_from_state_changelog(
        self, spark, out, awkward_dir, interrupted, assert_like
    ):
        changelog_df = read_table(spark, awkward_dir, "state_changelog")
        bar_sink = FolderSink(f"{out}/bars")
        lost_table = SnapshotTable(spark, f"{out}/lost")
        interrupted(
            lambda feed, settings: bar_jobs.takeover_job(
                changelog_df, feed, bar_sink, lost_table, settings
            )
        )
        assert_like(bar_sink.read(spark), live.resume_from_state_stream)
        assert lost_table.read().count() > 0

    @pytest.mark.parametrize(("job", "read", "query"), TABLE_JOBS)
    @pytest.mark.parametrize(
        "shuffled", [False, True], ids=["in order", "shuffled and compacted"]
    )
    def test_table_jobs(
        self, spark, out, interrupted, assert_like, job, read, query, shuffled
    ):
        interrupted(
            lambda feed, settings: job(spark, feed, out, settings), shuffled=shuffled
        )
        assert_like(read(spark, out), query)

    def test_per_partition_watermarks(self, spark, out, interrupted, assert_like):
        def make_job(feed, settings):
            bar_table = AppendTable(spark, f"{out}/bars")
            dlq_sink = FolderSink(f"{out}/dead")
            return partition_clock_job(
                spark, feed, [0, 1, 40], bar_table, dlq_sink, settings
            )

        interrupted(make_job)
        assert_like(
            AppendTable(spark, f"{out}/bars").read(), live.partition_clock_bars_stream
        )
        assert_like(FolderSink(f"{out}/dead").read(spark), live.dead_letter_stream)

    def test_reject_warnings(self, spark, out, interrupted, assert_like):
        bar_sink = FolderSink(f"{out}/bars")
        dlq_sink = FolderSink(f"{out}/dead")

        def make_job(feed, settings):
            warnings = warning_table(spark, f"{out}/warnings")
            return bar_jobs.final_bars_job(
                spark, feed, bar_sink, dlq_sink, settings, warnings=warnings
            )

        interrupted(make_job)
        assert_like(
            warning_table(spark, f"{out}/warnings").read(), live.reject_warnings_stream
        )
        assert_like(bar_sink.read(spark), live.final_bars_stream)

    def test_topic_merge(self, spark, out, awkward_dir, interrupted, assert_like):
        def make_outputs():
            return f"{out}/bars", AppendTable(spark, f"{out}/quarantine")

        history_df = read_table(spark, awkward_dir, "bar_history")
        interrupted(
            lambda feed, settings: table_jobs.topic_merge_job(
                history_df, feed, *make_outputs(), settings
            ),
            "bar_messages",
        )
        bars_path, quarantine = make_outputs()
        assert_like(
            table_jobs.read_merged_bars(spark, bars_path), live.bar_topic_merge_stream
        )
        invalid_sql = """
            SELECT log_offset, if(window_start IS NULL, 'bad_key', 'unreadable_text')
            FROM parsed_messages
            WHERE window_start IS NULL OR bar_text IS NOT NULL AND prices IS NULL"""
        assert_same_rows(
            quarantine.read().select("log_offset", "reason"),
            select(awkward_dir, invalid_sql),
        )

    @pytest.mark.parametrize(
        ("job", "query", "view"),
        [
            (record_jobs.resend_filter_job, live.resend_dedup_stream, lambda df: df),
            (record_jobs.price_jump_job, live.price_jump_alerts_stream, lambda df: df),
            (
                record_jobs.silence_alerts_job,
                live.silence_alerts_stream,
                current_silences,
            ),
        ],
    )
    def test_record_jobs(self, spark, out, interrupted, assert_like, job, query, view):
        interrupted(
            lambda feed, settings: job(spark, feed, AppendTable(spark, out), settings)
        )
        assert_like(view(AppendTable(spark, out).read()), query)

    def test_resume_from_committed_offsets(
        self, spark, out, awkward_dir, job_settings, interrupted, assert_like
    ):
        commits_df = read_table(spark, awkward_dir, "offset_commits")
        feeds = []

        def make_outputs():
            return AppendTable(spark, f"{out}/records"), SnapshotTable(
                spark, f"{out}/positions"
            )

        def make_job(feed, settings):
            feeds.append(feed)
            return record_jobs.resume_reader_job(
                commits_df, "final-bars", feed, *make_outputs(), settings
            )

        interrupted(make_job)
        make_job(feeds[0], replace(job_settings, job_id="successor")).run()
        record_table, offset_table = make_outputs()
        assert_like(record_table.read(), live.resume_from_offsets_stream)
        next_offsets = dict(
            to_sorted_rows(offset_table.read().select("partition_id", "next_offset"))
        )
        max_offsets = select(
            awkward_dir, "SELECT partition_id, max(log_offset) FROM ticks GROUP BY 1"
        )
        assert all(
            next_offsets[partition] > max_offset
            for partition, max_offset in max_offsets
        )


@pytest.mark.parametrize(("job", "read", "query"), TABLE_JOBS)
def test_small_batch_does_not_rewrite_table(
    spark, awkward_dir, tmp_path, inbox, out, job_settings, job, read, query
):
    def list_parquet_files() -> set[Path]:
        return {
            path
            for folder in (out, job_settings.state_dir)
            for path in Path(folder).rglob("*.parquet")
        }

    records = read_in_arrival_order(awkward_dir)
    inbox.deliver(records)
    job(spark, inbox.feed, out, job_settings).run()
    old_files = list_parquet_files()
    first_ts = records["received_at"][0].as_py()
    last_ts = records["received_at"][-1].as_py()
    inbox.deliver(
        [
            (0, 1, "HOT", "100", last_ts, last_ts),
            (0, 2, "HOT", "100", first_ts, last_ts),
        ]
    )
    job(spark, inbox.feed, out, job_settings).run()
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows for path in list_parquet_files() - old_files
        )
        <= 10
    )


@pytest.mark.parametrize(
    "job",
    [
        table_jobs.minute_bars().job,
        lambda spark, feed, out, settings: bar_jobs.dead_letter_job(
            spark, feed, FolderSink(out), settings
        ),
    ],
    ids=["table", "folder"],
)
def test_new_checkpoint_with_existing_output_fails(
    spark, inbox, out, tmp_path, job_settings, job
):
    inbox.deliver(make_tick_records([(0, "1"), (1, None)]))
    job(spark, inbox.feed, out, job_settings).run()
    with pytest.raises(
        (CheckpointMismatchError, StreamingQueryException), match="another checkpoint"
    ):
        job(
            spark,
            inbox.feed,
            out,
            replace(job_settings, state_dir=str(tmp_path / "new-state")),
        ).run()


def test_recovery_drill_changes_task_count(spark, small_dir, out):
    result_df = run_recovery_drill(
        read_table(spark, small_dir, "ticks"), log_folder=out
    )
    assert_matches_sql(result_df, small_dir, plain_sql(live.final_bars_restart))
    batches_df = (
        read_job_log(spark, out)
        .where("query_name = 'bars' AND event = 'batch'")
        .orderBy("event_no")
    )
    # The replayed batch runs no tasks because the sink has already committed it.
    assert [(row.batch_id, row.stretch_count) for row in batches_df.collect()] == [
        (0, 4),
        (0, 0),
        (1, 4),
        (2, 2),
    ]


def test_job_log_accounts_for_every_record(spark, small_dir, caplog):
    caplog.set_level(logging.INFO, "barsmith")
    events_df = live.job_progress_monitor(spark, small_dir)
    totals_df = events_df.agg(
        *map(F.sum, ("record_count", "unparseable_count", "non_positive_count"))
    )
    counts = "count_if(price > 0 OR is_blank), count_if(price IS NULL AND NOT is_blank), count_if(price <= 0)"
    assert to_sorted_rows(totals_df) == select(
        small_dir, f"SELECT {counts} FROM parsed_ticks"
    )
    assert to_sorted_rows(events_df.groupBy("event").count()) == [
        ("batch", 6),
        ("started", 2),
        ("stopped", 2),
    ]
    assert all(
        msg in caplog.text
        for msg in (
            "source FolderFeed",
            "outputs [FolderSink",
            "state folder",
            "dropped",
        )
    )


def test_warning_is_emitted_immediately_and_resolved_by_valid_price(
    spark, inbox, out, job_settings
):
    sinks = (FolderSink(f"{out}/bars"), FolderSink(f"{out}/dead"))
    warnings = warning_table(spark, f"{out}/warnings")
    batches = [(0, None, "1"), (1, None, "1,5"), (2, "B", "1")], [
        (3, None, " "),
        (4, None, "0"),
        (5, None, "NaN"),
    ]
    for records, expected in zip(
        batches, [(1, 1, 0, None), (1, 1, 1, timestamp_at(5).timestamp())], strict=True
    ):
        inbox.deliver(make_received_records(*records))
        bar_jobs.final_bars_job(
            spark, inbox.feed, *sinks, job_settings, warnings=warnings
        ).run()
        columns = (
            "log_offset",
            "unparseable_count",
            "non_positive_count",
            F.unix_seconds("recovered_at"),
        )
        assert to_sorted_rows(warnings.read().select(*columns)) == [expected]


@pytest.mark.parametrize(
    ("task_rows", "task_count"),
    [(1000, 3), (16, 5)],
    ids=["small batch", "large batch"],
)
def test_warnings_are_computed_in_parallel_while_bars_use_one_state_partition(
    cramped, inbox, out, job_settings, monkeypatch, task_rows, task_count
):
    partition_ids = set()
    find_runs = reject_warnings._runs

    def find_runs_spy(*args):
        runs_df = find_runs(*args)
        partition_ids.update(runs_df.select(F.spark_partition_id()).collect())
        return runs_df

    monkeypatch.setattr(reject_warnings, "_runs", find_runs_spy)
    monkeypatch.setattr(reject_warnings, "TASK_ROWS", task_rows)
    inbox.deliver(
        make_received_records(
            *(
                (second, f"S{second % 40}", "0" if second < 40 else "1")
                for second in range(80)
            )
        )
    )
    sinks = (FolderSink(f"{out}/bars"), FolderSink(f"{out}/dead"))
    warnings = warning_table(cramped, f"{out}/warnings")
    bar_jobs.final_bars_job(
        cramped, inbox.feed, *sinks, job_settings, warnings=warnings
    ).run()
    assert (len(partition_ids), warnings.read().count()) == (task_count, 40)
    metadata_df = cramped.read.format("state-metadata").load(
        job_settings.state_path(cramped, bar_jobs.BARS)
    )
    assert to_sorted_rows(metadata_df.select("numPartitions")) == [(1,)]


def test_replay_supports_files_with_multiple_splits(spark, medium_dir):
    small_split_conf = {
        "parquet.block.size": "50000",
        "spark.sql.files.maxPartitionBytes": "50000",
    }
    with session_settings(spark, small_split_conf):
        assert_matches_sql(
            live.grace_bars_stream(spark, medium_dir),
            medium_dir,
            plain_sql(live.grace_bars_stream),
        )


def test_relaxed_bars_are_written_once_and_evicted_from_state(
    spark, inbox, out, job_settings
):
    inbox.deliver(make_tick_records([(10, "1"), (70, "2")]))
    bar_jobs.relaxed_bars_job(spark, inbox.feed, FolderSink(out), job_settings).run()
    delete_last_commits(job_settings)
    inbox.deliver(make_tick_records([(80, "3"), (20, "9"), (120, "4")], first_offset=2))
    bar_jobs.relaxed_bars_job(spark, inbox.feed, FolderSink(out), job_settings).run()
    assert to_sorted_rows(
        FolderSink(out).read(spark).select("open_price", "close_price")
    ) == [(1.0, 1.0), (2.0, 3.0)]
    assert (
        spark.read.format("statestore")
        .load(job_settings.state_path(spark, bar_jobs.BARS))
        .count()
        == 1
    )


def test_silence_alert_is_emitted_while_inactive_and_resolved_on_resume(
    spark, inbox, out, job_settings
):
    alerts = AppendTable(spark, out)
    for records, resumed_at in (
        ([(0, "A", "1"), (301, "B", "1")], None),
        ([(400, "A", "1")], timestamp_at(400).timestamp()),
    ):
        inbox.deliver(make_received_records(*records))
        record_jobs.silence_alerts_job(spark, inbox.feed, alerts, job_settings).run()
        silences_df = current_silences(alerts.read()).select(
            "symbol", F.unix_seconds("resumed_at")
        )
        assert to_sorted_rows(silences_df) == [("A", resumed_at)]


def test_resend_filter_evicts_expired_records(spark, inbox, out, job_settings):
    inbox.deliver(make_received_records((0, "A", "1"), (1, "B", "1"), (601, "C", "1")))
    record_jobs.resend_filter_job(
        spark, inbox.feed, AppendTable(spark, out), job_settings
    ).run()
    state_df = SnapshotTable(
        spark, job_settings.state_path(spark, "recent-records")
    ).read()
    assert to_sorted_rows(state_df.select("symbol")) == [("B",), ("C",)]


def test_resend_filter_deduplicates_each_burst_with_null_key_and_value(
    spark, inbox, out, job_settings
):
    inbox.deliver(
        make_received_records(
            *((second, None, None) for second in (*range(2000), *range(2600, 4000)))
        )
    )
    record_jobs.resend_filter_job(
        spark, inbox.feed, AppendTable(spark, out), job_settings
    ).run()
    assert to_sorted_rows(AppendTable(spark, out).read().select("log_offset")) == [
        (0,),
        (2600,),
    ]


@pytest.mark.parametrize("job", [bar_jobs.final_bars_job, bar_jobs.symbol_bars_job])
def test_invalid_event_time_fails_job_and_raises_alert(
    spark, inbox, out, job_settings, job
):
    inbox.deliver(
        make_tick_records(
            [(0, None), (-BASE_TIME.timestamp() - 0.001, "-1")], symbol=None
        )
    )
    settings = replace(job_settings, commit_interval=timedelta(seconds=1))
    dlq_sink = FolderSink(f"{out}/dead")
    with pytest.raises(StreamingQueryException, match="offset 1"), JobMonitor(
        spark, settings.job_id, f"{out}/log"
    ):
        job(spark, inbox.feed, FolderSink(f"{out}/bars"), dlq_sink, settings).run()
    assert spark.streams.active == []
    assert spark.read.schema(inbox.feed.schema).parquet(dlq_sink.path).isEmpty()
    alerts = read_job_log(spark, f"{out}/log").where("alert = 'job_failed'").collect()
    assert any("invalid event time" in alert.error for alert in alerts)


@pytest.mark.parametrize(
    "stop",
    [StreamJob.request_stop, lambda job: request_job_stop(job.spark, job.settings)],
)
def test_running_job_writes_output_logs_progress_and_stops_on_request(
    spark, inbox, out, job_settings, caplog, stop
):
    settings = replace(job_settings, commit_interval=timedelta(milliseconds=200))
    bar_sink = FolderSink(f"{out}/bars")
    dlq_sink = FolderSink(f"{out}/dead")
    job = bar_jobs.final_bars_job(spark, inbox.feed, bar_sink, dlq_sink, settings)
    commits = [
        Path(settings.state_path(spark, name), "commits/0")
        for name in (bar_jobs.BARS, bar_jobs.DEAD_LETTERS)
    ]
    caplog.set_level(logging.INFO, "barsmith")
    # A stop request made before startup targets a previous run and must be ignored.
    request_job_stop(spark, settings)

    with JobMonitor(spark, settings.job_id, f"{out}/log"), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(job.run)
        deadline = time.monotonic() + 120
        inbox.deliver(make_tick_records([(0, "1"), (1, ""), (60, "2")]))
        while not (
            all(path.exists() for path in commits)
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.1)
        stop(job)
        future.result(timeout=settings.stop_timeout.total_seconds())

    assert (
        bar_sink.read(spark).count(),
        dlq_sink.read(spark).count(),
        spark.streams.active,
    ) == (1, 1, [])
    assert "RUNNING -> STOPPING" in caplog.text
    events_df = read_job_log(spark, f"{out}/log").select(
        "query_name", "event", "record_count", "state_rows"
    )
    assert to_sorted_rows(events_df) == [
        ("bars", "batch", 2, 1),
        ("bars", "started", None, None),
        ("bars", "stopped", None, None),
        ("dead-letters", "batch", 1, 0),
        ("dead-letters", "started", None, None),
        ("dead-letters", "stopped", None, None),
    ]
