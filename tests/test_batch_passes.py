"""Tests for how many times live jobs scan a micro-batch, and for their results on edge-case batches."""

from contextlib import nullcontext

import pytest

from barsmith.plans.live import queries as live
from barsmith.plans.plain_sql import plain_sql
from barsmith.session import cached
from barsmith.sinks.streams import FolderSink
from barsmith.sinks.tables import AppendTable
from barsmith.streaming import bar_jobs, partition_clocks, record_jobs
from barsmith.streaming.job import StreamJob
from barsmith.streaming.monitor import JobMonitor, read_job_log
from barsmith.streaming.reject_warnings import WARNINGS, warning_table
from tests.compare import assert_matches_sql
from tests.rows import Inbox, timestamp_at, write_tables

# Synthetic test data, including the invalid prices.
EDGE_CASE_PRICE_TEXTS = (
    "100",
    None,
    "1,5",
    "0",
    "120",
    " ",
    "NaN",
    "-1",
    "90",
    "",
    "101",
)
EDGE_CASE_SYMBOLS = ("HOT", None, "HOT", "", "HOT", None, "B")


def even_batch() -> list[tuple]:
    """Return four minutes of records distributed evenly across 20 symbols."""
    return [
        (
            n % 2,
            n,
            f"S{n % 20}",
            EDGE_CASE_PRICE_TEXTS[n % 11],
            timestamp_at(n),
            timestamp_at(n),
        )
        for n in range(240)
    ]


def hot_batch() -> list[tuple]:
    """Return a skewed ``even_batch`` in which every other record has the same hot symbol."""
    return [
        (partition, n, "HOT" if n % 2 else symbol, *rest)
        for partition, n, symbol, *rest in even_batch()
    ]


def make_edge_case_batches() -> list[list[tuple]]:
    """Return batches with null, empty and hot symbols, late ticks and duplicates, plus some with no usable records."""
    event_seconds = (5 * n - (150 if n % 13 == 0 else 0) for n in range(300))
    records = [
        (
            n % 2,
            n,
            EDGE_CASE_SYMBOLS[n % 7],
            EDGE_CASE_PRICE_TEXTS[n % 11],
            timestamp_at(second),
            timestamp_at(n),
        )
        for n, second in enumerate(event_seconds)
    ]
    blank_batch = [(0, 300, None, None, timestamp_at(1500), timestamp_at(300))]
    return [
        [],
        records[:113] + records[:113:3],
        [],
        records[113:] + records[113::3],
        blank_batch,
    ]


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path / "in")


@pytest.fixture
def odd_dir(tmp_path, inbox) -> str:
    """Deliver the edge-case batches to the inbox and return a data directory with the same records."""
    for batch in make_edge_case_batches():
        inbox.deliver(batch)
    return write_tables(
        tmp_path,
        ticks=[record for batch in make_edge_case_batches() for record in batch],
    )


@pytest.fixture
def records_read(tmp_path):
    """Return a function that runs a job and counts the records read by one query, including repeated reads."""

    def run_and_count(job: StreamJob, query_name: str) -> int:
        with JobMonitor(job.spark, job.settings.job_id, f"{tmp_path}/log"):
            job.run()
        events = read_job_log(job.spark, f"{tmp_path}/log").collect()
        return sum(
            event.record_count
            for event in events
            if (event.query_name, event.event) == (query_name, "batch")
        )

    return run_and_count


class TestWarnings:
    @pytest.fixture
    def job(self, spark, tmp_path, inbox, job_settings) -> StreamJob:
        sinks = FolderSink(f"{tmp_path}/bars"), FolderSink(f"{tmp_path}/dead")
        warnings = warning_table(spark, f"{tmp_path}/out")
        return bar_jobs.final_bars_job(
            spark, inbox.feed, *sinks, job_settings, warnings=warnings
        )

    def test_scans_batch_once_for_partitioning_and_once_for_run_detection(
        self, inbox, job, records_read
    ):
        inbox.deliver(even_batch())
        assert records_read(job, WARNINGS) == 2 * len(even_batch())

    def test_edge_case_batches_match_sql(self, any_session, tmp_path, odd_dir, job):
        job.run()
        warnings = warning_table(any_session, f"{tmp_path}/out").read()
        assert not warnings.isEmpty()
        assert_matches_sql(warnings, odd_dir, plain_sql(live.reject_warnings_stream))


class TestPartitionClocks:
    @pytest.fixture
    def job(self, spark, tmp_path, inbox, job_settings) -> StreamJob:
        outputs = AppendTable(spark, f"{tmp_path}/out"), FolderSink(f"{tmp_path}/dead")
        return partition_clocks.partition_clock_job(
            spark, inbox.feed, [0, 1], *outputs, job_settings
        )

    def test_scans_ticks_once_for_clocks_and_window_closes_and_once_for_bars(
        self, inbox, job, records_read, monkeypatch
    ):
        def cache_unless_ticks(df):
            """Skip caching for ticks so that every scan of them counts as records read."""
            return nullcontext(df) if "price" in df.columns else cached(df)

        monkeypatch.setattr(partition_clocks, "cached", cache_unless_ticks)
        inbox.deliver(even_batch())
        assert records_read(job, bar_jobs.BARS) == 2 * len(even_batch())

    def test_reads_feed_once_when_cached(self, inbox, job, records_read):
        inbox.deliver(even_batch())
        assert records_read(job, bar_jobs.BARS) == len(even_batch())

    def test_edge_case_batches_match_sql(self, any_session, tmp_path, odd_dir, job):
        job.run()
        bars = AppendTable(any_session, f"{tmp_path}/out").read()
        assert not bars.isEmpty()
        assert_matches_sql(bars, odd_dir, plain_sql(live.partition_clock_bars_stream))


class TestPriceJumps:
    @pytest.fixture
    def job(self, spark, tmp_path, inbox, job_settings) -> StreamJob:
        return record_jobs.price_jump_job(
            spark, inbox.feed, AppendTable(spark, f"{tmp_path}/out"), job_settings
        )

    @pytest.mark.parametrize(("batch", "passes"), [(even_batch, 2), (hot_batch, 3)])
    def test_scans_batch_twice_with_extra_scan_for_hot_symbol(
        self, inbox, job, records_read, batch, passes
    ):
        inbox.deliver(batch())
        assert records_read(job, "jumps") == passes * len(batch())

    def test_edge_case_batches_match_sql(self, any_session, tmp_path, odd_dir, job):
        job.run()
        jumps = AppendTable(any_session, f"{tmp_path}/out").read()
        assert not jumps.isEmpty()
        assert_matches_sql(jumps, odd_dir, plain_sql(live.price_jump_alerts_stream))
