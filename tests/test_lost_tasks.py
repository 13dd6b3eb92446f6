"""Tests that job output is unchanged when tasks fail mid-partition and are retried, as on executor loss."""

from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs.backfill import backfill_bars
from barsmith.plans.live import queries as live
from barsmith.plans.plain_sql import plain_sql
from barsmith.plans.topic import queries as topic
from barsmith.sinks.streams import FolderSink
from barsmith.sources.datasets import read_table
from barsmith.sources.feeds import Feed
from barsmith.streaming.bar_jobs import symbol_bars_job
from barsmith.streaming.table_jobs import minute_bars
from tests.compare import assert_matches_sql
from tests.rows import Inbox, read_in_arrival_order


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 10 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@dataclass
class FailOnceFeed:
    feed: Feed

    def stream(self, spark: SparkSession) -> DataFrame:
        return inject_task_failure(self.feed.stream(spark))

    def interleave(self, records_df: DataFrame) -> DataFrame:
        return self.feed.interleave(records_df)


def make_two_batch_feed(data_dir: str, input_dir) -> FailOnceFeed:
    records = read_in_arrival_order(data_dir)
    inbox = Inbox(input_dir)
    inbox.deliver(records[:1000])
    inbox.deliver(records[1000:])
    return FailOnceFeed(inbox.feed)


def test_backfill(cramped, awkward_dir, tmp_path):
    bars_df = backfill_bars(
        inject_task_failure(read_table(cramped, awkward_dir, "ticks")), str(tmp_path)
    )
    assert_matches_sql(bars_df, awkward_dir, plain_sql(topic.final_bars_backfill))


def test_published_bars_and_dead_letters(cramped, awkward_dir, tmp_path, job_settings):
    bar_sink = FolderSink(str(tmp_path / "bars"))
    dlq_sink = FolderSink(str(tmp_path / "dead"))
    symbol_bars_job(
        cramped,
        make_two_batch_feed(awkward_dir, tmp_path / "in"),
        bar_sink,
        dlq_sink,
        job_settings,
    ).run()
    assert_matches_sql(
        bar_sink.read(cramped), awkward_dir, plain_sql(live.symbol_bars_stream)
    )
    assert_matches_sql(
        dlq_sink.read(cramped), awkward_dir, plain_sql(live.dead_letter_stream)
    )


def test_upserted_table(cramped, awkward_dir, tmp_path, job_settings):
    minute_bars().job(
        cramped,
        make_two_batch_feed(awkward_dir, tmp_path / "in"),
        f"{tmp_path}/bars",
        job_settings,
    ).run()
    bars_df = minute_bars().read(cramped, f"{tmp_path}/bars")
    assert_matches_sql(bars_df, awkward_dir, plain_sql(live.bar_upsert_stream))
