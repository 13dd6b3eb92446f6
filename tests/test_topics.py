"""End-to-end tests of the production topic-to-topic job, using a fake Kafka connector."""

import time

import pytest
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER
from barsmith.sinks.streams import TopicSink
from barsmith.sinks.tables import AppendTable
from barsmith.sources.feeds import TopicFeed
from barsmith.streaming.bar_jobs import final_bars_job
from barsmith.streaming.record_jobs import silence_alerts_job
from tests.rows import timestamp_at, create_df, delete_last_commits
from tests.stand_in_topics import FakeKafkaDataSource, consume, produce

PRICES = [
    ("A", "2", timestamp_at(30), []),
    (None, "1", timestamp_at(10), []),
    ("B", None, timestamp_at(20), []),
    ("A", "3", timestamp_at(60), []),
]


@pytest.fixture
def feed(spark, tmp_path) -> TopicFeed:
    spark.dataSource.register(FakeKafkaDataSource)
    produce(str(tmp_path), "prices", PRICES)
    return TopicFeed(str(tmp_path), "prices", connector=FakeKafkaDataSource.name())


def test_arrival_order_follows_offsets_regardless_of_event_time(spark, feed):
    records = feed.read(spark).orderBy(*ARRIVAL_ORDER).collect()
    assert [(record.symbol, record.price_text) for record in records] == [
        record[:2] for record in PRICES
    ]


def test_replayed_batch_produces_no_duplicates(spark, feed, job_settings):
    sinks = [
        TopicSink(feed.servers, topic, feed.connector) for topic in ("bars", "dead")
    ]
    final_bars_job(spark, feed, *sinks, job_settings).run()
    delete_last_commits(job_settings)
    final_bars_job(spark, feed, *sinks, job_settings).run()
    bars, dead_letters = (
        [record[:2] for record in consume(sink.servers, sink.topic)] for sink in sinks
    )
    assert bars == [("2024-01-01T00:00", "2.000000,2.000000,1.000000,1.000000")]
    assert dead_letters == [("B", None)]


def test_received_at_is_set_in_jvm_at_read_time(spark, feed):
    start_time = time.time()
    records_df = feed.read(spark)
    assert all(
        start_time <= row[0] / 1e6 <= time.time()
        for row in records_df.select(F.unix_micros("received_at")).collect()
    )
    assert "MapInArrow" not in records_df._jdf.queryExecution().toString()


def test_partitions_are_interleaved_by_event_time_for_lateness_checks(spark, feed):
    event_times = {(0, 0): 10, (0, 1): 130, (0, 2): 5, (1, 0): 20, (1, 1): 70}
    ticks_df = create_df(
        spark,
        "ticks",
        [
            (*partition_offset, "A", "1", timestamp_at(second), timestamp_at(999))
            for partition_offset, second in event_times.items()
        ],
    )
    ordered_records = (
        feed.interleave(ticks_df.coalesce(1)).orderBy(*ARRIVAL_ORDER).collect()
    )
    assert [record[:2] for record in ordered_records] == [
        (0, 0),
        (1, 0),
        (1, 1),
        (0, 1),
        (0, 2),
    ]


def test_event_time_gap_does_not_trigger_silence_alert(
    spark, feed, tmp_path, job_settings
):
    produce(feed.servers, feed.topic, [("A", "4", timestamp_at(7200), [])])
    alerts = AppendTable(spark, f"{tmp_path}/alerts")
    silence_alerts_job(spark, feed, alerts, job_settings).run()
    assert alerts.read().isEmpty()
