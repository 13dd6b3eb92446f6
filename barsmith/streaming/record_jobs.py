"""Streaming jobs that forward individual records or raise alerts about them.

A stateful function would send all rows of a key to one task. These jobs instead run skew-resistant DataFrame
operators on each batch and keep their state in a small table next to the checkpoint. The output is written before
the state and both writes are idempotent per batch, so a crash at any point neither loses nor duplicates rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.prices import PriceRule
from barsmith.functions.times import MINUTE
from barsmith.operators import alerts
from barsmith.operators.offsets import (
    advance_offsets,
    get_committed_offsets,
    filter_unconsumed_records,
)
from barsmith.operators.ticks import parse_symbol_ticks
from barsmith.session import cached
from barsmith.sinks.tables import AppendTable, Batch, SnapshotTable
from barsmith.sources.feeds import Feed
from barsmith.streaming.job import JobSettings, StreamJob, per_batch_job


def resend_filter_job(
    spark: SparkSession,
    feed: Feed,
    output: AppendTable,
    settings: JobSettings,
    dedup_window: timedelta = 10 * MINUTE,
) -> StreamJob:
    """Build a deduplication job that drops a record if a duplicate was received at most ``dedup_window`` earlier."""
    state = SnapshotTable(spark, settings.state_path(spark, "recent-records"))

    def process_batch(records: DataFrame, batch: Batch) -> None:
        combined = alerts.union_with_state(records, state.read_if_exists())
        output.append(alerts.deduplicate_resends(combined, dedup_window), batch)
        state.replace(alerts.get_dedup_state(combined, dedup_window), batch)

    return per_batch_job(feed.stream(spark), settings, "resends", process_batch)


def silence_alerts_job(
    spark: SparkSession,
    feed: Feed,
    alert_log: AppendTable,
    settings: JobSettings,
    max_gap: timedelta = 5 * MINUTE,
) -> StreamJob:
    """Build a job that alerts when the feed advances ``max_gap`` past a symbol's last tick, and when the symbol resumes."""
    state = SnapshotTable(spark, settings.state_path(spark, "last-seen"))

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        with cached(
            alerts.union_with_state(
                alerts.compute_activity_spans(ticks, max_gap), state.read_if_exists()
            )
        ) as spans:
            alert_log.append(alerts.detect_inactivity_gaps(spans, max_gap), batch)
            state.replace(alerts.get_last_seen(spans), batch)

    ticks = parse_symbol_ticks(feed.stream(spark), PriceRule.POSITIVE).select(
        "symbol", "received_at"
    )
    return per_batch_job(ticks, settings, "silences", process_batch)


def price_jump_job(
    spark: SparkSession,
    feed: Feed,
    output: AppendTable,
    settings: JobSettings,
    up: float = 1.05,
    down: float = 0.95,
) -> StreamJob:
    """Build a job that flags, in the same batch, ticks above ``up`` or below ``down`` times the symbol's last close."""
    state = SnapshotTable(spark, settings.state_path(spark, "closing-ticks"))

    def process_batch(records: DataFrame, batch: Batch) -> None:
        combined = alerts.union_with_state(
            parse_symbol_ticks(records), state.read_if_exists()
        )
        with cached(
            alerts.select_alert_candidates(
                combined, up, down, like=alerts.union_with_state(records, None)
            )
        ) as candidates:
            output.append(alerts.detect_price_jumps(candidates), batch)
            state.replace(alerts.get_closing_ticks(candidates), batch)

    return per_batch_job(
        feed.interleave(feed.stream(spark)), settings, "jumps", process_batch
    )


def resume_reader_job(
    commits: DataFrame,
    group: str,
    feed: Feed,
    output: AppendTable,
    offsets: SnapshotTable,
    settings: JobSettings,
) -> StreamJob:
    """Build a job that delivers a consumer group's unconsumed records and saves its offsets in the ``commits`` schema.

    The starting offsets are fixed on the first run. They come from ``offsets`` if an earlier job saved any, otherwise
    from the group's latest ``commits``.
    """
    spark = commits.sparkSession
    starting_offsets = SnapshotTable(
        spark, settings.state_path(spark, "starting-positions")
    )
    if not starting_offsets.exists():
        starting_offsets.replace(
            get_committed_offsets(
                offsets.read() if offsets.exists() else commits, group
            )
        )

    def process_batch(records: DataFrame, batch: Batch) -> None:
        with cached(
            filter_unconsumed_records(records, starting_offsets.read())
        ) as unconsumed:
            output.append(unconsumed, batch)
            new_offsets = advance_offsets(
                (offsets if offsets.exists() else starting_offsets).read(), unconsumed
            )
            commit_metadata = {
                "group_name": F.lit(group),
                "committed_at": F.current_timestamp(),
            }
            offsets.replace(
                new_offsets.withColumns(commit_metadata).select(*commits.columns), batch
            )

    return per_batch_job(feed.stream(spark), settings, "delivery", process_batch)
