"""Streaming jobs that incrementally maintain merge-on-read tables.

These jobs accept arbitrarily late ticks, so a state store could never evict anything. State lives in the table instead.
Each micro-batch appends only its own deltas, which can be merged in any order on read or during compaction.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, EVENT_ORDER, PRICES
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import DAY, MINUTE, shift_timestamp
from barsmith.operators import partial_bars as partials
from barsmith.operators.codec import (
    decode_messages,
    get_latest_versions,
    get_invalid_messages,
)
from barsmith.operators.ticks import routing_counts, parse_symbol_ticks
from barsmith.session import cached
from barsmith.sinks.tables import AppendTable, Batch, MergeOnReadTable, Transform
from barsmith.sources.feeds import Feed
from barsmith.staging import staged
from barsmith.streaming.job import JobSettings, StreamJob, per_batch_job


@dataclass(frozen=True)
class LiveTable:
    """A table definition: ``changes`` maps records to deltas, ``fold`` merges them, ``view`` projects the result."""

    changes: Transform
    fold: Transform
    view: Transform

    def job(
        self, spark: SparkSession, feed: Feed, path: str, settings: JobSettings
    ) -> StreamJob:
        table = MergeOnReadTable(spark, path, self.fold)

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            table.append(self.changes(batch_df), batch)

        return per_batch_job(feed.stream(spark), settings, "upsert", process_batch)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.view(MergeOnReadTable(spark, path, self.fold).read())


def minute_bars() -> LiveTable:
    """Define a table of one-minute bars per symbol. Late ticks update existing bars."""
    return LiveTable(
        lambda records: partials.build_partial_bars(
            parse_symbol_ticks(records, PriceRule.POSITIVE), ARRIVAL_ORDER
        ),
        partials.merge_partials,
        lambda bars: bars.select(*BAR_KEY, *PRICES, "tick_count"),
    )


def sliding_bars(
    window_duration: timedelta = 5 * MINUTE, slide_duration: timedelta = MINUTE
) -> LiveTable:
    """Define a table of sliding event-time bars per symbol. Ticks are pre-aggregated, then exploded into windows."""

    def build_deltas(records: DataFrame) -> DataFrame:
        partial_bars = partials.build_partial_bars(
            parse_symbol_ticks(records, size=slide_duration), EVENT_ORDER
        )
        return partials.explode_sliding_windows(
            partial_bars, window_duration, slide_duration
        )

    def select_output(bars: DataFrame) -> DataFrame:
        return bars.select(
            *BAR_KEY,
            shift_timestamp("window_start", window_duration).alias("window_end"),
            *PRICES,
            "tick_count"
        )

    return LiveTable(build_deltas, partials.merge_partials, select_output)


def session_bars(gap: timedelta = 5 * MINUTE) -> LiveTable:
    """Define a table with one bar per session window. A late tick that bridges two sessions merges them."""
    return LiveTable(
        lambda records: partials.build_session_partials(
            parse_symbol_ticks(records), gap
        ),
        lambda session_partials: partials.merge_sessions(session_partials, gap),
        lambda sessions: sessions.select(
            "symbol", "session_start", "session_end", *PRICES, "tick_count"
        ),
    )


def route_counts() -> LiveTable:
    """Define a table of dead-letter, rejected and valid record counts per partition and hour."""
    group_keys = ("partition_id", "hour_start")

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*group_keys).agg(
            *(
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in group_keys
            )
        )

    return LiveTable(routing_counts, sum_counts, lambda counts: counts)


def ticker_board_job(
    spark: SparkSession,
    feed: Feed,
    path: str,
    settings: JobSettings,
    lookback: timedelta = DAY,
) -> StreamJob:
    """Build a job that tracks each symbol's last price, plus open, high and low over its latest ``lookback`` period.

    Each micro-batch updates only the symbols it contains. Older minutes are evicted when the state table is compacted.
    """

    def merge_recent_minutes(minute_partials: DataFrame) -> DataFrame:
        return partials.filter_latest_minutes(
            partials.merge_partials(minute_partials), lookback
        )

    state_table = MergeOnReadTable(
        spark, settings.state_path(spark, "recent-minutes"), merge_recent_minutes
    )
    board_table = MergeOnReadTable(spark, path, _get_latest_per_symbol)

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        with staged(
            partials.build_partial_bars(ticks, EVENT_ORDER), "board-minutes"
        ) as staged_partials:
            state_table.append(staged_partials.rows, batch)
            affected_partials = state_table.changes().join(
                staged_partials.join_side().select("symbol"), "symbol", "left_semi"
            )
            totals = partials.merge_partials(
                merge_recent_minutes(affected_partials), ["symbol"]
            ).withColumns(
                {
                    "last_time": F.col("last_tick.event_time"),
                    "version": F.lit(board_table.version()).cast("long"),
                }
            )
            board_table.append(
                totals.select("symbol", "version", "last_time", *PRICES, "tick_count"),
                batch,
            )

    return per_batch_job(
        parse_symbol_ticks(feed.stream(spark)), settings, "board", process_batch
    )


def read_board(spark: SparkSession, path: str) -> DataFrame:
    return MergeOnReadTable(spark, path, _get_latest_per_symbol).read().drop("version")


def _get_latest_per_symbol(rows: DataFrame) -> DataFrame:
    latest_record = F.max_by(F.struct(*rows.drop("symbol").columns), "version")
    return (
        rows.groupBy("symbol")
        .agg(latest_record.alias("newest"))
        .select("symbol", "newest.*")
    )


def topic_merge_job(
    history: DataFrame,
    feed: Feed,
    path: str,
    quarantine: AppendTable,
    settings: JobSettings,
) -> StreamJob:
    """Build a job that upserts bars from a feed into a table seeded from ``history``. Null values are tombstones."""
    table = MergeOnReadTable(history.sparkSession, path, _get_latest_per_bar)
    messages = decode_messages(feed.stream(history.sparkSession))
    if not table.exists():
        # Null arrival-order columns make historical bars sort before every message.
        null_arrival_columns = {
            name: F.lit(None).cast(messages.schema[name].dataType)
            for name in ARRIVAL_ORDER
        }
        table.append(
            history.withColumns(null_arrival_columns | {"status": F.lit("stored")})
        )

    def process_batch(decoded_df: DataFrame, batch: Batch) -> None:
        with cached(decoded_df):
            quarantine.append(get_invalid_messages(decoded_df), batch)
            table.append(decoded_df.where(F.col("reason").isNull()), batch)

    return per_batch_job(messages, settings, "merge", process_batch)


def read_merged_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``topic_merge_job``, adding each bar's ``origin`` (history or topic)."""
    bars = (
        MergeOnReadTable(spark, path, _get_latest_per_bar)
        .read()
        .where(F.col("status") != "withdrawn")
    )
    origin = F.when(F.col("status") == "stored", "history").otherwise("topic")
    return bars.select(*BAR_KEY, *PRICES, origin.alias("origin"))


def _get_latest_per_bar(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, *PRICES, "status")
