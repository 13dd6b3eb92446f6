"""Final per-symbol bars with a separate watermark (``clock``) for each source partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, PRICES
from barsmith.functions.prices import PriceRule
from barsmith.operators.lateness import filter_on_time_ticks, window_openings
from barsmith.operators.partial_bars import (
    merge_partials,
    build_partial_bars,
    union_partials,
)
from barsmith.operators.ticks import require_valid_times, parse_symbol_ticks
from barsmith.session import cached
from barsmith.sinks.streams import Sink
from barsmith.sinks.tables import AppendTable, Batch, SnapshotTable
from barsmith.sources.feeds import Feed
from barsmith.staging import staged
from barsmith.streaming.bar_jobs import BARS, DEAD_LETTERS, dead_letter_writer
from barsmith.streaming.job import JobSettings, StreamJob, batch_writer


def partition_clock_job(
    spark: SparkSession,
    feed: Feed,
    partitions: Sequence[int],
    bars: AppendTable,
    dlq: Sink,
    settings: JobSettings,
) -> StreamJob:
    """Build a job that appends each bar once all ``partitions`` have passed its minute. Dead letters go to ``dlq``.

    Lateness is evaluated per partition, so a stalled partition delays bars but causes no data loss. A partition
    not listed in ``partitions`` is included from the earliest minute that is still open.
    """
    clocks = SnapshotTable(spark, settings.state_path(spark, "partition-clocks"))
    open_bars = SnapshotTable(spark, settings.state_path(spark, "open-bars"))
    if not clocks.exists():
        partition_id = F.explode(F.lit(list(partitions)).cast("array<bigint>")).alias(
            "partition_id"
        )
        clocks.replace(
            spark.range(1, numPartitions=1).select(
                partition_id, F.timestamp_micros(F.lit(0)).alias("clock")
            )
        )

    def process_batch(ticks: DataFrame, batch: Batch) -> None:
        previous_clocks = clocks.read()
        with (
            cached(ticks),
            # Spark does not reuse shuffles of cached data, so without staging each consumer would re-aggregate the ticks.
            staged(
                window_openings(ticks, ["partition_id"]), "window-openings"
            ) as openings,
            cached(_advance_clocks(previous_clocks, openings.rows)) as updated_clocks,
        ):
            on_time = filter_on_time_ticks(
                ticks, ["partition_id"], openings=openings.rows
            )
            # Safe to broadcast: there is only one row per source partition.
            on_time = on_time.join(F.broadcast(previous_clocks), "partition_id", "left")
            on_time = on_time.where(
                F.col("window_start")
                >= F.coalesce("clock", _get_min_clock(previous_clocks))
            )
            partials = build_partial_bars(on_time, ARRIVAL_ORDER)
            is_closed = F.col("window_start") < _get_min_clock(updated_clocks)
            with cached(
                merge_partials(
                    union_partials(open_bars.read(), partials)
                    if open_bars.exists()
                    else partials
                )
            ) as merged:
                bars.append(
                    merged.where(is_closed).select(*BAR_KEY, *PRICES, "tick_count"),
                    batch,
                )
                open_bars.replace(merged.where(~is_closed), batch)
            clocks.replace(updated_clocks, batch)

    records = require_valid_times(feed.stream(spark))
    writers = {
        BARS: batch_writer(
            parse_symbol_ticks(records, PriceRule.POSITIVE).drop("event_time"),
            settings,
            BARS,
            process_batch,
        ),
        DEAD_LETTERS: dead_letter_writer(records, dlq),
    }
    return StreamJob(spark, settings, writers, {DEAD_LETTERS: dlq}, feed, tables=[bars])


def _advance_clocks(clocks: DataFrame, windows: DataFrame) -> DataFrame:
    candidates = clocks.union(windows.select("partition_id", "window_start"))
    return candidates.groupBy("partition_id").agg(F.max("clock").alias("clock"))


def _get_min_clock(clocks: DataFrame) -> Column:
    return F.timestamp_micros(
        F.lit(clocks.agg(F.unix_micros(F.min("clock"))).first()[0] or 0)
    )
