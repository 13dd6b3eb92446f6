"""Streaming jobs that publish bars from a price feed, keeping open bars in Spark's state store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barsmith.functions.columns import ARRIVAL_ORDER, FILE_NO, PRICES
from barsmith.functions.ohlc import aggregate_ohlc
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import MINUTE
from barsmith.operators.changelog import (
    get_latest_bar_per_symbol,
    get_latest_entries,
    get_invalid_entries,
)
from barsmith.operators.codec import encode
from barsmith.operators.ticks import (
    REJECTION_REASONS,
    dead_letters,
    parse_priced_ticks,
    require_valid_times,
    parse_symbol_ticks,
    with_route,
)
from barsmith.sinks.streams import Sink
from barsmith.sinks.tables import MergeOnReadTable, SnapshotTable
from barsmith.sources.feeds import Feed
from barsmith.streaming.exact_bars import (
    Windowing,
    build_exact_bars,
    read_checkpoint_open_bars,
)
from barsmith.streaming.job import JobSettings, StreamJob
from barsmith.streaming.reject_warnings import WARNINGS, warning_writer

log = logging.getLogger(__name__)

ALL_SYMBOLS = "all"
ONE_MINUTE = Windowing()

# Query names, also used as the names of their checkpoint directories.
BARS = "bars"
DEAD_LETTERS = "dead-letters"


def final_bars_job(
    spark: SparkSession,
    feed: Feed,
    output: Sink,
    dead: Sink,
    settings: JobSettings,
    windowing: Windowing = ONE_MINUTE,
    warnings: MergeOnReadTable | None = None,
) -> StreamJob:
    """Build the production job, which writes one text record per closed window, aggregated across all symbols.

    Dead letters go to ``dead``, and every batch reports how many prices it rejected. If given, ``warnings``
    (see ``warning_table``) records each symbol's runs of consecutive rejects.
    """
    records = require_valid_times(feed.stream(spark))
    bars = _build_all_symbol_bars(
        parse_priced_ticks(feed.interleave(records)),
        windowing,
        settings,
        emit_updates=False,
    )
    writers = {
        BARS: output.writer(encode(bars), "minute_key", "bar_text"),
        DEAD_LETTERS: dead_letter_writer(_observe_rejects(records), dead),
    }
    if warnings:
        writers[WARNINGS] = warning_writer(records, warnings, settings)
    sinks = {BARS: output, DEAD_LETTERS: dead}
    tables = [warnings] if warnings else []
    return StreamJob(
        spark, settings, writers, sinks, feed, tables, state_stores={BARS: 1}
    )


def updating_bars_job(
    spark: SparkSession,
    feed: Feed,
    output: Sink,
    settings: JobSettings,
    windowing: Windowing = ONE_MINUTE,
) -> StreamJob:
    """Build a job that accepts any numeric price and publishes the all-symbol bars updated by each batch.

    File output is unordered, so the latest version of a bar is the one with the highest ``tick_count``.
    """
    ticks = parse_priced_ticks(
        feed.interleave(require_valid_times(feed.stream(spark))), PriceRule.ANY
    )
    bars = _build_all_symbol_bars(ticks, windowing, settings, emit_updates=True)
    writers = {
        BARS: output.writer(encode(bars, "tick_count"), "minute_key", "bar_text")
    }
    return StreamJob(
        spark, settings, writers, {BARS: output}, feed, state_stores={BARS: 1}
    )


def symbol_bars_job(
    spark: SparkSession,
    feed: Feed,
    output: Sink,
    dead: Sink | None,
    settings: JobSettings,
    windowing: Windowing = ONE_MINUTE,
    rule: PriceRule = PriceRule.POSITIVE,
    *,
    check_times: bool = True,
) -> StreamJob:
    """Build a job that publishes typed final bars per symbol, tracking stream time separately for each symbol."""
    records = (
        require_valid_times(feed.stream(spark)) if check_times else feed.stream(spark)
    )
    bars = build_exact_bars(
        parse_symbol_ticks(feed.interleave(records), rule),
        windowing,
        settings.tasks(spark),
    )
    writers = {BARS: _typed_writer(bars, output)}
    sinks = {BARS: output}
    if dead is not None:
        writers[DEAD_LETTERS], sinks[DEAD_LETTERS] = (
            dead_letter_writer(_observe_rejects(records), dead),
            dead,
        )
    return StreamJob(spark, settings, writers, sinks, feed)


def takeover_job(
    changelog: DataFrame,
    feed: Feed,
    output: Sink,
    quarantine: SnapshotTable,
    settings: JobSettings,
) -> StreamJob:
    """Build a job that publishes final bars per symbol, restoring open bars from a stopped job's state changelog.

    The changelog is read once, on the first run. Unreadable entries are written to ``quarantine``.
    """
    spark = changelog.sparkSession
    restored = SnapshotTable(spark, settings.state_path(spark, "restored-bars"))
    if not restored.exists():
        entries = get_latest_entries(changelog)
        log.info(
            "job %s: %d unreadable state entries",
            settings.job_id,
            quarantine.replace(get_invalid_entries(entries)).count(),
        )
        restored.replace(get_latest_bar_per_symbol(entries))
    ticks = parse_symbol_ticks(feed.interleave(feed.stream(spark)), PriceRule.POSITIVE)
    bars = build_exact_bars(
        ticks, ONE_MINUTE, settings.tasks(spark), restored=restored.stream()
    )
    return StreamJob(
        spark, settings, {BARS: _typed_writer(bars, output)}, {BARS: output}, feed
    )


def relaxed_bars_job(
    spark: SparkSession,
    feed: Feed,
    output: Sink,
    settings: JobSettings,
    windowing: Windowing = ONE_MINUTE,
) -> StreamJob:
    """Build a watermark-based job for final bars per symbol. It needs no Python UDFs but may count slightly late ticks."""
    window = F.window("event_time", f"{windowing.size.total_seconds():f} seconds")
    bars = (
        parse_symbol_ticks(feed.stream(spark))
        .withWatermark("event_time", f"{windowing.grace.total_seconds():f} seconds")
        .groupBy(window, "symbol")
        .agg(
            *aggregate_ohlc(ARRIVAL_ORDER, PriceRule.FINITE),
            F.count("*").alias("tick_count"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select("symbol", "window_start", "window_end", *PRICES, "tick_count")
    )
    return StreamJob(
        spark, settings, {BARS: _typed_writer(bars, output)}, {BARS: output}, feed
    )


def dead_letter_job(
    spark: SparkSession, feed: Feed, dead: Sink, settings: JobSettings
) -> StreamJob:
    """Build a job that only routes records without a value to ``dead``. Each batch's progress reports the count."""
    writers = {DEAD_LETTERS: dead_letter_writer(feed.stream(spark), dead)}
    return StreamJob(spark, settings, writers, {DEAD_LETTERS: dead}, feed)


def read_open_bars(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Read stream times and open bars from the checkpoint of any bar job in this module except ``relaxed_bars_job``."""
    return read_checkpoint_open_bars(spark, settings.state_path(spark, BARS))


def _build_all_symbol_bars(
    ticks: DataFrame, windowing: Windowing, settings: JobSettings, emit_updates: bool
) -> DataFrame:
    if windowing.size % MINUTE or windowing.longer:
        raise ValueError(
            "text records are keyed by their minute, so they take one window size of whole minutes"
        )
    all_symbol_ticks = ticks.withColumn("symbol", F.lit(ALL_SYMBOLS))
    return build_exact_bars(
        all_symbol_ticks,
        windowing,
        settings.tasks(ticks.sparkSession),
        emit_updates=emit_updates,
    )


def _typed_writer(bars: DataFrame, output: Sink) -> DataStreamWriter:
    return output.writer(
        bars, "symbol", F.to_json(F.struct(*bars.columns), {"timeZone": "UTC"})
    )


def _observe_rejects(records: DataFrame) -> DataFrame:
    """Return invalid records with reject count metrics. Used in the dead-letter query, which scans each batch once."""
    rejects = with_route(records).where(F.col("route") != "valid")
    counts = (
        F.count_if(F.col("route") == route).alias(f"{route}_count")
        for route in REJECTION_REASONS
    )
    return rejects.observe("rejected", *counts).select(*records.columns)


def dead_letter_writer(records: DataFrame, dead: Sink) -> DataStreamWriter:
    observed = (
        dead_letters(records)
        .drop(FILE_NO)
        .observe("handled", F.count("*").alias("records"))
    )
    return dead.writer(observed, "symbol", "price_text")
