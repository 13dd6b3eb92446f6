"""Partial bars: OHLC aggregates that store their first and last tick so they can be merged in any order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import (
    BAR_KEY_BY_TIME,
    EVENT_ORDER,
    PRICES,
    ColumnOrName,
)
from barsmith.functions.ohlc import propagate_open_nan, nan_to_null
from barsmith.functions.times import MINUTE, to_micros, shift_timestamp, window_start


def build_partial_bars(
    ticks: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[ColumnOrName] = BAR_KEY_BY_TIME,
) -> DataFrame:
    """Aggregate ticks into one partial bar per ``keys`` group. ``order_by`` determines the first and last tick."""
    tick = F.struct(*order_by, "price")
    return ticks.groupBy(*keys).agg(
        F.min(tick).alias("first_tick"),
        F.max(tick).alias("last_tick"),
        F.max(nan_to_null("price")).alias("highest"),
        F.min(nan_to_null("price")).alias("lowest"),
        F.count("*").alias("tick_count"),
    )


def merge_partials(
    partials: DataFrame,
    keys: Sequence[ColumnOrName] = BAR_KEY_BY_TIME,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge partial bars by ``keys`` and derive their OHLC prices. ``extra_aggs`` are additional aggregates."""
    merged = partials.groupBy(*keys).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
        F.sum("tick_count").alias("tick_count"),
        *extra_aggs,
    )
    open_price = F.col("first_tick.price")
    close_price = F.col("last_tick.price")
    ohlc = (
        open_price,
        propagate_open_nan(open_price, "highest"),
        propagate_open_nan(open_price, "lowest"),
        close_price,
    )
    return merged.withColumns(dict(zip(PRICES, ohlc, strict=True)))


def union_partials(stored_partials: DataFrame, new_partials: DataFrame) -> DataFrame:
    """Union new and stored partial bars, dropping any extra derived columns from the stored ones."""
    return new_partials.unionByName(stored_partials.select(*new_partials.columns))


def explode_sliding_windows(
    partials: DataFrame, duration: timedelta, slide: timedelta = MINUTE
) -> DataFrame:
    """Replicate each partial bar, one ``slide`` long, into every sliding window of ``duration`` that contains it."""
    if duration % slide:
        raise ValueError("a sliding window must be a whole number of steps long")
    window_starts = F.array(
        *(shift_timestamp("window_start", -slide * i) for i in range(duration // slide))
    )
    return partials.withColumn("window_start", F.explode(window_starts))


def build_session_partials(ticks: DataFrame, gap: timedelta) -> DataFrame:
    """Build event-time partial bars over tumbling windows of ``gap``. Ticks in one window always share a session."""
    keys = [window_start("event_time", gap).alias("window_start"), "symbol"]
    return build_partial_bars(ticks, EVENT_ORDER, keys).drop("window_start")


def merge_sessions(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each symbol's event-time partial bars that overlap or are at most ``gap`` apart into sessions.

    Regardless of tick volume, a symbol contributes at most one new partial bar and one stored session per ``gap``.
    """
    start = F.col("first_tick.event_time")
    end = F.col("last_tick.event_time")
    duration_micros = F.unix_micros(end) - F.unix_micros(start) + to_micros(gap)
    session = F.session_window(
        start, F.make_interval(secs=duration_micros.cast("decimal(18,0)") / 1_000_000)
    )
    sessions = merge_partials(partials, ["symbol", session]).drop("session_window")
    return sessions.withColumns({"session_start": start, "session_end": end})


def filter_latest_minutes(partials: DataFrame, lookback: timedelta) -> DataFrame:
    """Keep each symbol's one-minute partial bars within the ``lookback`` period ending at its latest bar."""
    cutoffs = partials.groupBy("symbol").agg(
        shift_timestamp(F.max("window_start"), -lookback).alias("cutoff")
    )
    return (
        partials.join(cutoffs, "symbol")
        .where(F.col("window_start") > F.col("cutoff"))
        .drop("cutoff")
    )
