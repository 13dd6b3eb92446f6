"""Determine in batch which ticks a streaming bar job drops as late.

A *clock* is the grouping key for tracking stream time: no columns for the whole feed, ``partition_id`` or ``symbol``.
Stream time is the maximum event time seen so far in the group. A window closes when stream time reaches its end
plus the grace period, and a tick that arrives for a closed window is late.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import (
    ARRIVAL_ORDER,
    BAR_KEY,
    EVENT_ORDER,
    PRICES,
    RECORD_ID,
    build_sort_key,
)
from barsmith.functions.ohlc import aggregate_ohlc
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import (
    MINUTE,
    NO_GRACE,
    millis_between,
    shift_timestamp,
    window_start,
)
from barsmith.operators.positions import with_position
from barsmith.operators.series import Series, running_max, running_min
from barsmith.operators.ticks import parse_priced_ticks, parse_symbol_ticks
from barsmith.staging import broadcast_if_small

GRACE_CANDIDATES = (0, 1, 5, 10, 30, 60, 300, 3600, 86400)

_WINDOWS_PER_BLOCK = 1440


def window_openings(
    ticks: DataFrame,
    clock: Sequence[str],
    *,
    order: Sequence[str] = ARRIVAL_ORDER,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the arrival position of the first tick (``opened_by``) for each clock and window."""
    return ticks.groupBy("window_start", *clock).agg(
        _first_arrival(order, details).alias("opened_by")
    )


def _first_arrival(order: Sequence[str], details: Sequence[str]) -> Column:
    position = F.min(build_sort_key(order))
    if not details:
        return position
    return F.struct(
        position.alias("place"),
        *(F.min_by(name, build_sort_key(order)).alias(name) for name in details),
    )


def window_closings(
    ticks: DataFrame,
    clock: Sequence[str],
    *,
    size: timedelta = MINUTE,
    grace: timedelta = NO_GRACE,
    order: Sequence[str] = ARRIVAL_ORDER,
    details: Sequence[str] = (),
    openings: DataFrame | None = None,
) -> DataFrame:
    """Return the arrival positions of the ticks that open (``opened_by``) and close each window, per clock.

    ``closed_by`` is the earliest arrival in any later window, or null while the window is open. This takes one
    aggregation and shuffles no ticks. Each task sorts its ticks by window unless ``order`` is a single numeric column.
    With ``details``, each position is a struct that also includes those columns of the tick.
    Pass a precomputed ``window_openings`` result as ``openings`` to reuse it.
    """
    windows = (
        window_openings(ticks, clock, order=order, details=details)
        if openings is None
        else openings
    )
    closing_col = "opened_by"
    if grace:
        closing_col = "closes_earlier"
        watermark_window = window_start(
            shift_timestamp("event_time", -grace), size
        ).alias("window_start")
        closing_arrivals = ticks.groupBy(watermark_window, *clock).agg(
            _first_arrival(order, details).alias(closing_col)
        )
        windows = windows.join(closing_arrivals, [*clock, "window_start"], "full")
    series = Series.by_calendar(
        windows, clock, "window_start", size * _WINDOWS_PER_BLOCK
    )
    closings = series.running(
        closed_by=running_min(closing_col), inclusive=False, backwards=True
    ).rows
    return closings.where(F.col("opened_by").isNotNull()).select(
        *clock, "window_start", "opened_by", "closed_by"
    )


def filter_on_time_ticks(
    ticks: DataFrame,
    clock: Sequence[str],
    *,
    size: timedelta = MINUTE,
    grace: timedelta = NO_GRACE,
    order: Sequence[str] = ARRIVAL_ORDER,
    openings: DataFrame | None = None,
) -> DataFrame:
    """Keep ticks that arrived before their window closed, and flag windows that have since closed with ``is_closed``.

    With few clocks, the closings are broadcast and the ticks are not shuffled. Otherwise the join uses a derived
    key that no downstream aggregation relies on, so adaptive query execution can split a skewed window.
    See ``window_closings`` for ``openings``.
    """
    window_key = F.unix_micros("window_start")
    closings = window_closings(
        ticks, clock, size=size, grace=grace, order=order, openings=openings
    )
    closings = broadcast_if_small(
        closings.select(*clock, window_key.alias("_window"), "closed_by"),
        "window-closings",
    )
    return (
        ticks.withColumn("_window", window_key)
        .join(closings, [*clock, "_window"], "left")
        .withColumn("is_closed", F.col("closed_by").isNotNull())
        .where(~F.col("is_closed") | (build_sort_key(order) < F.col("closed_by")))
        .drop("_window", "closed_by")
    )


def with_stream_time(
    ticks: DataFrame, clock: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add the ``stream_time`` just before each tick arrived, or null for the first tick of a clock."""
    series = Series.balanced(ticks, clock, ARRIVAL_ORDER, like)
    return series.running(stream_time=running_max("event_time"), inclusive=False).rows


def is_late(size: timedelta = MINUTE, grace: timedelta = NO_GRACE) -> Column:
    """Return whether the row's window was already closed at ``stream_time``. Never null."""
    return F.coalesce(
        F.col("stream_time") >= shift_timestamp("window_start", size + grace),
        F.lit(False),
    )


def late_ticks(records: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Return the valid ticks that the all-symbol job drops, and how late each one was."""
    return (
        with_stream_time(parse_priced_ticks(records, size=size), (), like=records)
        .where(is_late(size))
        .withColumn("window_end", shift_timestamp("window_start", size))
        .select(
            *RECORD_ID, "symbol", "price", "event_time", "window_end", "stream_time"
        )
        .withColumn("late_ms", millis_between("window_end", "stream_time"))
    )


def stream_time_history(records: DataFrame) -> DataFrame:
    """Return the all-symbol stream time after each arrival minute, and its lead over the consumer's wall clock.

    While the lead is a minute or more, the job drops every tick from a producer with an accurate clock.
    """
    per_minute = (
        parse_priced_ticks(records)
        .groupBy(window_start("received_at").alias("received_minute"))
        .agg(
            F.count("*").alias("tick_count"),
            F.max("event_time").alias("newest"),
            F.max("received_at").alias("now"),
        )
    )
    return (
        Series.by_calendar(
            per_minute, (), "received_minute", MINUTE * _WINDOWS_PER_BLOCK
        )
        .running(stream_time=running_max("newest"))
        .rows.withColumn("ahead_ms", millis_between("now", "stream_time"))
        .select("received_minute", "tick_count", "stream_time", "ahead_ms")
    )


def find_drop_causes(records: DataFrame) -> DataFrame:
    """Find ticks that caused drops by advancing the all-symbol stream time, counting drops and affected minutes."""
    drop_counts = (
        with_stream_time(parse_priced_ticks(records), (), like=records)
        .where(is_late())
        .groupBy(F.col("stream_time").alias("event_time"))
        .agg(
            F.count("*").alias("dropped_count"),
            F.count_distinct("window_start").alias("damaged_minutes"),
        )
    )
    # The tick that set a stream time is the first valid one to arrive with that event time.
    return (
        parse_priced_ticks(
            records.join(broadcast_if_small(drop_counts, "late-damage"), "event_time")
        )
        .groupBy(*drop_counts.columns)
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "symbol")).alias("leader"))
        .select(
            *(f"leader.{name}" for name in (*RECORD_ID, "symbol")),
            millis_between("leader.received_at", "event_time").alias("ahead_ms"),
            "dropped_count",
            "damaged_minutes",
        )
    )


def compute_grace_losses(
    records: DataFrame, grace_seconds: Sequence[int] = GRACE_CANDIDATES
) -> DataFrame:
    """Count dropped ticks and affected bars for each grace period, with a global clock and with per-symbol clocks.

    Stream time does not depend on the grace period, so all candidates are evaluated in one pass.
    """
    ticks = with_stream_time(
        _explode_clock_keys(parse_priced_ticks(records)),
        ["clock"],
        like=_explode_clock_keys(records),
    )
    per_bar = ticks.groupBy("clock", "window_start").agg(
        F.count("*").alias("ticks"),
        *(
            F.count_if(is_late(grace=timedelta(seconds=grace))).alias(f"lost_{grace}")
            for grace in grace_seconds
        ),
    )
    grace_stats = (
        F.struct(
            F.lit(grace).alias("grace_seconds"),
            F.zeroifnull(F.sum("ticks")).alias("tick_count"),
            F.zeroifnull(F.sum(f"lost_{grace}")).alias("dropped_count"),
            F.count_if(F.col(f"lost_{grace}") > 0).alias("damaged_bars"),
        )
        for grace in grace_seconds
    )
    # Report every scope, even if it has no ticks.
    scopes = records.sparkSession.sql("VALUES ('all'), ('symbol') AS scopes(scope)")
    return (
        per_bar.withColumn(
            "scope", F.when(F.col("clock").isNull(), "all").otherwise("symbol")
        )
        .unionByName(scopes, allowMissingColumns=True)
        .groupBy("scope")
        .agg(F.array(*grace_stats).alias("lines"))
        .select("scope", F.inline("lines"))
    )


def _explode_clock_keys(rows: DataFrame) -> DataFrame:
    """Emit each row with a null ``clock`` (the global clock), and again keyed by its symbol if it has one."""
    global_key = F.lit(None).cast("string")
    clock_keys = F.when(F.col("symbol").isNull(), F.array(global_key)).otherwise(
        F.array(global_key, "symbol")
    )
    return rows.withColumn("clock", F.explode(clock_keys))


def compute_emit_delays(records: DataFrame) -> DataFrame:
    """Compute the delay from each final per-symbol bar's window end until a later window's tick triggers emission."""
    ticks, order = with_position(
        parse_symbol_ticks(records, PriceRule.POSITIVE), ARRIVAL_ORDER, records
    )
    closings = window_closings(ticks, ["symbol"], order=order, details=["received_at"])
    return (
        closings.where(
            F.col("closed_by").isNull() | (F.col("opened_by") < F.col("closed_by"))
        )
        .select(*BAR_KEY, F.col("closed_by.received_at").alias("released_at"))
        .withColumn(
            "delay_ms",
            millis_between(shift_timestamp("window_start", MINUTE), "released_at"),
        )
    )


def compute_restatements(records: DataFrame) -> DataFrame:
    """Return the correct event-time bar wherever the per-symbol streaming job published a different bar or none."""
    live_cols = [f"live_{name}" for name in PRICES]
    bars = (
        with_stream_time(parse_symbol_ticks(records), ["symbol"], like=records)
        .withColumn("is_late", is_late())
        .groupBy(*BAR_KEY)
        .agg(
            *aggregate_ohlc(EVENT_ORDER, PriceRule.FINITE),
            *aggregate_ohlc(
                ARRIVAL_ORDER, PriceRule.FINITE, only=~F.col("is_late"), names=live_cols
            ),
            F.count_if("is_late").alias("late_count"),
        )
    )
    correction = F.when(F.col(live_cols[0]).isNull(), "missing").when(
        F.array(*live_cols) != F.array(*PRICES), "changed"
    )
    return bars.where(correction.isNotNull()).select(
        *BAR_KEY, correction.alias("correction"), *PRICES, "late_count"
    )
