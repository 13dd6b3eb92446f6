"""Validate stored one-minute bars and resample them to other timeframes."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from math import gcd
from operator import and_, or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY, PRICES, explode_condition_names
from barsmith.functions.ohlc import rollup_ohlc
from barsmith.functions.prices import PriceRule, is_finite
from barsmith.functions.times import (
    MINUTE,
    local_date,
    to_micros,
    shift_timestamp,
    window_index,
    window_start,
)
from barsmith.operators.series import Series

CHART_TIMEFRAMES = (5, 15, 60, 240, 1440)

_MINUTES_PER_HOUR = 60
# Two weeks of one-minute bars. Smaller blocks are not worth the shuffles needed to combine them.
_MIN_BLOCK_BARS = 14 * 1440


def deduplicate_bars(history: DataFrame) -> DataFrame:
    """Deduplicate bars by key. Comparing keys rather than whole rows preserves the sign of a zero price."""
    return history.dropDuplicates(list(BAR_KEY))


def filter_valid_rows(history: DataFrame) -> DataFrame:
    """Keep aligned one-minute rows with finite, positive prices between low and high. Does not deduplicate."""
    has_valid_prices = reduce(and_, (PriceRule.FINITE.accepts(name) for name in PRICES))
    return history.where(
        _is_one_minute() & has_valid_prices & _is_ohlc_consistent()
    ).select(*BAR_KEY, *PRICES)


def sound_bars(history: DataFrame) -> DataFrame:
    return deduplicate_bars(filter_valid_rows(history))


def build_bar_series(history: DataFrame, *columns: str | Column) -> Series:
    """Build one series per symbol from the given columns of the valid bars."""
    bars = sound_bars(history).select(*BAR_KEY, *columns)
    return Series.balanced(
        bars, ["symbol"], ["window_start"], like=history, least_block=_MIN_BLOCK_BARS
    )


def with_previous_minute(history: DataFrame, *columns: str) -> DataFrame:
    """Return valid bars with a ``before`` struct of ``columns`` from the symbol's bar one minute earlier, or null."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        is_adjacent = F.lag("window_start").over(window) == shift_timestamp(
            "window_start", -MINUTE
        )
        return {
            "before": F.when(
                is_adjacent,
                F.struct(*(F.lag(name).over(window).alias(name) for name in columns)),
            )
        }

    return build_bar_series(history, *PRICES).sliding(lag_columns, before=1).rows


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row for each validation rule that a stored bar violates."""

    def any_price(predicate) -> Column:
        return reduce(or_, (predicate(F.col(name)) for name in PRICES))

    violations = {
        "repeated": F.col("copies") > 1,
        "bad_window": ~_is_one_minute(),
        "missing_price": any_price(F.isnull),
        "not_finite": any_price(lambda price: ~is_finite(price)),
        "not_positive": any_price(lambda price: price <= 0),
        "bad_order": reduce(and_, map(is_finite, PRICES)) & ~_is_ohlc_consistent(),
    }
    bars = history.groupBy(*BAR_KEY).agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("window_end", *PRICES)),
    )
    return bars.select(
        *BAR_KEY, explode_condition_names(violations).alias("violation"), "copies"
    ).dropna(subset="violation")


def resample_bars(history: DataFrame, minutes: int, *extra_keys: Column) -> DataFrame:
    """Aggregate valid bars by symbol, epoch-aligned interval of at most one hour, and ``extra_keys``.

    Duplicates do not affect prices and a bitmask counts each minute once, so no deduplication shuffle is needed.
    """
    minute_offset = F.pmod(window_index("window_start", MINUTE), F.lit(minutes)).cast(
        "int"
    )
    minute_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), minute_offset)
    )
    return (
        filter_valid_rows(history)
        .groupBy(
            "symbol",
            window_index("window_start", minutes * MINUTE).alias("step"),
            *extra_keys,
        )
        .agg(
            F.min("window_start").alias("window_start"),
            *rollup_ohlc(),
            F.bit_count(minute_bitmask).alias("bar_count"),
        )
    )


def aggregate_bars(bars: DataFrame, *keys: str) -> DataFrame:
    """Aggregate bars by ``keys``, keeping the earliest ``window_start`` so the result can be rolled up further."""
    return bars.groupBy(*keys).agg(
        F.min("window_start").alias("window_start"),
        *rollup_ohlc(),
        F.sum("bar_count").alias("bar_count"),
    )


def rollup(
    history: DataFrame, frame_minutes: Sequence[int] = CHART_TIMEFRAMES
) -> DataFrame:
    """Build epoch-aligned bars for each timeframe, pre-aggregating to a common interval to explode fewer rows."""
    base_bars = resample_bars(history, gcd(_MINUTES_PER_HOUR, *frame_minutes))
    timeframes = (
        F.struct(
            F.lit(minutes).alias("frame_minutes"),
            window_start("window_start", minutes * MINUTE).alias("period"),
        )
        for minutes in frame_minutes
    )
    bars = aggregate_bars(
        base_bars.select("*", F.inline(F.array(*timeframes))),
        "symbol",
        "frame_minutes",
        "period",
    )
    return bars.select(
        "symbol",
        "frame_minutes",
        F.col("period").alias("window_start"),
        *PRICES,
        "bar_count",
    )


def build_calendar_bars(history: DataFrame, zone: str) -> DataFrame:
    """Build daily, weekly (starting Monday) and monthly bars in time zone ``zone``."""
    hourly_bars = resample_bars(
        history, _MINUTES_PER_HOUR, local_date("window_start", zone).alias("day")
    )
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    timeframes = (
        F.struct(F.lit(name).alias("frame"), start.alias("period_start"))
        for name, start in starts.items()
    )
    bars = aggregate_bars(
        hourly_bars.select("*", F.inline(F.array(*timeframes))),
        "symbol",
        "frame",
        "period_start",
    )
    return bars.select("symbol", "frame", "period_start", *PRICES, "bar_count")


def fill_gaps(history: DataFrame, max_gap: timedelta = 60 * MINUTE) -> DataFrame:
    """Forward-fill missing minutes with flat bars at the last close. Skip gaps over ``max_gap`` as market closures."""
    minute = window_index("window_start", MINUTE)
    series = build_bar_series(history, *PRICES).sliding(
        lambda window: {"gap": F.lead(minute).over(window) - minute - 1}, after=1
    )
    fill_count = F.when(F.col("gap") <= max_gap // MINUTE, F.col("gap")).otherwise(0)
    is_filled = F.col("ahead") > 0
    return series.rows.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), fill_count))
    ).select(
        "symbol",
        F.timestamp_micros((minute + F.col("ahead")) * to_micros(MINUTE)).alias(
            "window_start"
        ),
        *(
            F.when(is_filled, F.col("close_price")).otherwise(F.col(name)).alias(name)
            for name in PRICES
        ),
        is_filled.alias("is_filled"),
    )


def _is_one_minute() -> Column:
    is_aligned = F.col("window_start") == window_start("window_start")
    return is_aligned & (F.col("window_end") == shift_timestamp("window_start", MINUTE))


def _is_ohlc_consistent() -> Column:
    low = F.col("low_price")
    high = F.col("high_price")
    return F.col("open_price").between(low, high) & F.col("close_price").between(
        low, high
    )
