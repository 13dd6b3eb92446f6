"""Batch range and as-of lookups against the bar store, implemented without non-equi joins."""

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import floor_div
from barsmith.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    millis_between,
    shift_timestamp,
    window_index,
)
from barsmith.operators.history import aggregate_bars, sound_bars, resample_bars
from barsmith.operators.series import Series, running_max
from barsmith.operators.skew import salted_join

_FAN_OUT = 16
# Cell ID = cell index * _MAX_LEVELS + level. Cells at the highest level are wider than the entire timestamp range.
_MAX_LEVELS = 16


def range_lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one bar per request, aggregating the symbol's bars that start between ``from_time`` and ``to_time``.

    Bars are pre-aggregated into aligned cells of 1, 16, 256, ... minutes. Any range decomposes into at most
    30 cells per level, so a request spanning days costs about as much as one spanning minutes.
    """
    minute = window_index("window_start", MINUTE)
    min_minute, max_minute = history.agg(F.min(minute), F.max(minute)).fillna(0).first()
    levels = next(
        level for level in count(2) if _FAN_OUT**level > max_minute - min_minute
    )

    def cell_id(level: int) -> Column:
        return floor_div(minute, _FAN_OUT**level) * _MAX_LEVELS + level

    minute_bars = sound_bars(history).withColumns(
        {"cell": cell_id(0), "bar_count": F.lit(1)}
    )
    resampled = resample_bars(history, _FAN_OUT).withColumn(
        "cell", F.explode(F.array(*map(cell_id, range(1, levels))))
    )
    cells = minute_bars.unionByName(aggregate_bars(resampled, "symbol", "cell"))

    start = F.greatest(
        -floor_div(-F.unix_micros("from_time"), to_micros(MINUTE)), F.lit(min_minute)
    )
    end = F.least(window_index("to_time", MINUTE), F.lit(max_minute)) + 1
    has_bounds = F.col("from_time").isNotNull() & F.col("to_time").isNotNull()
    covering_cells = F.when(
        has_bounds, _decompose_range(F.col("start"), F.col("end"), levels)
    )
    bounded_requests = requests.withColumns({"start": start, "end": end})
    request_cells = bounded_requests.select(
        "lookup_id", "symbol", F.explode_outer(covering_cells).alias("cell")
    )
    joined = salted_join(request_cells, cells, ["symbol", "cell"], "left")
    return (
        aggregate_bars(joined, "lookup_id").drop("window_start").fillna(0, "bar_count")
    )


def _decompose_range(start: Column, end: Column, levels: int) -> Column:
    """Return the IDs of the widest aligned cells that exactly cover the minute range ``[start, end)``."""
    parts = []
    for level in range(levels):
        low = -floor_div(-start, _FAN_OUT**level)
        high = floor_div(end, _FAN_OUT**level)
        if level == levels - 1:
            parts.append(_cell_ids(level, low, high))
        else:
            aligned_start = F.least(low + F.pmod(-low, F.lit(_FAN_OUT)), high)
            aligned_end = F.greatest(
                high - F.pmod(high, F.lit(_FAN_OUT)), aligned_start
            )
            parts += [
                _cell_ids(level, low, aligned_start),
                _cell_ids(level, aligned_end, high),
            ]
    return F.concat(*parts)


def _cell_ids(level: int, start: Column, end: Column) -> Column:
    ids = F.sequence(
        start * _MAX_LEVELS + level, end * _MAX_LEVELS - 1, F.lit(_MAX_LEVELS)
    )
    return F.when(start < end, ids).otherwise(F.array())


def asof_prices(
    requests: DataFrame, history: DataFrame, max_age: timedelta = DAY
) -> DataFrame:
    """Return the symbol's latest close as of each request's ``to_time``, or null if it is older than ``max_age``.

    Bars and requests are unioned into one timeline per symbol, and the latest completed bar is forward-filled.
    """

    def build_timeline(bars: DataFrame) -> DataFrame:
        end_time = shift_timestamp("window_start", MINUTE).alias("time")
        bar_events = bars.select(
            "symbol", end_time, F.struct("window_start", "close_price").alias("bar")
        )
        request_events = requests.select(
            "symbol", F.col("to_time").alias("time"), "lookup_id"
        )
        return bar_events.unionByName(request_events, allowMissingColumns=True)

    # Bars have a null lookup_id and nulls sort first, so a bar sorts before any request at its exact end time.
    series = Series.balanced(
        build_timeline(sound_bars(history)),
        ["symbol"],
        ["time", "lookup_id"],
        build_timeline(history),
    )
    ended_at = shift_timestamp("latest.window_start", MINUTE)
    result_cols = {
        "window_start": F.col("latest.window_start"),
        "close_price": F.col("latest.close_price"),
        "age_ms": millis_between(ended_at, "time"),
    }
    is_fresh = F.col("time") <= shift_timestamp(ended_at, max_age)
    return (
        series.running(latest=running_max("bar"))
        .rows.where(F.col("lookup_id").isNotNull())
        .select(
            "lookup_id",
            *(
                F.when(is_fresh, value).alias(name)
                for name, value in result_cols.items()
            )
        )
    )
