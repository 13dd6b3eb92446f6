"""Range bars: a bar closes on the tick at which its high/low ratio reaches a given threshold.

Each bar boundary depends on the previous one, so the computation is sequential. To parallelize a high-volume symbol
anyway, its blocks are processed in three steps. Other symbols need only the last:

1. Each chunk of a block computes its state transitions for *any* incoming open bar. That bar can only close on a
   tick that sets a new high or low for the chunk, and most of these cases quickly converge, so few transitions remain.
2. The transitions are applied in order, giving the actual open bar at the start of each block.
3. Each block builds its bars from that state, and partial bars are merged across blocks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import PRICES, floor_div
from barsmith.functions.ohlc import rollup_ohlc
from barsmith.operators.series import BLOCK, Series
from barsmith.operators.tick_series import build_tick_series

TICKS_PER_CHUNK = 2_000_000

# The state before a tick: the high and low of the open bar, and the number of closed bars.
_EMPTY_BAR_STATE = {"open_high": -math.inf, "open_low": math.inf, "ended": 0}
_OPEN_BAR_FIELDS = "open_high double, open_low double, ended bigint"
_BLOCK_FIELDS = f"symbol string, {BLOCK} int"
_TRANSITION_SCHEMA = f"{_BLOCK_FIELDS}, piece bigint, place bigint, high double, low double, {_OPEN_BAR_FIELDS}"
_PARTIAL_BAR_SCHEMA = (
    f"{_BLOCK_FIELDS}, position int, bar_no bigint, first_time bigint, last_time bigint, "
    f"{', '.join(f'{name} double' for name in PRICES)}, tick_count bigint"
)


def build_range_bars(
    records: DataFrame, ratio: float = 1.01, ticks_per_piece: int = TICKS_PER_CHUNK
) -> DataFrame:
    """Group each symbol's ticks, in event-time order, into bars that close once ``high >= ratio * low``."""
    series = build_tick_series(records)
    series = series.with_columns(
        position=F.row_number().over(series.within_block()) - 1
    )
    columns = [
        "symbol",
        BLOCK,
        "position",
        F.unix_micros("event_time").alias("time"),
        "price",
    ]
    if series.has_cuts:
        series = series.with_block_values(
            _compute_block_start_states(series, ratio, ticks_per_piece)
        )
        columns += _EMPTY_BAR_STATE
    return (
        series.blocked.repartition(*series.keys)
        .sortWithinPartitions(*series.keys, *series.order)
        .select(*columns)
        .mapInPandas(partial(_build_partial_range_bars, ratio), _PARTIAL_BAR_SCHEMA)
        .groupBy("symbol", "bar_no")
        .agg(
            F.timestamp_micros(F.min("first_time")).alias("first_time"),
            F.timestamp_micros(F.max("last_time")).alias("last_time"),
            *rollup_ohlc(F.struct(BLOCK, "position")),
            F.sum("tick_count").alias("tick_count"),
        )
        .withColumn("is_closed", F.col("high_price") >= F.col("low_price") * ratio)
    )


def _compute_block_start_states(
    series: Series, ratio: float, ticks_per_piece: int
) -> DataFrame:
    return (
        series.cut_rows()
        .select(
            *series.keys,
            floor_div("position", ticks_per_piece).alias("piece"),
            "position",
            "price",
        )
        .groupBy(*series.keys, "piece")
        .applyInPandas(
            lambda key, ticks: _compute_transitions(ratio, key, ticks),
            _TRANSITION_SCHEMA,
        )
        .repartition("symbol")
        .sortWithinPartitions(*series.keys, "piece", "place")
        .mapInPandas(
            partial(_apply_transitions, ratio), f"{_BLOCK_FIELDS}, {_OPEN_BAR_FIELDS}"
        )
    )


def _find_next_bar_start(
    prices: np.ndarray,
    ratio: float,
    start: int,
    high: float = -math.inf,
    low: float = math.inf,
) -> int | None:
    """Scan from ``start`` and return the index after the tick that closes the open bar, or None if it stays open."""
    window_size = 128
    while start < len(prices):
        window = prices[start : start + window_size]
        highs = np.maximum(np.maximum.accumulate(window), high)
        lows = np.minimum(np.minimum.accumulate(window), low)
        is_closed = highs >= ratio * lows
        if is_closed[-1]:
            return start + int(is_closed.argmax()) + 1
        start = start + window_size
        window_size = window_size * 4
        high = highs[-1]
        low = lows[-1]
    return None


def _compute_transitions(ratio: float, key: tuple, ticks: pd.DataFrame) -> pd.DataFrame:
    """Compute the chunk's closed bar count and final open bar for each tick that could close an incoming bar."""
    prices = ticks.sort_values("position")["price"].to_numpy()
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    suffix_highs = np.append(np.maximum.accumulate(prices[::-1])[::-1], -math.inf)
    suffix_lows = np.append(np.minimum.accumulate(prices[::-1])[::-1], math.inf)
    is_new_extreme = np.append(True, (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1]))

    memo: dict[int, tuple[int, int]] = {}
    last_index_by_outcome = {}
    for index in np.flatnonzero(
        is_new_extreme[: _find_next_bar_start(prices, ratio, 0)]
    ).tolist():
        bar_starts = [index + 1]
        while bar_starts[-1] not in memo and (
            next_start := _find_next_bar_start(prices, ratio, bar_starts[-1])
        ):
            bar_starts.append(next_start)
        last_start, closed_count = memo.get(bar_starts[-1], (bar_starts[-1], 0))
        memo.update(
            {
                start: (last_start, closed_count + steps)
                for steps, start in enumerate(reversed(bar_starts))
            }
        )
        # A later close never leads to earlier closes, so indices with the same outcome are adjacent. Keep the last.
        last_index_by_outcome[memo[index + 1]] = index
    return pd.DataFrame(
        (
            *key,
            index,
            highs[index],
            lows[index],
            suffix_highs[start],
            suffix_lows[start],
            closed_count + 1,
        )
        for (start, closed_count), index in last_index_by_outcome.items()
    )


def _apply_transitions(
    ratio: float, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Apply sorted transitions, yielding the open bar and closed bar count at the start of each block."""
    transitions = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    for symbol, symbol_transitions in groupby(transitions, key=lambda row: row[0]):
        high, low, closed_count = _EMPTY_BAR_STATE.values()
        start_states = []
        for (block, chunk), chunk_transitions in groupby(
            symbol_transitions, key=lambda row: row[1:3]
        ):
            if chunk == 0:
                start_states.append((symbol, block, high, low, closed_count))
            for (
                *_,
                prefix_high,
                prefix_low,
                open_high,
                open_low,
                chunk_closed_count,
            ) in chunk_transitions:
                high = max(high, prefix_high)
                low = min(low, prefix_low)
                if high >= ratio * low:
                    high = open_high
                    low = open_low
                    closed_count = closed_count + chunk_closed_count
                    break
        yield pd.DataFrame(start_states)


def _build_partial_range_bars(
    ratio: float, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Stream through sorted blocks, yielding the partial bars of each batch."""
    high, low, closed_count = _EMPTY_BAR_STATE.values()
    for ticks in batches:
        prices = ticks["price"].to_numpy()
        positions = ticks["position"].to_numpy()
        block_starts = np.union1d(0, np.flatnonzero(positions == 0)).tolist()
        start_states = (
            ticks.iloc[block_starts]
            .reindex(columns=[*_EMPTY_BAR_STATE])
            .fillna(_EMPTY_BAR_STATE)
            .itertuples(index=False)
        )
        bar_no_by_start = {}
        for (start, end), start_state in zip(
            pairwise([*block_starts, len(ticks)]), start_states, strict=True
        ):
            if positions[start] == 0:
                high, low, closed_count = start_state
            while start < end:
                bar_no_by_start[start] = int(closed_count) + 1
                if next_start := _find_next_bar_start(
                    prices[:end], ratio, start, high, low
                ):
                    start = next_start
                    high = -math.inf
                    low = math.inf
                    closed_count = closed_count + 1
                else:
                    start, high, low = (
                        end,
                        prices[start:end].max(initial=high),
                        prices[start:end].min(initial=low),
                    )
        yield _aggregate_tick_runs(ticks, bar_no_by_start)


def _aggregate_tick_runs(
    ticks: pd.DataFrame, bar_no_by_start: dict[int, int]
) -> pd.DataFrame:
    """Aggregate each run of ticks into one row. ``bar_no_by_start`` maps a run's start index to its bar number."""
    prices = ticks["price"].to_numpy()
    times = ticks["time"].to_numpy()
    starts = np.array([*bar_no_by_start])
    last_indices = np.append(starts[1:], len(ticks)) - 1
    return ticks.iloc[starts][["symbol", BLOCK, "position"]].assign(
        bar_no=[*bar_no_by_start.values()],
        first_time=times[starts],
        last_time=times[last_indices],
        open_price=prices[starts],
        high_price=np.maximum.reduceat(prices, starts),
        low_price=np.minimum.reduceat(prices, starts),
        close_price=prices[last_indices],
        tick_count=last_indices - starts + 1,
    )
