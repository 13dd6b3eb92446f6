"""Tests comparing recursive and iterative operators with brute-force reference implementations."""

import math
import random
import statistics
from itertools import accumulate, groupby, pairwise

import pytest

from barsmith.operators import indicators
from barsmith.operators.components import find_component_roots
from barsmith.operators.correlation import correlated_pairs
from barsmith.operators.price_bands import compute_price_bands
from barsmith.operators.range_bars import build_range_bars
from barsmith.plans.analytics import queries as analytics
from barsmith.plans.plain_sql import plain_sql
from barsmith.plans.topic import queries as topic
from barsmith.sources.datasets import read_table
from tests.compare import to_sorted_rows, assert_matches_sql, assert_same_rows, select
from tests.rows import make_tick_records, create_df, make_minute_bars, write_tables


def query_grouped_rows(data_dir: str, sql: str, keys: int = 1):
    """Group consecutive rows by their first ``keys`` columns and yield each group's key and remaining columns."""
    for key, rows in groupby(select(data_dir, sql), key=lambda row: row[:keys]):
        yield *key, *list(zip(*rows, strict=True))[keys:]


def bars_by_symbol(data_dir: str):
    columns = "symbol, window_start, open_price, high_price, low_price, close_price"
    return query_grouped_rows(
        data_dir, f"SELECT {columns} FROM sound_bars ORDER BY symbol, window_start"
    )


def make_symbol_rows(symbol: str, *columns) -> list[tuple]:
    return [(symbol, *row) for row in zip(*columns, strict=True)]


def expected_macd(
    data_dir: str, fast_period: int = 12, slow_period: int = 26, signal_period: int = 9
) -> list[tuple]:
    def compute_ema(values, period: int) -> list[float]:
        return list(
            accumulate(
                values, lambda mean, value: mean + (value - mean) * 2 / (period + 1)
            )
        )

    rows = []
    for symbol, window_starts, *_, closes in bars_by_symbol(data_dir):
        emas = compute_ema(closes, fast_period), compute_ema(closes, slow_period)
        macd = [fast_ema - slow_ema for fast_ema, slow_ema in zip(*emas, strict=True)]
        rows += make_symbol_rows(
            symbol, window_starts, *emas, macd, compute_ema(macd, signal_period)
        )
    return rows


def test_macd_lines(setting):
    spark, data_dir = setting
    assert_same_rows(
        analytics.macd_lines(spark, data_dir), expected_macd(data_dir), 1e-10
    )


def test_macd_lines_when_signal_period_equals_fast_period(spark, awkward_dir):
    actual = indicators.compute_macd(
        read_table(spark, awkward_dir, "bar_history"), 5, 35, 5
    )
    assert_same_rows(actual, expected_macd(awkward_dir, 5, 35, 5), 1e-10)


def test_rsi_atr(setting):
    def apply_wilder_smoothing(values: list[float]) -> list[float]:
        if len(values) < 14:
            return []
        initial_mean = statistics.fmean(values[:14])
        return list(
            accumulate(
                values[14:],
                lambda mean, value: (13 * mean + value) / 14,
                initial=initial_mean,
            )
        )

    (spark, data_dir), expected = setting, []
    for symbol, window_starts, _, highs, lows, closes in bars_by_symbol(data_dir):
        changes = [close - prev_close for prev_close, close in pairwise(closes)]
        gains, losses = (
            apply_wilder_smoothing([max(sign * change, 0) for change in changes])
            for sign in (1, -1)
        )
        rsi = [
            100 * gain / (gain + loss) if gain + loss else 50.0
            for gain, loss in zip(gains, losses, strict=True)
        ]
        atr = apply_wilder_smoothing(
            [
                max(prices) - min(prices)
                for prices in zip(highs[1:], lows[1:], closes[:-1], strict=True)
            ]
        )
        warmup_nulls = [None] * min(14, len(window_starts))
        expected += make_symbol_rows(
            symbol, window_starts, warmup_nulls + rsi, warmup_nulls + atr
        )
    assert_same_rows(analytics.rsi_atr(spark, data_dir), expected, 1e-10)


def test_rsi_is_stable_over_thousands_of_flat_bars(cramped):
    closes = [1.0, 4.0] + [3.0] * 3000
    history = create_df(
        cramped,
        "bar_history",
        make_minute_bars("A", [(close,) * 4 for close in closes]),
    )
    assert [
        rsi for _, _, rsi, _ in to_sorted_rows(indicators.compute_rsi_atr(history))[14:]
    ] == pytest.approx([75.0] * 2988)


def test_heikin_ashi_bars(setting):
    (spark, data_dir), expected = setting, []
    for symbol, window_starts, opens, highs, lows, closes in bars_by_symbol(data_dir):
        ha_closes = [
            sum(prices) / 4 for prices in zip(opens, highs, lows, closes, strict=True)
        ]
        ha_opens = list(
            accumulate(
                ha_closes[:-1],
                lambda prev_open, prev_close: (prev_open + prev_close) / 2,
                initial=(opens[0] + closes[0]) / 2,
            )
        )
        expected += make_symbol_rows(
            symbol,
            window_starts,
            ha_opens,
            map(max, highs, ha_opens, ha_closes),
            map(min, lows, ha_opens, ha_closes),
            ha_closes,
        )
    assert_same_rows(analytics.heikin_ashi_bars(spark, data_dir), expected, 1e-12)


def expected_range_bars(data_dir: str) -> list[tuple]:
    rows = []
    ticks_sql = (
        "SELECT symbol, event_time, price FROM finite_ticks ORDER BY symbol, event_no"
    )
    for symbol, event_times, prices in query_grouped_rows(data_dir, ticks_sql):
        start_idx, bar_no = 0, 1
        for end_idx in range(len(prices)):
            bar_prices = prices[start_idx : end_idx + 1]
            is_closed = max(bar_prices) >= 1.01 * min(bar_prices)
            if is_closed or end_idx == len(prices) - 1:
                summary = (
                    bar_prices[0],
                    max(bar_prices),
                    min(bar_prices),
                    bar_prices[-1],
                    len(bar_prices),
                    is_closed,
                )
                rows.append(
                    (
                        symbol,
                        bar_no,
                        event_times[start_idx],
                        event_times[end_idx],
                        *summary,
                    )
                )
                start_idx, bar_no = end_idx + 1, bar_no + 1
    return rows


def test_range_bars(setting):
    spark, data_dir = setting
    assert_same_rows(topic.range_bars(spark, data_dir), expected_range_bars(data_dir))


@pytest.mark.parametrize(("drift", "noise"), [(0.0, 0.002), (0.0007, 0.0), (0.0, 0.0)])
def test_range_bars_across_many_chunks(spark, tmp_path, drift, noise):
    """Include a steady trend, where bar boundaries computed from different starting ticks never converge."""
    rng = random.Random(3)
    prices = accumulate(
        range(3000),
        lambda price, _: price * math.exp(rng.gauss(drift, noise)),
        initial=100.0,
    )
    data_dir = write_tables(
        tmp_path,
        ticks=make_tick_records(
            (second, repr(price)) for second, price in enumerate(prices)
        ),
    )
    bars = build_range_bars(read_table(spark, data_dir, "ticks"), ticks_per_piece=41)
    assert_same_rows(bars, expected_range_bars(data_dir))


def expected_price_bands(data_dir: str) -> list[tuple]:
    rows = []
    ticks_sql = "SELECT symbol, date_trunc('hour', event_time), price FROM finite_ticks ORDER BY ALL"
    for symbol, hour, prices in query_grouped_rows(data_dir, ticks_sql, keys=2):
        prev_inliers, inliers = (), prices
        while len(inliers) != len(prev_inliers):
            log_prices = [math.log(price) for price in inliers]
            mean, max_deviation = (
                statistics.fmean(log_prices),
                3 * statistics.pstdev(log_prices) + 1e-6,
            )
            prev_inliers, inliers = inliers, [
                price
                for price in inliers
                if abs(math.log(price) - mean) <= max_deviation
            ]
        rows.append(
            (
                symbol,
                hour,
                min(inliers),
                math.exp(mean),
                max(inliers),
                len(inliers),
                len(prices) - len(inliers),
            )
        )
    return rows


def test_price_bands(setting):
    spark, data_dir = setting
    assert_same_rows(
        analytics.robust_price_bands(spark, data_dir),
        expected_price_bands(data_dir),
        1e-12,
    )


@pytest.mark.parametrize("ticks_per_row", [10, 10_000])
def test_price_bands_when_each_iteration_removes_one_outlier(
    spark, tmp_path, ticks_per_row
):
    prices_with_outliers = ["1"] * 100 + [
        repr(math.exp(8.0**power)) for power in range(-3, 3)
    ]
    prices_by_symbol = {
        "layered": prices_with_outliers,
        "even": ["2", "3"] * 20,
        "small": ["4", "400"],
    }
    records = [
        record
        for symbol, texts in prices_by_symbol.items()
        for record in make_tick_records(enumerate(texts), symbol)
    ]
    data_dir = write_tables(tmp_path, ticks=records)
    bands = to_sorted_rows(
        compute_price_bands(
            read_table(spark, data_dir, "ticks"), ticks_per_row=ticks_per_row
        )
    )
    assert_same_rows(bands, expected_price_bands(data_dir), 1e-12)
    assert [removed_count for *_, removed_count in bands] == [0, 6, 0]


def test_correlations_are_independent_of_tile_size(spark, awkward_dir):
    pairs = correlated_pairs(
        read_table(spark, awkward_dir, "bar_history"), symbols_per_tile=2
    ).toArrow()
    assert len(pairs) > 5
    assert_matches_sql(pairs, awkward_dir, plain_sql(analytics.correlated_pairs), 1e-11)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_nodes = random.Random(5).sample(range(300), 300)
    star_edges = [(599, leaf) for leaf in range(300, 599)]
    cycle_edges = [(600, 601), (601, 602), (602, 600), (601, 600)]
    edges = spark.createDataFrame(
        [*pairwise(chain_nodes), *star_edges, *cycle_edges, (900, 900)],
        "one int, other int",
    )
    expected = [(node, node - node % 300) for node in range(603) if node % 300]
    assert_same_rows(find_component_roots(edges), expected)
