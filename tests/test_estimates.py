"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest

from barsmith.functions.columns import BAR_KEY, PRICES
from barsmith.operators.feed_stats import compute_activity_counts
from barsmith.plans.analytics import queries as analytics
from barsmith.plans.live import queries as live
from barsmith.plans.topic import queries as topic
from tests.compare import to_sorted_rows, select


def index_by_key(rows: list[tuple]) -> dict[tuple, tuple]:
    by_key = {row[:2]: row[2:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_quantiles(
    estimates: list,
    quantiles: tuple[float, ...],
    sorted_values: list,
    relative_error: float,
) -> None:
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        target_rank = quantile * len(sorted_values)
        rank_tolerance = relative_error * len(sorted_values) + 1
        assert (
            estimate
            in sorted_values[
                max(math.ceil(target_rank - rank_tolerance), 1)
                - 1 : math.floor(target_rank + rank_tolerance)
            ]
        )


def test_delay_quantiles(setting):
    spark, data_dir = setting
    delays_expr = (
        "list_sort(list(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)))"
    )
    expected = index_by_key(
        select(
            data_dir,
            f"SELECT partition_id, received_at::DATE, {delays_expr} FROM ticks GROUP BY 1, 2",
        )
    )
    actual = index_by_key(to_sorted_rows(topic.delay_quantiles(spark, data_dir)))
    assert actual.keys() == expected.keys()
    for key, (count, *estimates, max_delay) in actual.items():
        (delays,) = expected[key]
        assert (count, max_delay) == (len(delays), delays[-1])
        assert_quantiles(estimates, (0.5, 0.95, 0.99), delays, 0.001)


def test_price_quantile_bars(setting):
    spark, data_dir = setting
    prices_sql = "SELECT symbol, date_trunc('hour', event_time), list_sort(list(price)) FROM finite_ticks GROUP BY 1, 2"
    expected = index_by_key(select(data_dir, prices_sql))
    actual = index_by_key(
        to_sorted_rows(analytics.price_quantile_bars(spark, data_dir))
    )
    assert actual.keys() == expected.keys()
    for key, (count, low, *estimates, high) in actual.items():
        (prices,) = expected[key]
        assert (count, low, high) == (len(prices), prices[0], prices[-1])
        assert_quantiles(estimates, (0.25, 0.5, 0.75), prices, 0.01)


def test_active_symbol_counts(setting):
    spark, data_dir = setting
    counts_sql = """
        SELECT frame, date_trunc(frame, event_time), count(*), count(DISTINCT symbol),
            count(DISTINCT (symbol, window_start))
        FROM valid_ticks, (VALUES ('hour'), ('day')) frames(frame)
        WHERE symbol IS NOT NULL
        GROUP BY 1, 2"""
    expected = index_by_key(select(data_dir, counts_sql))
    actual = index_by_key(to_sorted_rows(topic.active_symbol_counts(spark, data_dir)))
    assert actual.keys() == expected.keys()
    for key, (tick_count, *estimates) in actual.items():
        assert tick_count == expected[key][0]
        assert estimates == pytest.approx(expected[key][1:], rel=0.05, abs=2)


def test_active_symbol_counts_when_cardinality_exceeds_exact_sketch_capacity(spark):
    records = spark.range(400_000).selectExpr(
        "string(id div 2) AS symbol",
        "'1' AS price_text",
        "timestamp_seconds(id % 2 * 60) AS event_time",
    )
    for *_, tick_count, symbol_count, bar_count in to_sorted_rows(
        compute_activity_counts(records)
    ):
        assert (tick_count, symbol_count, bar_count) == pytest.approx(
            (400_000, 200_000, 400_000), rel=0.05
        )


def test_relaxed_bars_differ_from_exact_bars_only_by_late_ticks(setting):
    spark, data_dir = setting
    bounds_sql = """
        SELECT symbol, window_start, arg_min(price, arrival), max(price), min(price), arg_max(price, arrival),
            count(*) FILTER (window_start = reached), count(*)
        FROM (SELECT *, max(window_start) OVER (ORDER BY arrival) AS reached FROM finite_ticks)
        WHERE window_start < (SELECT max(window_start) FROM finite_ticks)
        GROUP BY 1, 2"""
    expected = index_by_key(select(data_dir, bounds_sql))
    actual = index_by_key(
        to_sorted_rows(
            live.relaxed_bars_stream(spark, data_dir).select(
                *BAR_KEY, *PRICES, "tick_count"
            )
        )
    )
    assert actual.keys() <= expected.keys()
    for key, (*prices, on_time_count, total_count) in expected.items():
        assert on_time_count <= actual.get(key, [0])[-1] <= total_count
        if on_time_count == total_count:
            assert actual[key] == (*prices, total_count)
