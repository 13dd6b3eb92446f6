"""Small test cases with hand-computed or brute-force expected results. Malformed prices are synthetic."""

import math
import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from barsmith.operators.interleaving import find_order_sensitive_bars
from barsmith.operators.salvage import salvage_ticks
from barsmith.operators.skew import salted_join
from barsmith.plans.catalog import discover_queries
from tests.compare import to_sorted_rows, assert_same_rows, select
from tests.rows import (
    make_tick_records,
    timestamp_at,
    create_df,
    make_minute_bars,
    write_tables,
)

PRICE_FORMAT_CASES = {
    **dict.fromkeys(["$1,234.50", "1.234,50", "1 234,5 €", "1'234.50"], (1234.5, True)),
    **dict.fromkeys(["1\N{NO-BREAK SPACE}234.5", "1_234.5", "1234,5"], (1234.5, True)),
    "1,234": (1234.0, True),
    "7,500": (7.5, False),
    "1,234,567": (1234567.0, False),
    "\N{NO-BREAK SPACE}12": (12.0, False),
    **dict.fromkeys(
        ["12 34", "1$2", "1,23,4", "1.234.5", "1,234,5", "_1", "$", "-1,5", "$0", "abc"]
    ),
}


def epoch_micros(seconds: float) -> int:
    return round(timestamp_at(seconds).timestamp() * 1e6)


def make_flat_bars(symbol: str, closes: list[float]) -> list[tuple]:
    return make_minute_bars(symbol, [(close,) * 4 for close in closes])


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: to_sorted_rows(
        discover_queries()[query](spark, write_tables(tmp_path, **tables))
    )


def test_salvage_ticks_parses_nonstandard_price_formats(spark):
    rows = make_tick_records(
        (0, text) for text in ["1234", *PRICE_FORMAT_CASES]
    ) + make_tick_records([(0, "2,5")], None, first_offset=99)
    actual_df = salvage_ticks(create_df(spark, "ticks", rows)).select(
        "price_text", "price", "is_plausible"
    )
    assert_same_rows(
        actual_df,
        [
            ("2,5", 2.5, None),
            *(
                (text, *expected)
                for text, expected in PRICE_FORMAT_CASES.items()
                if expected
            ),
        ],
    )


def test_order_sensitive_ranges_match_brute_force_interleavings(spark):
    rng, rows, expected = random.Random(3), [], []
    for topic in range(25):
        ticks = [
            (
                3 * topic + i % 3,
                f"{topic}{rng.choice('AAB')}",
                rng.randrange(3),
                i + 1.0,
            )
            for i in range(7)
        ]
        for i, (partition, symbol, minute, price) in enumerate(ticks):
            rows.append(
                (
                    partition,
                    i,
                    symbol,
                    str(price),
                    timestamp_at(60 * minute),
                    timestamp_at(i),
                )
            )
        interleavings, outcomes = set(
            permutations(tick[0] for tick in ticks)
        ), defaultdict(list)
        for interleaving, clock in (
            (interleaving, clock)
            for interleaving in interleavings
            for clock in ("symbol", "partition")
        ):
            queues, stream_times, bars = (
                {p: [tick for tick in ticks if tick[0] == p] for p in interleaving},
                {},
                defaultdict(list),
            )
            for partition, symbol, minute, price in (
                queues[p].pop(0) for p in interleaving
            ):
                clock_key = symbol if clock == "symbol" else partition
                if minute >= stream_times.get(clock_key, 0):
                    stream_times[clock_key] = minute
                    bars[clock, symbol, epoch_micros(60 * minute)].append(price)
            for bar_key, prices in bars.items():
                outcomes[bar_key].append((prices[0], prices[-1]))
        for bar_key, open_close_pairs in outcomes.items():
            (opens, closes), may_be_missing = zip(*open_close_pairs, strict=True), len(
                open_close_pairs
            ) < len(interleavings)
            if len(set(open_close_pairs)) > 1 or may_be_missing:
                expected.append(
                    (
                        *bar_key,
                        min(opens),
                        max(opens),
                        min(closes),
                        max(closes),
                        may_be_missing,
                    )
                )
    assert_same_rows(
        find_order_sensitive_bars(create_df(spark, "ticks", rows)).drop(
            "partition_count"
        ),
        expected,
    )


def test_breakout_backtest_matches_sequential_reference(setting):
    spark, data_dir = setting
    bars_by_symbol, expected = defaultdict(list), []
    columns = "symbol, window_start, open_price, high_price, low_price, close_price"
    for symbol, *bar in select(
        data_dir, f"SELECT {columns} FROM sound_bars ORDER BY window_start"
    ):
        bars_by_symbol[symbol].append(bar)
    for symbol, bars in bars_by_symbol.items():
        entry = None
        for i in range(20, len(bars) - 1):
            close, fill = bars[i][4], bars[i + 1][:2]
            if not entry and close > max(bar[2] for bar in bars[i - 20 : i]):
                entry = fill
            elif entry and close < min(bar[3] for bar in bars[i - 10 : i]):
                expected.append((symbol, *entry, *fill, fill[1] / entry[1]))
                entry = None
        expected += [(symbol, *entry, None, None, None)] if entry else []
    assert_same_rows(discover_queries()["breakout_backtest"](spark, data_dir), expected)


def test_bar_patterns_match_at_exact_thresholds(answer):
    prices = [
        (10, 20, 10, 11),
        (12, 14, 10, 13),
        (14, 14, 11, 11),
        (11, 15, 11, 15),
        (5, 5, 5, 5),
        (13, 15, 11, 12),
    ]
    expected_patterns = [
        (0, "doji"),
        (0, "shooting_star"),
        (60, "hammer"),
        (120, "bearish_engulfing"),
        (300, "shooting_star"),
    ]
    actual = answer("bar_patterns", bar_history=make_minute_bars("A", prices))
    assert actual == [
        ("A", epoch_micros(second), name) for second, name in expected_patterns
    ]


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(answer):
    actual = answer(
        "max_drawdown",
        bar_history=make_flat_bars("A", [4, 4, 2, 2, 4, 8, 4])
        + make_flat_bars("B", [1, 1, 2]),
    )
    assert actual == [
        ("A", 0.5, epoch_micros(0), epoch_micros(120), epoch_micros(240)),
        ("B", 0.0, None, None, None),
    ]


def test_top_movers_breaks_ties_by_symbol_and_limits_to_ten(answer):
    bars = [bar for symbol in "abcdefghijZ" for bar in make_flat_bars(symbol, [1, 2])]
    actual = answer(
        "top_movers",
        bar_history=bars
        + make_flat_bars("down", [4, 1])
        + make_flat_bars("level", [1, 9, 1]),
    )
    gainers = [
        (epoch_micros(0), "gainer", rank, symbol, 2.0)
        for rank, symbol in enumerate("Zabcdefghi", 1)
    ]
    assert_same_rows(actual, [*gainers, (epoch_micros(0), "loser", 1, "down", 0.25)])


def test_market_index_compounds_mean_returns_regardless_of_price_scale(answer):
    actual = answer(
        "market_index",
        bar_history=make_flat_bars("A", [1, 4, 4])
        + make_flat_bars("B", [900, 900, 100]),
    )
    assert_same_rows(
        actual,
        [(epoch_micros(60), 2, 1, 0, 200.0), (epoch_micros(120), 2, 0, 1, 200 / 3)],
        1e-12,
    )


def test_consumer_lag_includes_records_received_at_commit_time(answer):
    commits = [
        ("g", 0, 9, timestamp_at(4)),
        ("g", 0, 2, timestamp_at(6)),
        ("g", 0, 3, timestamp_at(6)),
        ("g", 0, 99, timestamp_at(6.5)),
        ("g", 0, 1, timestamp_at(50)),
    ]
    actual = answer(
        "consumer_lag",
        ticks=make_tick_records([(0, None)] * 3, first_offset=5),
        offset_commits=commits,
    )
    assert [row[3:] for row in actual] == [
        (9, None, None),
        (3, 7, 4),
        (99, 7, 0),
        (1, 8, 7),
    ]


def test_late_drops_are_attributed_to_first_tick_with_max_event_time(answer):
    ticks = make_tick_records(
        [
            (120, "1"),
            (120, "1"),
            (10, "1"),
            (119, "1"),
            (20, "1"),
            (999, "x"),
            (121, "1"),
            (0, "1"),
        ]
    )
    assert answer("late_drop_causes", ticks=ticks) == [
        (0, 0, "A", 120_000, 3, 2),
        (0, 6, "A", 115_000, 1, 1),
    ]


def test_grace_period_end_is_exclusive(answer):
    actual = answer(
        "grace_loss_report",
        ticks=make_tick_records([(65, "1")])
        + make_tick_records([(0, "1"), (59, "1")], "B", 1),
    )
    assert len(actual) == 18 and {row[2] for row in actual} == {3}
    assert [row for row in actual if row[3]] == [
        ("all", grace, 3, 2, 1) for grace in (0, 1, 5)
    ]


def test_stream_time_is_monotonic(answer):
    ticks = make_tick_records([(100, "1"), (5, "1"), (900, "x")]) + make_tick_records(
        [(61, "1")], first_offset=120
    )
    expected = [
        (epoch_micros(0), 2, epoch_micros(100), 99_000),
        (epoch_micros(120), 1, epoch_micros(100), -20_000),
    ]
    assert answer("stream_time_history", ticks=ticks) == expected


def test_bar_reconcile_compares_prices_at_published_precision(answer):
    history = make_flat_bars("A", [1.0000004, 1.0000005, math.nan, None, 1, 1])
    payloads = {
        0: "1,1,1,1",
        1: "1,1,1,1",
        2: "NaN,NaN,NaN,NaN",
        3: "1,1,1,1",
        4: None,
        9: "1,1,1,1",
    }
    messages = [
        (0, minute, "A", f"2024-01-01T00:0{minute}", payload, timestamp_at(0))
        for minute, payload in payloads.items()
    ]
    assert [
        row[2:]
        for row in answer("bar_reconcile", bar_history=history, bar_messages=messages)
    ] == [(2, 2, 1, 2)]


def test_version_history_skips_duplicates_and_continues_numbering_after_tombstone(
    answer,
):
    payloads = [
        None,
        "0,NaN,1,1",
        "-0,NaN,1.0,1",
        "junk",
        None,
        None,
        "0,NaN,1,1",
        "2,2,2,2",
    ]
    messages = [
        (0, offset, "A", "2024-01-01T00:00", payload, timestamp_at(offset))
        for offset, payload in enumerate(payloads)
    ]
    actual = [
        (row[2], *row[7:])
        for row in answer("bar_version_history", bar_messages=messages)
    ]
    assert actual == [
        (1, epoch_micros(1), epoch_micros(4)),
        (2, epoch_micros(6), epoch_micros(7)),
        (3, epoch_micros(7), None),
    ]


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(cramped):
    left_df = cramped.range(9000).selectExpr(
        "id", "CASE WHEN id < 6000 THEN 0 WHEN id > 6100 THEN id END AS key"
    )
    right_df = cramped.range(8000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(left_df, right_df, ["key"], "left")
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "key", ["id", "floor(log2(id))"], ids=["no hot key", "hot keys of many sizes"]
)
def test_salted_join_plans_single_join_with_or_without_hot_keys(
    cramped, capsys, key, how
):
    left_df = cramped.range(4096).selectExpr("id", f"{key} AS key")
    right_df = cramped.range(22).selectExpr(
        "nullif(id div 2, 0) AS key", "-id AS value"
    )
    joined_df = salted_join(left_df, right_df, ["key"], how)
    joined_df.explain()
    assert capsys.readouterr().out.count("Join ") == 1
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
