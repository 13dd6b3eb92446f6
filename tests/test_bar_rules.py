"""Test batch and streaming OHLC bar aggregation against worked examples and a reference implementation.

The malformed price strings are synthetic test data.
"""

import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.functions.columns import PRICES
from barsmith.functions.prices import PriceRule
from barsmith.operators.bars import build_live_bars
from barsmith.operators.codec import encode
from barsmith.operators.ticks import parse_priced_ticks
from barsmith.sinks.streams import FolderSink
from barsmith.streaming.bar_jobs import (
    final_bars_job,
    symbol_bars_job,
    updating_bars_job,
)
from barsmith.streaming.exact_bars import Windowing
from tests.compare import to_sorted_rows
from tests.rows import Inbox, make_tick_records, timestamp_at, create_df

CLOSING_TICK = (600, "1")
# Each example holds (seconds, price text) ticks in arrival order and the expected (open, high, low, close) per minute.
EXAMPLES = {
    "plain": (
        [(5, "10.25"), (15, "11.3"), (25, "9.8"), (40, "12")],
        {0: (10.25, 12, 9.8, 12)},
    ),
    "late ticks are dropped": (
        [
            (10, "1"),
            (65, "2"),
            (20, "3"),
            (67, "5"),
            (120, "6"),
            (119.999, "6.5"),
            (90, "9"),
            (130, "7"),
        ],
        {0: (1, 1, 1, 1), 1: (2, 5, 2, 5), 2: (6, 7, 6, 7)},
    ),
    "arrival decides open and close": (
        [(40, "10"), (20, "12"), (30, "11")],
        {0: (10, 12, 10, 11)},
    ),
    "junk moves no clock": (
        [(10, "1"), (300, "abc"), (300, "-1"), (300, None), (20, "2")],
        {0: (1, 2, 1, 2)},
    ),
    "empty minutes have no bar": (
        [(10, "1"), (190, "2")],
        {0: (1, 1, 1, 1), 3: (2, 2, 2, 2)},
    ),
    "NaN first": (
        [(1, "NaN"), (2, "5"), (3, "4")],
        {0: (math.nan, math.nan, math.nan, 4)},
    ),
    "NaN later": ([(1, "5"), (2, "NaN"), (3, "4")], {0: (5, 5, 4, 4)}),
    "infinities": (
        [(1, "5"), (2, "Infinity"), (3, "-Infinity"), (4, "NaN")],
        {0: (5, math.inf, 5, math.nan)},
    ),
}
EXAMPLE_RECORDS = [
    (partition, *record[1:])
    for partition, (name, (ticks, _)) in enumerate(EXAMPLES.items())
    for record in make_tick_records([*ticks, CLOSING_TICK], symbol=name)
]
NUMBERS = ["1", "2", "3", "0", "-0", "-1", "NaN", "Infinity", "-Infinity"]


def epoch_micros(seconds: int) -> int:
    return int(timestamp_at(seconds).timestamp()) * 1_000_000


def to_exact_reprs(bars) -> list[str]:
    """Return sorted bars as repr strings so that NaN equals NaN and 0.0 differs from -0.0."""
    rows = (
        bars
        if isinstance(bars, list)
        else bars.select("symbol", "window_start", *PRICES)
    )
    return [repr(row) for row in to_sorted_rows(rows)]


def expected_example_bars() -> list[tuple]:
    return [
        (name, epoch_micros(60 * minute), *map(float, prices))
        for name, (_, bars) in EXAMPLES.items()
        for minute, prices in bars.items()
    ]


def expected_closed_bars(
    symbol: str, ticks: list[tuple[int, str]], size: int, grace: int
) -> list[tuple]:
    def is_closed(start: int, seen_ticks: list) -> bool:
        return any(event_time >= start + size + grace for event_time, _ in seen_ticks)

    windows = defaultdict(list)
    for i, (event_time, text) in enumerate(ticks):
        if not is_closed(event_time - event_time % size, ticks[:i]):
            windows[event_time - event_time % size].append(float(text))
    # Python's max and min only replace a value with a strictly greater or smaller one, matching a bar's high and low.
    return [
        (symbol, epoch_micros(start), prices[0], max(prices), min(prices), prices[-1])
        for start, prices in windows.items()
        if is_closed(start, ticks)
    ]


def test_batch_bars_match_examples(any_session):
    bars = build_live_bars(
        parse_priced_ticks(create_df(any_session, "ticks", EXAMPLE_RECORDS[::-1])),
        ["symbol"],
    )
    assert to_exact_reprs(bars.where("is_closed")) == to_exact_reprs(
        expected_example_bars()
    )
    assert bars.where("NOT is_closed").count() == len(EXAMPLES)


@pytest.mark.parametrize("ticks_per_batch", [1, 3, 9])
def test_streaming_bars_match_examples(spark, tmp_path, job_settings, ticks_per_batch):
    inbox = Inbox(tmp_path / "in")
    sink = FolderSink(str(tmp_path / "out"))
    for batch in range(9 // ticks_per_batch):
        inbox.deliver(
            [
                record
                for record in EXAMPLE_RECORDS[::-1]
                if record[1] // ticks_per_batch == batch
            ]
        )
    symbol_bars_job(spark, inbox.feed, sink, None, job_settings).run()
    assert to_exact_reprs(sink.read(spark)) == to_exact_reprs(expected_example_bars())


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    series=st.lists(
        st.lists(st.tuples(st.integers(0, 12), st.sampled_from(NUMBERS)), max_size=25),
        min_size=8,
    ),
    size=st.integers(1, 4),
    grace=st.integers(0, 6),
)
def test_batch_bars_match_reference_on_random_ticks(spark, series, size, grace):
    records = [
        record
        for symbol, ticks in enumerate(series)
        for record in make_tick_records(ticks, str(symbol))
    ]
    window_options = {
        "size": timedelta(seconds=size),
        "grace": timedelta(seconds=grace),
    }
    ticks = parse_priced_ticks(
        create_df(spark, "ticks", records), PriceRule.ANY, window_options["size"]
    )
    bars = build_live_bars(
        ticks, ["symbol"], rule=PriceRule.ANY, **window_options
    ).where("is_closed")
    expected = [
        bar
        for i, ticks in enumerate(series)
        for bar in expected_closed_bars(str(i), ticks, size, grace)
    ]
    assert to_exact_reprs(bars) == to_exact_reprs(expected)


@pytest.mark.parametrize("grace", [0, 3, 12])
def test_streaming_bars_match_reference_on_random_ticks(
    cramped, tmp_path, job_settings, grace
):
    rng, size = random.Random(grace), 5
    tick_counts = {"hot": 1500} | {str(i): 30 for i in range(10)}
    series = {
        symbol: [
            (step // 3 + rng.choice([20, 20, 20, 21, 17, 9, 0]), rng.choice(NUMBERS))
            for step in range(count)
        ]
        for symbol, count in tick_counts.items()
    }
    records = [
        record
        for symbol, ticks in series.items()
        for record in make_tick_records(ticks, symbol)
    ]
    inbox = Inbox(tmp_path / "in")
    sink = FolderSink(str(tmp_path / "out"))
    for offsets in (range(17), range(17, 700), range(700, 1500)):
        inbox.deliver([record for record in records if record[1] in offsets])
    windowing = Windowing(timedelta(seconds=size), timedelta(seconds=grace))
    symbol_bars_job(
        cramped, inbox.feed, sink, None, job_settings, windowing, PriceRule.ANY
    ).run()
    expected = [
        bar
        for symbol, ticks in series.items()
        for bar in expected_closed_bars(symbol, ticks, size, grace)
    ]
    assert to_exact_reprs(sink.read(cramped)) == to_exact_reprs(expected)


def test_final_job_waits_for_window_close_while_updating_job_emits_immediately(
    spark, tmp_path, job_settings
):
    inbox = Inbox(tmp_path / "in")
    final_sink, dead_letter_sink, updates_sink = (
        FolderSink(str(tmp_path / name)) for name in ("final", "dead", "updates")
    )
    expected_record = ("2024-01-01T00:00", "10.250000,12.000000,9.800000,12.000000")

    inbox.deliver(make_tick_records(EXAMPLES["plain"][0]))
    updating_bars_job(
        spark, inbox.feed, updates_sink, replace(job_settings, job_id="updating")
    ).run()
    final_bars_job(spark, inbox.feed, final_sink, dead_letter_sink, job_settings).run()
    assert to_sorted_rows(updates_sink.read(spark).drop("tick_count")) == [
        expected_record
    ]
    assert to_sorted_rows(final_sink.read(spark)) == []

    inbox.deliver(make_tick_records([CLOSING_TICK], first_offset=4))
    final_bars_job(spark, inbox.feed, final_sink, dead_letter_sink, job_settings).run()
    assert to_sorted_rows(final_sink.read(spark)) == [expected_record]


def test_batch_bars_encode_to_same_text_format_as_streaming(spark):
    bars = build_live_bars(
        parse_priced_ticks(
            create_df(
                spark,
                "ticks",
                make_tick_records([(1, "0.0000005"), (2, "1e-7"), (3, "0.1234565")]),
            )
        )
    )
    assert to_sorted_rows(encode(bars)) == [
        ("2024-01-01T00:00", "0.000001,0.123457,0.000000,0.123457")
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"size": timedelta(0)},
        {"grace": timedelta(seconds=-1)},
        {"longer": (timedelta(seconds=90),)},
        {"longer": (timedelta(minutes=5),), "grace": timedelta(seconds=1)},
    ],
)
def test_invalid_window_options_are_rejected(options):
    with pytest.raises(ValueError):
        Windowing(**options)
