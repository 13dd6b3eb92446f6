"""Generators for a small dataset dominated by edge cases.

All data is synthetic, and much of the text is deliberately malformed. Timestamps include ties, fall on window
boundaries to the microsecond, and span midnight and a daylight-saving transition.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.rows import write_tables

START = datetime(2025, 3, 8, 23, 40, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
TINY = timedelta(microseconds=1)

SYMBOLS = ["HOT"] * 8 + [
    "hot",
    "",
    " HOT ",
    "all",
    '試𝟙,"x"\r\n#',
    "￮",
    "a\x00b",
    "a\x00c",
    "null",
]
EDGE_CASE_PRICES = [
    *(None, "", "  ", "\t\n", "\x00\x1f", " ", "　"),
    *(
        "abc",
        "nan",
        "inf",
        "infinity",
        "7,5",
        "7_500",
        "0x2F",
        "1e",
        ".",
        "-",
        "NaNd",
        "１２",
        " 12",
        "1 2",
        "x" * 5000,
    ),
    *("0", "-0", "0.0", "-0.0", "-3.5", "3e-410", "-Infinity", "-0.0000001"),
    *("NaN", "-NaN", " NaN", "Infinity", "+Infinity", "2e410"),
    *(
        "100.",
        ".5",
        "1.005E2",
        "0x1.9p6",
        "0X1.8P+6f",
        "101d",
        "99.5F",
        "+100",
        "\t100.25\n",
        "0.0000005",
        "0.1234565",
    ),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1e-9, 5e-7, 1e9]
EDGE_CASE_BARS = [
    *(
        None,
        None,
        "",
        ",,,",
        "1,2,3",
        "1,2,3,4,5",
        "1,2,3,x",
        "1,2,3,4, ",
        ",1,2,3",
        "1,5,2,5,0,5,2,0",
        "1,2,3,4,,x",
    ),
    *(
        "1,2,3,4,,",
        " 1 , 2,\t3,4\n",
        "NaN,105,95,100",
        "100,NaN,95,100",
        "100,105,NaN,100",
        "-0,0,-1,Infinity",
    ),
]
EDGE_CASE_KEYS = [
    *(
        None,
        "",
        "2025-03-09T24:00",
        "2025-02-30T01:00",
        "2025-03-09 01:00",
        "2025-03-09T01:00\n",
        "2025-3-9T01:00",
    ),
    *(
        "0000-01-01T00:00",
        "2025-03-09T01:60",
        "２025-03-09T01:00",
        "0001-01-01T00:00",
        "9999-12-31T23:59",
    ),
    *("1582-10-10T00:00", "2024-02-29T00:00", "2025-03-09T02:30"),
]
EDGE_CASE_LINES = [
    "",
    "# a remark",
    "null",
    '{"partition":1,"offset":900,"timestamp":5',
    '{"partition":1,"offset":901,"timestamp":5} trailing',
    '{"partition":1,"offset":902,"timestamp":5},{"partition":1,"offset":903,"timestamp":5}',
    '{"partition":1,"offset":904,"timestamp":5}] junk',
    '[{"partition":1,"offset":905,"timestamp":5}]',
    "{'partition':1,'offset':906,'timestamp':5}",
    '{"partition":1.0,"offset":907,"timestamp":5}',
    '{"partition":1,"offset":9e2,"timestamp":5}',
    '{"partition":"1","offset":908,"timestamp":5}',
    '{"partition":1,"offset":9223372036854775808,"timestamp":5}',
    '{"partition":1,"offset":909,"timestamp":"5"}',
    '{"partition":1,"offset":910,"timestamp":5,"key":5}',
    '{"partition":1,"offset":911,"timestamp":5,"value":{"px":1}}',
    '{"Partition":1,"offset":912,"timestamp":5}',
    '{"partition":1,"offset":null,"timestamp":5}',
    ' {"partition":7,"offset":9223372036854775807,"timestamp":0,"key":"\\u0041\\n","value":"1","seal":[1]}\r',
    '{"partition":7,"offset":-4,"timestamp":253402300799999,"key":"far","value":"2","extra":{"offset":"x"}}',
    '{"partition":8,"offset":1,"timestamp":253402300800000}',
    '{"partition":8,"offset":2,"timestamp":9223372036854775807}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    bars = _generate_bars(rng)
    tables = {
        "ticks": ticks,
        "tick_lines": _generate_lines(rng, ticks),
        "tick_labels": [
            (*tick[:2], rng.choice([True, False, False, None]))
            for tick in rng.choices(ticks, k=600)
        ],
        "offset_commits": _generate_commits(rng, ticks),
        "bar_history": bars,
        "bar_messages": _generate_messages(rng, bars),
        "state_changelog": _generate_changelog(rng),
        "bar_lookups": _generate_lookups(rng, bars),
        "events": _generate_events(rng),
    }
    tables["tick_corrections"] = _generate_corrections(rng, ticks)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _generate_ticks(rng: random.Random) -> list[tuple]:
    gaps = [5 * MINUTE, 5 * MINUTE + TINY, 10 * MINUTE, 10 * MINUTE + TINY, 3 * HOUR]
    delays = [
        29 * SECOND,
        30 * SECOND,
        MINUTE,
        90 * SECOND,
        7 * MINUTE,
        24 * HOUR,
        -2 * MINUTE,
        -TINY,
    ]
    # Randomize offsets, since they are not guaranteed to increase with arrival time.
    offsets = rng.sample(range(2**32, 2**32 + 3300), 3000)
    arrival_time, price, rows = START, 100.0, []
    for offset in offsets:
        has_gap = rng.random() < 0.025
        arrival_time += rng.choice(
            gaps if has_gap else [timedelta(0), TINY, SECOND, 3 * SECOND]
        )
        price *= math.exp(rng.gauss(0, 0.002))
        minute = arrival_time.replace(second=0, microsecond=0)
        event_time = rng.choices(
            [arrival_time, minute, minute - TINY, minute - rng.choice(delays)],
            [85, 7, 4, 4],
        )[0]
        payload = (
            rng.choice([*SYMBOLS, None]),
            rng.choice(EDGE_CASE_PRICES) if rng.random() < 0.3 else f"{price:.2f}",
            event_time,
        )
        if rows and rng.random() < (0.6 if has_gap else 0.1):
            payload = rows[-1][2:5]
        rows.append((rng.choice([0, 0, 0, 1, 40]), offset, *payload, arrival_time))
    return rows


def _generate_corrections(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    tick_keys = [tick[:2] for tick in rng.choices(ticks, k=1500)] + [(99, 1)]
    tick_keys += [next(tick[:2] for tick in ticks if tick[2] and tick[3] is None)] * 300
    prices = [*EDGE_CASE_PRICES, *["99.5", "100.5"] * 10]
    rows = [
        (*tick_key, rng.choice(prices), START + rng.randrange(3) * HOUR)
        for tick_key in tick_keys
    ]
    return rows + rng.choices(rows, k=60)


def _generate_lines(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    lines = list(EDGE_CASE_LINES)
    for _, _, symbol, price, event_time, _ in rng.choices(ticks, k=700):
        timestamp_ms = rng.choices(
            [int(event_time.timestamp() * 1000), -1, None], [96, 2, 2]
        )[0]
        record = {
            "key": symbol,
            "value": price,
            "timestamp": timestamp_ms,
            "partition": rng.randrange(3),
        }
        record["offset"] = rng.randrange(400)
        included_fields = {
            field: value
            for field, value in record.items()
            if value is not None or rng.random() < 0.5
        }
        lines.append(json.dumps(included_fields, ensure_ascii=rng.random() < 0.5))
    rng.shuffle(lines)
    file_names = ["a", "a.1", "_b c+d%2F.jsonl", "dir/é:1.gz", ".hidden", "10", "9", ""]
    rows = [
        (rng.choice(file_names), line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    return rows + rng.choices(rows, k=40)


def _generate_commits(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    rows = [("archiver", 99, 5, START), ("archiver", 0, 5, START - HOUR)]
    for partition, offset, *_, arrival_time in rng.choices(ticks, k=150):
        consumer_group = rng.choice(
            ["live-bars", "Final-Bars"]
            if partition == 40
            else ["final-bars", "live-bars"]
        )
        rows += [
            (consumer_group, partition, offset + delta, arrival_time)
            for delta in rng.choices([-50, 0, 1, 4000], k=2)
        ]
    return rows


def _generate_bars(rng: random.Random) -> list[tuple]:
    minute_factors = []
    current_time = START - 48 * HOUR
    for _ in range(500):
        current_time += rng.choices(
            [MINUTE, 2 * MINUTE, 61 * MINUTE, 62 * MINUTE, 30 * HOUR], [94, 2, 1, 1, 2]
        )[0]
        minute_factors.append((current_time, rng.gauss(0, 0.004), rng.gauss(0, 0.004)))
    rows = []
    for symbol_index, symbol in enumerate(dict.fromkeys(SYMBOLS)):
        # Adjacent symbols have similar factor loadings, so correlated pairs form a chain.
        close, angle = 100.0, symbol_index * 0.6
        for start, factor_a, factor_b in minute_factors:
            open_price = close
            close = round(
                close
                * math.exp(factor_a * math.cos(angle) + factor_b * math.sin(angle)),
                1,
            )
            high = max(open_price, close) + rng.choice([0, 0.1, 0.5])
            low = min(open_price, close) - rng.choice([0, 0.1, 0.5])
            row = [symbol, start, start + MINUTE, open_price, high, low, close]
            if rng.random() < 0.04:
                row[rng.randrange(3, 7)] = rng.choice(EDGE_CASE_NUMBERS)
            elif rng.random() < 0.02:
                row[rng.randrange(1, 3)] += rng.choice([TINY, 30 * SECOND])
            if rng.random() < (0.03 if symbol == "null" else 0.9):
                rows.append(tuple(row))
    for step, (start, *_) in enumerate(minute_factors[:200]):
        rows += [
            (name, start, start + MINUTE, *[price] * 4)
            for name, price in (("flat", 0.1), ("flat too", 0.3))
        ]
        rows += [
            (name, start, start + MINUTE, *[2.0 ** (step - 180)] * 4)
            for name in ("doubling", "doubling too")
        ]
    rows.append(("void", START, START + MINUTE, None, None, None, None))
    return rows + rng.choices(rows, k=200)


def _random_bar_text(rng: random.Random, prices) -> str | None:
    return (
        rng.choice(EDGE_CASE_BARS)
        if rng.random() < 0.35
        else ",".join(f"{price or 0:.6f}" for price in prices)
    )


def _generate_messages(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    published_bars = rng.choices(bars, k=300)
    for offset, (symbol, start, _, *prices) in enumerate(
        rng.choices(published_bars, k=800) + published_bars[:1] * 400
    ):
        key = (
            rng.choice(EDGE_CASE_KEYS)
            if rng.random() < 0.1
            else f"{start:%Y-%m-%dT%H:%M}"
        )
        rows.append(
            (
                rng.randrange(3),
                offset,
                symbol,
                key,
                _random_bar_text(rng, prices),
                START + rng.randrange(90) * SECOND,
            )
        )
    return rows


def _generate_changelog(rng: random.Random) -> list[tuple]:
    ages = [
        timedelta(0),
        30 * SECOND,
        MINUTE,
        -2 * MINUTE,
        24 * HOUR - 2 * MINUTE,
        24 * HOUR - 3 * MINUTE,
        30 * HOUR,
    ]
    return [
        (
            rng.randrange(3),
            offset,
            rng.choice(SYMBOLS[7:]),
            START - rng.choice(ages),
            _random_bar_text(rng, [rng.uniform(99, 101) for _ in range(4)]),
            START - rng.randrange(20) * SECOND,
        )
        for offset in range(160)
    ]


def _generate_lookups(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    def random_timestamp() -> datetime | None:
        if rng.random() < 0.1:
            return rng.choice(
                [None, datetime(1, 1, 2, tzinfo=UTC), datetime(9999, 1, 1, tzinfo=UTC)]
            )
        start = rng.choice(bars)[1]
        return start + rng.choice(
            [timedelta(0), TINY, -TINY, MINUTE, 1441 * MINUTE, 1441 * MINUTE + TINY]
        )

    rows = [
        (
            lookup_id,
            rng.choice([*SYMBOLS, None, "unknown"]),
            random_timestamp(),
            random_timestamp(),
        )
        for lookup_id in range(-5, 400)
    ]
    short_range_bars = enumerate(rng.choices(bars, k=200), start=400)
    return rows + [
        (lookup_id, bar[0], bar[1], bar[1] + rng.randrange(40) * MINUTE)
        for lookup_id, bar in short_range_bars
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(600):
        event_time = (
            datetime(2025, 3, 9)
            + (i - rng.choice([0, 0, 0, 70])) * MINUTE
            - rng.choice([timedelta(0), TINY])
        )
        value = (
            rng.choice([None, math.nan, math.inf, 0.0, -1.0])
            if rng.random() < 0.3
            else rng.uniform(1, 9)
        )
        rows.append(
            (
                i // 3,
                None if rng.random() < 0.05 else event_time,
                rng.choice(["a", "A", "", None]),
                value,
            )
        )
    return rows + rng.choices(rows, k=60)
