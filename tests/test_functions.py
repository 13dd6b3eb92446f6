"""Tests for column expressions on literal values. The corrupted text in this module is synthetic."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from barsmith.functions.bar_text import bar_text
from barsmith.functions.columns import PRICES, floor_div
from barsmith.functions.prices import is_blank, classify_record, to_number
from barsmith.functions.times import (
    local_date,
    minute_key,
    parse_minute_key,
    window_start,
)
from barsmith.operators.codec import decode, decode_lenient


def evaluate(spark, cases: dict, expression, input_type: str = "string") -> dict:
    rows = (
        spark.createDataFrame([(case,) for case in cases], f"x {input_type}")
        .select(expression)
        .collect()
    )
    return {case: value for case, (value,) in zip(cases, rows, strict=True)}


def test_to_number_parses_all_supported_formats(spark):
    cases = {
        **{
            "12": 12.0,
            "12.": 12.0,
            ".5": 0.5,
            "1.25E1": 12.5,
            "+3": 3.0,
            "-0.25": -0.25,
            "\t1.5\n": 1.5,
        },
        **{"1.5d": 1.5, "0.1F": 0.1, "0x1.9p3": 12.5, "0X.8P+1f": 1.0},
        **{
            "2e410": math.inf,
            "3e-410": 0.0,
            "Infinity": math.inf,
            "-Infinity": -math.inf,
        },
    }
    assert evaluate(spark, cases, to_number("x")) == cases


def test_to_number_returns_null_for_malformed_input(spark):
    malformed_texts = [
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
        " 1.5",
        "1 2",
        "",
    ]
    cases = dict.fromkeys([*malformed_texts, "1" * 50_000 + "x", None])
    assert evaluate(spark, cases, to_number("x")) == cases


def test_is_blank_matches_only_ascii_spaces_and_control_characters(spark):
    cases = {
        None: True,
        "": True,
        " \t\r\n": True,
        "\x00\x1f": True,
        " ": False,
        "　": False,
        " !": False,
    }
    assert evaluate(spark, cases, is_blank("x")) == cases


def test_classifies_records_by_price_text(spark):
    cases = {
        **dict.fromkeys([None, " "], "dead"),
        **dict.fromkeys(["abc", "inf"], "unparseable"),
        **dict.fromkeys(["0", "-0.0", "-Infinity", "1e-400"], "non_positive"),
        **dict.fromkeys(["1", "NaN", "-NaN", "Infinity"], "valid"),
    }
    assert evaluate(spark, cases, classify_record("x", to_number("x"))) == cases


def test_format_bar_text_rounds_shortest_decimal_form_half_away_from_zero(spark):
    cases = {
        (5e-7, 0.1234565, 1e-7, -0.0212345): "0.000001,0.123457,0.000000,-0.021235",
        (math.nan, math.inf, -math.inf, -0.0): "NaN,Infinity,-Infinity,-0.000000",
        (
            1e21,
            None,
            1234567.0,
            1.0,
        ): "1000000000000000000000.000000,null,1234567.000000,1.000000",
        (None, None, None, None): None,
    }
    bars = spark.createDataFrame(
        list(cases), ", ".join(f"{name} double" for name in PRICES)
    )
    assert [text for (text,) in bars.select(bar_text()).collect()] == list(
        cases.values()
    )


def test_strict_and_lenient_decoding_differ_only_on_extra_fields(spark):
    cases = {
        "1,2,3,4": ("ok", "ok"),
        " 1 ,2,NaN,-4,,": ("ok", "ok"),
        "1,2,3,4, ": ("invalid", "ok"),
        "1,5,2,5,0,5,2,0": ("invalid", "ok"),
        "1,2,3": ("invalid", "error"),
        "1,2,3,x": ("invalid", "error"),
        "": ("invalid", "error"),
        None: ("withdrawn", "withdrawn"),
    }
    records = spark.createDataFrame([(text,) for text in cases], "bar_text string")
    statuses = (
        [row.status for row in decoder(records).collect()]
        for decoder in (decode, decode_lenient)
    )
    assert list(zip(*statuses, strict=True)) == list(cases.values())


def test_only_valid_minute_keys_round_trip(spark):
    valid_keys = [
        "0001-01-01T00:00",
        "1582-10-10T12:00",
        "1969-12-31T23:59",
        "2025-03-09T02:30",
        "9999-12-31T23:59",
    ]
    invalid_keys = [
        "2025-02-30T00:00",
        "2025-03-09T24:00",
        "2025-03-09 02:30",
        "2025-3-9T02:30",
        "0000-01-01T00:00",
        "",
        None,
    ]
    cases = {key: key for key in valid_keys} | dict.fromkeys(invalid_keys)
    assert evaluate(spark, cases, minute_key(parse_minute_key("x"))) == cases


def test_window_start_and_floor_div_round_toward_negative_infinity(spark):
    expected_starts = {-1: -60_000_000, 0: 0, 59_999_999: 0, 60_000_000: 60_000_000}
    assert (
        evaluate(
            spark,
            expected_starts,
            F.unix_micros(window_start(F.timestamp_micros("x"))),
            "bigint",
        )
        == expected_starts
    )
    expected_quotients = {
        -1001: -2,
        -1000: -1,
        999: 0,
        2**62 + 999: (2**62 + 999) // 1000,
    }
    assert (
        evaluate(spark, expected_quotients, floor_div("x", 1000), "bigint")
        == expected_quotients
    )


def test_local_date_handles_daylight_saving(spark):
    cases = {
        datetime(2025, 3, 9, 4, 59, tzinfo=UTC): date(2025, 3, 8),
        datetime(2025, 3, 9, 5, 0, tzinfo=UTC): date(2025, 3, 9),
        datetime(2025, 3, 10, 4, 0, tzinfo=UTC): date(2025, 3, 10),
    }
    assert (
        evaluate(spark, cases, local_date("x", "America/New_York"), "timestamp")
        == cases
    )
