"""Serialization of typed bars to and from the text records of a bar topic or state changelog."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.bar_text import split_bar_fields, bar_text, parse_bar_prices
from barsmith.functions.columns import (
    ARRIVAL_ORDER,
    BAR_KEY,
    BAR_KEY_BY_TIME,
    PRICES,
    RECORD_ID,
    evaluate_once,
)
from barsmith.functions.times import minute_key, parse_minute_key


def encode(bars: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each bar's ``passthrough_cols``, followed by its serialized record key and value."""
    return bars.select(
        *passthrough_cols,
        minute_key("window_start").alias("minute_key"),
        bar_text().alias("bar_text")
    )


def decode(records: DataFrame) -> DataFrame:
    """Parse ``bar_text`` into four price columns and a ``status``: ``ok``, ``withdrawn`` (null text) or ``invalid``.

    Text is valid if it has exactly four fields, all numeric. Other rows get null prices.
    """
    return _decode(records, allow_extra=False, failure="invalid").drop("extra_fields")


def decode_lenient(records: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Like ``decode``, but fields after the fourth are only counted, and malformed text has status ``error``."""
    decoded = _decode(records, allow_extra=True, failure="error")
    if fail_on_error:
        message = F.format_string(
            "unreadable bar text at partition %d, offset %d", *RECORD_ID
        )
        decoded = decoded.where(
            F.assert_true(F.col("status") != "error", message).isNull()
        )
    return decoded


def _decode(records: DataFrame, allow_extra: bool, failure: str) -> DataFrame:
    parsed_prices = F.col("_numbers")
    num_extra_fields = F.size("_fields") - len(PRICES)
    is_valid = reduce(and_, (parsed_prices[name].isNotNull() for name in PRICES))
    if not allow_extra:
        is_valid &= num_extra_fields == 0
    status = (
        F.when(is_valid, "ok")
        .when(F.col("bar_text").isNull(), "withdrawn")
        .otherwise(failure)
    )
    return (
        records.withColumn("_fields", split_bar_fields("bar_text"))
        .withColumn("_numbers", evaluate_once(parse_bar_prices("_fields")))
        .withColumns({name: F.when(is_valid, parsed_prices[name]) for name in PRICES})
        .withColumns(
            {"extra_fields": F.when(is_valid, num_extra_fields), "status": status}
        )
        .drop("_fields", "_numbers")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the key and value of bar topic records. ``reason`` is null for valid messages."""
    reason = F.when(F.col("window_start").isNull(), "bad_key").when(
        F.col("status") == "invalid", "unreadable_text"
    )
    keyed = messages.withColumn(
        "window_start", evaluate_once(parse_minute_key("minute_key"))
    )
    return decode(keyed).withColumn("reason", reason)


def get_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw key, raw value and rejection reason."""
    invalid_messages = decoded.where(F.col("reason").isNotNull())
    return invalid_messages.select(
        *ARRIVAL_ORDER, "symbol", "minute_key", "bar_text", "reason"
    )


def get_latest_versions(records: DataFrame, *value_cols: str) -> DataFrame:
    """Return the arrival order columns and ``value_cols`` of the last record received for each symbol and window."""
    latest_record = F.max(F.struct(*ARRIVAL_ORDER, *value_cols)).alias("last")
    return (
        records.groupBy(*BAR_KEY_BY_TIME).agg(latest_record).select(*BAR_KEY, "last.*")
    )


def get_latest_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the latest valid message for each bar: either its prices or a tombstone."""
    return get_latest_versions(
        decoded.where(F.col("reason").isNull()), *PRICES, "status"
    )
