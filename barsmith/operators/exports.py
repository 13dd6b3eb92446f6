"""Process topic exports: numbered JSON lines that may be truncated, be duplicated, or overlap across files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY, PRICES, RECORD_ID, evaluate_once
from barsmith.functions.json_records import (
    is_valid_time,
    parse_json_object,
    to_typed_record,
)
from barsmith.functions.ohlc import aggregate_ohlc
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import window_start
from barsmith.operators.ticks import parse_symbol_ticks, with_window_start
from barsmith.staging import broadcast_if_small

LINE_ID = ("file_name", "line_no")
TICK_CONTENT_COLUMNS = ("symbol", "price_text", "event_time")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's record fields, plus a ``reason`` (``malformed`` or ``invalid_time``) for invalid lines."""
    valid_time = is_valid_time("record.time_ms")
    return (
        lines.withColumn("parsed", parse_json_object("line_text"))
        .withColumn("record", evaluate_once(to_typed_record("line_text", "parsed")))
        .select(
            *lines.columns,
            *(f"record.{name}" for name in (*RECORD_ID, "symbol", "price_text")),
            F.when(valid_time, F.timestamp_millis("record.time_ms")).alias(
                "event_time"
            ),
            F.when(F.col("record").isNull(), "malformed")
            .when(~valid_time, "invalid_time")
            .alias("reason"),
        )
    )


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col("reason").isNotNull())
        .select(*LINE_ID, "line_text", "reason")
        .distinct()
    )


def extract_exported_ticks(parsed: DataFrame) -> DataFrame:
    """Return deduplicated records with a valid event time, keeping the first occurrence of each."""
    return _deduplicate_records(
        parsed.where(F.col("reason").isNull()), *TICK_CONTENT_COLUMNS
    )


def check_event_times(parsed: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """Report invalid event times per partition, and how many records a bar job would process before the first one.

    With ``fail_on_invalid``, evaluating the result instead raises an error that identifies an invalid record.
    """
    records = _deduplicate_records(
        parsed.where(F.col("partition_id").isNotNull()), "event_time"
    )
    is_invalid = F.col("event_time").isNull()
    first_invalid = records.groupBy("partition_id").agg(
        F.min(F.when(is_invalid, F.col("log_offset"))).alias("stop")
    )
    report = (
        records.join(
            broadcast_if_small(first_invalid, "first-invalid-offsets"),
            "partition_id",
            "left",
        )
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_invalid).alias("invalid_count"),
            F.min("stop").alias("first_invalid_offset"),
            F.count_if(
                F.col("stop").isNull() | (F.col("log_offset") < F.col("stop"))
            ).alias("safe_count"),
        )
    )
    if not fail_on_invalid:
        return report
    message = F.format_string(
        "invalid event time at partition %d, offset %d",
        "partition_id",
        "first_invalid_offset",
    )
    return report.where(F.assert_true(F.col("invalid_count") == 0, message).isNull())


def find_missing_ticks(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct exported ticks with no match in the main feed on symbol, price text and event time."""
    exported = parsed.where(F.col("reason").isNull()).select(*TICK_CONTENT_COLUMNS)
    minute = window_start("event_time").alias("minute")
    exported_minutes = broadcast_if_small(
        exported.select(minute).distinct(), "exported-minutes"
    )
    candidates = (
        records.select(*TICK_CONTENT_COLUMNS, minute)
        .join(exported_minutes, "minute", "left_semi")
        .drop("minute")
    )
    # Aggregate instead of anti-joining so that heavily duplicated ticks are combined map-side.
    combined = exported.withColumn("in_feed", F.lit(False)).unionByName(
        candidates.withColumn("in_feed", F.lit(True))
    )
    return (
        combined.groupBy(*TICK_CONTENT_COLUMNS)
        .agg(F.bool_or("in_feed").alias("seen"))
        .where(~F.col("seen"))
        .drop("seen")
    )


def build_repaired_bars(missing_ticks: DataFrame, records: DataFrame) -> DataFrame:
    """Rebuild event-time bars from the feed plus the missing ticks, only for bars that contain a missing tick."""
    columns = [*BAR_KEY, "event_time", "price"]
    recovered = parse_symbol_ticks(missing_ticks).select(
        *columns, F.lit(True).alias("was_missed")
    )
    affected_keys = broadcast_if_small(
        recovered.select(*BAR_KEY).distinct(), "damaged-bars"
    )
    affected_records = with_window_start(records).join(
        affected_keys, list(BAR_KEY), "left_semi"
    )
    return (
        recovered.unionByName(
            parse_symbol_ticks(affected_records).select(
                *columns, F.lit(False).alias("was_missed")
            )
        )
        .groupBy(*BAR_KEY)
        .agg(
            *aggregate_ohlc(["event_time", "price"], PriceRule.FINITE),
            F.count("*").alias("tick_count"),
            F.count_if("was_missed").alias("missed_count"),
        )
        .select(*BAR_KEY, *PRICES, "tick_count", "missed_count")
    )


def _deduplicate_records(parsed: DataFrame, *columns: str) -> DataFrame:
    first = F.min_by(F.struct(*columns), F.struct(*LINE_ID)).alias("first")
    return parsed.groupBy(*RECORD_ID).agg(first).select(*RECORD_ID, "first.*")
