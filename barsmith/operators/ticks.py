"""Validation and routing of raw price records. All functions support both batch and streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import RECORD_ID, evaluate_once
from barsmith.functions.prices import PriceRule, is_blank, classify_record, to_number
from barsmith.functions.times import HOUR, MINUTE, window_start

REJECTION_REASONS = ("unparseable", "non_positive")
ROUTES = ("dead", *REJECTION_REASONS, "valid")


def require_valid_times(records: DataFrame) -> DataFrame:
    """Add a lazy assertion that fails the job on any record whose event time is null or before 1970.

    Including ``spark_partition_id()`` in the message makes the check non-deterministic, so Catalyst cannot push later
    filters below it. An invalid record therefore fails the job even if validation would have dropped it.
    """
    message = F.format_string(
        "invalid event time at partition %d, offset %d (task %d)",
        *RECORD_ID,
        F.spark_partition_id(),
    )
    return records.where(
        F.assert_true(F.unix_micros("event_time") >= 0, message).isNull()
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Return the records with a missing or blank ``price_text``, unchanged."""
    return records.where(is_blank("price_text"))


def with_route(records: DataFrame) -> DataFrame:
    """Add each record's parsed ``price`` and its ``route``, one of ``ROUTES``."""
    return _with_price(records).withColumn(
        "route", classify_record("price_text", "price")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the non-blank records that have an invalid price, with the rejection reason."""
    return (
        with_route(records)
        .where(F.col("route").isin(*REJECTION_REASONS))
        .select(
            *RECORD_ID,
            "symbol",
            "price_text",
            "event_time",
            F.col("route").alias("reason"),
        )
    )


def with_window_start(records: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Add the ``window_start`` of each record's event time."""
    return records.withColumn("window_start", window_start("event_time", size))


def parse_priced_ticks(
    records: DataFrame, rule: PriceRule = PriceRule.POSITIVE, size: timedelta = MINUTE
) -> DataFrame:
    """Replace ``price_text`` with the parsed ``price``, filter by ``rule`` and add ``window_start``."""
    return with_window_start(
        _with_price(records).where(rule.accepts("price")), size
    ).drop("price_text")


def parse_symbol_ticks(
    records: DataFrame, rule: PriceRule = PriceRule.FINITE, size: timedelta = MINUTE
) -> DataFrame:
    """Parse priced ticks from records with a non-null symbol. The empty string is a valid symbol."""
    return parse_priced_ticks(records.where(F.col("symbol").isNotNull()), rule, size)


def routing_counts(records: DataFrame) -> DataFrame:
    """Count records by route for each partition and hour of receipt."""
    return (
        with_route(records)
        .groupBy("partition_id", window_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                F.count_if(F.col("route") == route).alias(f"{route}_count")
                for route in ROUTES
            ),
        )
    )


def _with_price(records: DataFrame) -> DataFrame:
    return records.withColumn("price", evaluate_once(to_number("price_text")))
