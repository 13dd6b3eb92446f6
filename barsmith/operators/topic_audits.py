"""Bar topic audits: duplicate detection, version history and reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.bar_text import price_text
from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, PRICES
from barsmith.functions.prices import is_finite
from barsmith.functions.times import utc_date
from barsmith.operators.codec import decode, decode_messages, get_latest_valid_messages
from barsmith.operators.history import deduplicate_bars
from barsmith.operators.series import Series, running_count, running_max, running_min

_RECORD_KEY = ["symbol", "minute_key"]


def find_duplicate_bars(messages: DataFrame) -> DataFrame:
    """Find bars published more than once and count their messages, versions and regressions.

    A regression is a version that changes the open, lowers the high or raises the low of the previous version.
    """
    published = messages.where(
        F.col("minute_key").isNotNull() & F.col("bar_text").isNotNull()
    )
    counts = published.groupBy(*_RECORD_KEY).agg(
        F.count("*").alias("message_count"),
        F.count_distinct("bar_text").alias("version_count"),
    )
    compared_columns = ("open_price", "high_price", "low_price")
    versions = decode(published).where(reduce(and_, map(is_finite, PRICES)))
    series = Series.balanced(versions, _RECORD_KEY, ARRIVAL_ORDER, like=messages)
    regressions = (
        series.running(
            previous=running_max(F.struct(*ARRIVAL_ORDER, *compared_columns)),
            inclusive=False,
        )
        .rows.where(
            (F.col("open_price") != F.col("previous.open_price"))
            | (F.col("high_price") < F.col("previous.high_price"))
            | (F.col("low_price") > F.col("previous.low_price"))
        )
        .groupBy(*_RECORD_KEY)
        .agg(F.count("*").alias("regression_count"))
    )
    return (
        counts.where(F.col("message_count") > 1)
        .join(regressions, _RECORD_KEY, "left")
        .fillna(0, "regression_count")
    )


def build_bar_versions(decoded: DataFrame) -> DataFrame:
    """Build each bar's SCD Type 2 history, with versions numbered from 1 and validity intervals in receive time.

    A message that leaves the prices unchanged creates no version. A tombstone closes a version without opening one.
    """
    valid_messages = decoded.where(F.col("reason").isNull()).select(
        *BAR_KEY, *ARRIVAL_ORDER, *PRICES
    )
    is_unchanged = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"previous.{name}")) for name in PRICES)
    )
    return (
        Series.balanced(valid_messages, BAR_KEY, ARRIVAL_ORDER)
        .running(
            previous=running_max(F.struct(*ARRIVAL_ORDER, *PRICES)), inclusive=False
        )
        .where(~is_unchanged)
        .running(valid_to=running_min("received_at"), inclusive=False, backwards=True)
        .where(F.col("open_price").isNotNull())
        .running(version_no=running_count())
        .rows.select(
            *BAR_KEY,
            "version_no",
            *PRICES,
            F.col("received_at").alias("valid_from"),
            "valid_to",
        )
    )


def reconcile(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Count matching, mismatched, topic-only and table-only bars per symbol and day.

    Prices match if they serialize to the same text.
    """
    topic_bars = get_latest_valid_messages(decode_messages(messages)).where(
        F.col("status") == "ok"
    )
    joined = topic_bars.select(*BAR_KEY, F.struct(*PRICES).alias("topic")).join(
        deduplicate_bars(history).select(*BAR_KEY, F.struct(*PRICES).alias("table")),
        list(BAR_KEY),
        "full",
    )
    in_topic = F.col("topic").isNotNull()
    in_table = F.col("table").isNotNull()
    prices_match = reduce(
        and_,
        (
            _is_equal_when_formatted(F.col(f"topic.{name}"), F.col(f"table.{name}"))
            for name in PRICES
        ),
    )
    outcome = (
        F.when(~in_table, "topic_only")
        .when(~in_topic, "table_only")
        .when(prices_match, "equal")
        .otherwise("different")
    )
    outcomes = ("equal", "different", "topic_only", "table_only")
    return (
        joined.withColumn("outcome", outcome)
        .groupBy("symbol", utc_date("window_start").alias("bar_date"))
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in outcomes
            )
        )
    )


def _is_equal_when_formatted(left: Column, right: Column) -> Column:
    """Check whether two prices format to the same text.

    Formatting is slow, so it is skipped for equal prices, except for zeros, whose signs may differ.
    """
    return ((left == right) & (left != 0)) | price_text(left).eqNullSafe(
        price_text(right)
    )
