"""Queries over a bar job's state changelog. Each update to an open bar is a record, and null text is a tombstone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, PRICES
from barsmith.functions.times import shift_timestamp, window_start
from barsmith.operators.codec import decode, get_latest_versions

RETENTION = timedelta(hours=24)


def get_latest_entries(changelog: DataFrame) -> DataFrame:
    """Decode the latest version of each entry, without falling back to an earlier version if it is invalid."""
    return decode(get_latest_versions(changelog, "bar_text"))


def get_invalid_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("status") == "invalid").select(
        *BAR_KEY, *ARRIVAL_ORDER, "bar_text"
    )


def get_retained_bars(
    entries: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Return the valid bars that start less than ``retention`` before the latest entry of any status."""
    cutoff = entries.select(shift_timestamp(F.max("window_start"), -retention)).scalar()
    retained = entries.where(
        (F.col("status") == "ok") & (F.col("window_start") > cutoff)
    )
    return retained.select(*BAR_KEY, *PRICES, F.col("received_at").alias("updated_at"))


def get_latest_bar_per_symbol(entries: DataFrame) -> DataFrame:
    """Return each symbol's latest valid bar, which is the one that was open when the job stopped."""
    valid_entries = entries.where(F.col("status") == "ok")
    latest_bars = valid_entries.groupBy("symbol").agg(
        F.max(F.struct("window_start", *PRICES)).alias("bar")
    )
    return latest_bars.select("symbol", "bar.*").withColumn(
        "window_start", window_start("window_start")
    )
