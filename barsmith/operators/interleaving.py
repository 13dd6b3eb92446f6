"""Find bars that depend on the order in which a consumer interleaves a topic's partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, build_sort_key
from barsmith.functions.prices import PriceRule
from barsmith.operators.lateness import filter_on_time_ticks
from barsmith.operators.positions import with_position
from barsmith.operators.skew import salted_join
from barsmith.operators.ticks import parse_symbol_ticks
from barsmith.staging import materialize


def find_order_sensitive_bars(records: DataFrame) -> DataFrame:
    """Return the per-symbol bars whose open, close or existence can differ between correct runs, with exact ranges.

    A topic only guarantees order within a partition, so any partition's first tick can be the open and its last tick
    the close. With a ``clock`` per ``partition``, that is the only nondeterminism. With a clock per ``symbol``, another
    partition can also advance to a later minute at any point. Any tick can then be the close, and if that partition
    has no tick for the bar, the bar is flagged ``may_be_missing``. NaN sorts above all other prices.
    """
    ticks, order = with_position(
        parse_symbol_ticks(records, PriceRule.POSITIVE), ARRIVAL_ORDER, records
    )
    partial_bars = materialize(
        _aggregate_per_partition(ticks, ["symbol", "partition_id"], order),
        "partition-shares",
    )
    latest_windows = partial_bars.groupBy("symbol", "partition_id").agg(
        F.max("window_start").alias("reached")
    )
    windows_per_symbol = latest_windows.groupBy("symbol").agg(
        F.collect_list("reached").alias("reached")
    )
    by_symbol = salted_join(partial_bars, windows_per_symbol, ["symbol"])
    num_closing = F.size(
        F.filter("reached", lambda minute: minute > F.col("window_start"))
    )
    by_partition = _aggregate_per_partition(ticks, ["partition_id"], order)
    return _compute_outcome_ranges(by_symbol, "symbol", num_closing).union(
        _compute_outcome_ranges(by_partition, "partition", F.lit(0))
    )


def _aggregate_per_partition(
    ticks: DataFrame, clock: list[str], order: Sequence[str]
) -> DataFrame:
    """Build partial bars per partition from the ticks that are on time within that partition."""
    arrival_key = build_sort_key(order)
    return (
        filter_on_time_ticks(ticks, clock, order=order)
        .groupBy(*BAR_KEY, "partition_id")
        .agg(
            F.min_by("price", arrival_key).alias("first"),
            F.max_by("price", arrival_key).alias("last"),
            F.min("price").alias("least"),
            F.max("price").alias("greatest"),
            F.max(F.col("is_closed").cast("int")).alias("is_closer"),
        )
    )


def _compute_outcome_ranges(
    partial_bars: DataFrame, clock: str, num_closing: Column
) -> DataFrame:
    """Compute open and close ranges. ``num_closing`` counts the partitions that can close the shared window."""
    can_be_truncated = num_closing > F.col("is_closer")
    bars = partial_bars.groupBy(F.lit(clock).alias("clock"), *BAR_KEY).agg(
        F.count("*").alias("partition_count"),
        F.min("first").alias("least_open"),
        F.max("first").alias("greatest_open"),
        F.min(F.when(can_be_truncated, F.col("least")).otherwise(F.col("last"))).alias(
            "least_close"
        ),
        F.max(
            F.when(can_be_truncated, F.col("greatest")).otherwise(F.col("last"))
        ).alias("greatest_close"),
        (F.max(num_closing) > F.sum("is_closer")).alias("may_be_missing"),
    )
    return bars.where(
        "least_open < greatest_open OR least_close < greatest_close OR may_be_missing"
    )
