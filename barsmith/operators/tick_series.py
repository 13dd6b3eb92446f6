"""Bar aggregations that depend on the event-time order of each symbol's ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import (
    BAR_KEY,
    BAR_KEY_BY_TIME,
    EVENT_ORDER,
    RECORD_ID,
    floor_div,
)
from barsmith.functions.neighbours import lower_median, get_neighbour_prices
from barsmith.functions.ohlc import aggregate_ohlc
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import MINUTE, to_micros, shift_timestamp, window_start
from barsmith.operators.series import Series, running_count
from barsmith.operators.ticks import parse_symbol_ticks, with_window_start


def build_tick_series(records: DataFrame) -> Series:
    """Build a series of each symbol's finite prices, ordered by event time."""
    ticks = parse_symbol_ticks(records).select("symbol", *EVENT_ORDER, "price")
    return Series.balanced(ticks, ["symbol"], EVENT_ORDER, like=records)


def build_tick_count_bars(records: DataFrame, ticks_per_bar: int = 100) -> DataFrame:
    """Build one bar for every ``ticks_per_bar`` consecutive ticks of a symbol."""
    numbered = build_tick_series(records).running(tick_no=running_count()).rows
    return numbered.groupBy(
        "symbol", (floor_div(F.col("tick_no") - 1, ticks_per_bar) + 1).alias("bar_no")
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *aggregate_ohlc(["tick_no"], PriceRule.FINITE),
        F.count("*").alias("tick_count"),
    )


def flag_spikes(
    records: DataFrame,
    radius: int = 5,
    upper_ratio: float = 1.02,
    lower_ratio: float = 0.98,
) -> DataFrame:
    """Flag price outliers against a centered rolling ``median`` that spans ``radius`` ticks on either side."""
    windowed = build_tick_series(records).sliding(
        lambda window: {
            "prices": F.sort_array(
                get_neighbour_prices("price", window, range(-radius, radius + 1))
            )
        },
        before=radius,
        after=radius,
    )
    price, median = F.col("price"), F.col("median")
    return (
        windowed.rows.withColumn("median", lower_median("prices"))
        .withColumn(
            "is_spike", (price > median * upper_ratio) | (price < median * lower_ratio)
        )
        .select(*RECORD_ID, "symbol", "event_time", "price", "median", "is_spike")
    )


def build_spike_filtered_bars(ticks: DataFrame) -> DataFrame:
    """Build one-minute bars from the output of ``flag_spikes``, excluding spikes from the OHLC prices."""
    return ticks.groupBy(
        "symbol", window_start("event_time").alias("window_start")
    ).agg(
        *aggregate_ohlc(EVENT_ORDER, PriceRule.FINITE, only=~F.col("is_spike")),
        F.count_if(~F.col("is_spike")).alias("tick_count"),
        F.count_if("is_spike").alias("spike_count"),
    )


def compute_time_weighted_prices(records: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and minute.

    Each price is weighted by the time until the next tick or the end of the minute, whichever comes first.
    """
    minute_series = Series.balanced(
        parse_symbol_ticks(records),
        BAR_KEY_BY_TIME,
        EVENT_ORDER,
        like=with_window_start(records),
    )
    valid_until = F.least("next_time", shift_timestamp("window_start", MINUTE))
    weight = F.col("held") / to_micros(MINUTE)
    weighted_mean = F.sum(F.col("price") * weight) / F.sum(weight)
    return (
        minute_series.sliding(
            lambda window: {"next_time": F.lead("event_time").over(window)}, after=1
        )
        .rows.withColumn(
            "held", F.unix_micros(valid_until) - F.unix_micros("event_time")
        )
        .groupBy(*BAR_KEY)
        .agg(
            # Clamp to the price range: floating-point error could push the mean of identical prices outside it.
            F.least(F.greatest(weighted_mean, F.min("price")), F.max("price")).alias(
                "average_price"
            ),
            (F.sum("held") / 1e6).alias("covered_seconds"),
            F.count("*").alias("tick_count"),
        )
    )
