"""Performance metrics computed from valid bars: returns, volatility, top movers and maximum drawdown."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.times import DAY, HOUR, utc_date, window_start
from barsmith.operators.history import (
    build_bar_series,
    filter_valid_rows,
    with_previous_minute,
)
from barsmith.operators.series import Series, running_max, running_sum
from barsmith.staging import materialize


def log_range() -> Column:
    return F.log(F.col("high_price") / F.col("low_price"))


def with_returns(history: DataFrame) -> DataFrame:
    """Return valid bars with ``log_return`` relative to the close exactly one minute earlier, or null if missing."""
    log_return = F.log(F.col("close_price") / F.col("before.close_price"))
    return (
        with_previous_minute(history, "close_price")
        .withColumn("log_return", log_return)
        .drop("before")
    )


def market_index(history: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index by compounding each minute's mean log return, with advance/decline counts."""
    close = F.col("close_price")
    prev_close = F.col("before.close_price")
    minute_stats = (
        with_previous_minute(history, "close_price")
        .where(prev_close.isNotNull())
        .groupBy("window_start")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(close > prev_close).alias("rising_count"),
            F.count_if(close < prev_close).alias("falling_count"),
            F.avg(F.log(close) - F.log(prev_close)).alias("mean_return"),
        )
    )
    series = Series.by_calendar(
        materialize(minute_stats, "market-minutes"), (), "window_start", DAY
    )
    compounded = series.running(total_return=running_sum("mean_return")).rows
    return compounded.withColumn(
        "index_level", base_level * F.exp("total_return")
    ).drop("mean_return", "total_return")


def daily_volatility(history: DataFrame) -> DataFrame:
    """Compute realized and Parkinson (high-low) volatility per symbol and UTC day. Neither is annualised."""
    return (
        with_returns(history)
        .groupBy("symbol", utc_date("window_start").alias("bar_date"))
        .agg(
            F.count("*").alias("bar_count"),
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_volatility"),
            F.sqrt(F.sum(log_range() ** 2) / (4 * math.log(2))).alias(
                "range_volatility"
            ),
        )
    )


def top_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each hour's ``top_n`` gainers and losers. Spark also applies the rank limit on the map side."""
    ratio = F.col("price_ratio")
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        filter_valid_rows(history)
        .groupBy("symbol", window_start("window_start", HOUR).alias("hour_start"))
        .agg(
            (
                F.max_by("close_price", "window_start")
                / F.min_by("open_price", "window_start")
            ).alias("price_ratio")
        )
        .where(ratio != 1)
        .withColumn("side", F.when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("hour_start", "side", "place", "symbol", ratio)
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown on close prices, with its peak, trough and recovery times.

    Bars are grouped into drawdown episodes by the last preceding bar that closed at the running peak. An episode
    contains the bars below the peak and the recovery bar, so one aggregation yields both trough and recovery.
    """
    close = F.col("close_price")
    time = F.col("window_start")
    series = build_bar_series(history, close).running(
        first_peak=running_max(
            F.struct(close, (-F.unix_micros(time)).alias("reversed_time"))
        ),
        last_peak=running_max(F.struct(close, time)),
        inclusive=False,
    )
    peak = F.col("last_peak.close_price")
    episodes = series.rows.groupBy(
        "symbol",
        F.col("last_peak.window_start").alias("episode"),
        F.col("first_peak.reversed_time").alias("reached"),
    ).agg(
        F.min(
            F.when(close < peak, F.struct((close / peak).alias("ratio"), time))
        ).alias("trough"),
        F.min(F.when(close >= peak, time)).alias("recovery_time"),
    )
    worst_episode = F.min_by(F.struct("trough", "reached", "recovery_time"), "trough")
    return episodes.groupBy("symbol").agg(
        F.coalesce(1 - worst_episode["trough"]["ratio"], F.lit(0.0)).alias("drawdown"),
        F.timestamp_micros(-worst_episode["reached"]).alias("peak_time"),
        worst_episode["trough"]["window_start"].alias("trough_time"),
        worst_episode["recovery_time"].alias("recovery_time"),
    )
