"""Backtests of trading rules on each symbol's history, without look-ahead bias."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import PRICES
from barsmith.operators.history import build_bar_series
from barsmith.operators.series import running_max, running_min


def simulate_breakout_trades(
    history: DataFrame, entry_bars: int = 20, exit_bars: int = 10
) -> DataFrame:
    """Buy after a close above the last ``entry_bars`` highs, and sell after one below the last ``exit_bars`` lows.

    Orders fill at the next bar's open; a trade that is still open has a null exit. The signals are mutually exclusive,
    so the latest signal determines the position and no sequential pass over the bars is needed.
    """
    close = F.col("close_price")
    is_buy = F.col("is_buy")

    def compute_signals(window: WindowSpec) -> dict[str, Column]:
        has_history = F.lag(close, entry_bars).over(window).isNotNull()
        is_breakout = has_history & (
            close > F.max("high_price").over(window.rowsBetween(-entry_bars, -1))
        )
        is_breakdown = close < F.min("low_price").over(
            window.rowsBetween(-exit_bars, -1)
        )
        return {
            "is_buy": F.when(is_breakout, True).when(is_breakdown, False),
            "fill": F.lead(F.struct("window_start", "open_price")).over(window),
        }

    trades = (
        build_bar_series(history, *PRICES)
        .sliding(compute_signals, before=max(entry_bars, exit_bars), after=1)
        .where(is_buy.isNotNull() & F.col("fill").isNotNull())
        .running(
            last_signal=running_max(F.struct("window_start", is_buy)), inclusive=False
        )
        .where(is_buy != F.coalesce("last_signal.is_buy", F.lit(False)))
        .running(sale=running_min("fill"), inclusive=False, backwards=True)
    )
    return trades.rows.where(is_buy).select(
        "symbol",
        F.col("fill.window_start").alias("entry_time"),
        F.col("fill.open_price").alias("entry_price"),
        F.col("sale.window_start").alias("exit_time"),
        F.col("sale.open_price").alias("exit_price"),
        (F.col("sale.open_price") / F.col("fill.open_price")).alias("price_ratio"),
    )
