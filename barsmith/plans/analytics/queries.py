"""Charting, risk and research queries, mostly over the valid bars in ``bar_history``."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.folders import create_scratch_folder
from barsmith.models import bad_ticks, bar_shapes, range_forecast, regimes
from barsmith.operators import (
    backtest,
    correlation,
    feed_stats,
    indicators,
    performance,
    price_bands,
)
from barsmith.sources.datasets import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_history")


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-bar moving average of the close, plus or minus two standard deviations."""
    return indicators.moving_bands(_read_history(spark, data_dir))


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average convergence/divergence (MACD) with periods 12, 26 and 9."""
    return indicators.compute_macd(_read_history(spark, data_dir))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return indicators.compute_rsi_atr(_read_history(spark, data_dir))


def heikin_ashi_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed Heikin-Ashi bars for trend charts."""
    return indicators.compute_heikin_ashi(_read_history(spark, data_dir))


def bar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect doji, hammer, shooting star and engulfing candlestick patterns."""
    return indicators.detect_chart_patterns(_read_history(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return-based and range-based daily volatility for each symbol."""
    return performance.daily_volatility(_read_history(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten gainers and losers of each hour."""
    return performance.top_movers(_read_history(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery."""
    return performance.max_drawdown(_read_history(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the trades of a breakout strategy that buys above the 20-bar high and sells below the 10-bar low."""
    return backtest.simulate_breakout_trades(_read_history(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index of all symbols per minute, with advance and decline counts."""
    return performance.market_index(_read_history(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with a return correlation of at least 0.6 over at least 30 overlapping minutes."""
    return correlation.correlated_pairs(read_table(spark, data_dir, "bar_history"))


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of the graph of correlated pairs."""
    return correlation.find_comoving_groups(read_table(spark, data_dir, "bar_history"))


def price_quantile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly box-plot quantiles of each symbol's tick prices."""
    return feed_stats.build_quantile_bars(read_table(spark, data_dir, "ticks"))


def robust_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly outlier bounds for each symbol's tick prices."""
    return price_bands.compute_price_bands(read_table(spark, data_dir, "ticks"))


def bad_tick_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on ``tick_labels`` and score each usable tick with the probability that its price is wrong."""
    records = read_table(spark, data_dir, "ticks")
    labels = read_table(spark, data_dir, "tick_labels")
    return bad_ticks.train_and_score(
        records, labels, create_scratch_folder(spark, "bad-ticks").path()
    )


def bar_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the range of each bar in the last 48 hours with a model trained on earlier data."""
    return range_forecast.train_and_forecast(
        _read_history(spark, data_dir),
        create_scratch_folder(spark, "range-forecast").path(),
    )


def bar_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-flat bar to one of eight shape clusters."""
    return bar_shapes.cluster_shapes(
        _read_history(spark, data_dir),
        create_scratch_folder(spark, "shape-clusters").path(),
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its volatility regime (calm or turbulent) and its symbol's transition probabilities."""
    return regimes.label_regimes(
        _read_history(spark, data_dir), create_scratch_folder(spark, "regimes").path()
    )
