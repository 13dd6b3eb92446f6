"""Technical indicators over each symbol's valid bars. Indicators do not reset at gaps or day boundaries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY, PRICES, explode_condition_names
from barsmith.functions.neighbours import get_neighbour_prices
from barsmith.functions.prices import is_finite
from barsmith.operators.history import build_bar_series, with_previous_minute
from barsmith.operators.smoothing import Smoothing, exponential_average, smooth


def moving_bands(
    history: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``length`` closes, with bands at ``deviations`` population standard deviations."""
    close = F.col("close_price")
    mean = F.col("mean_close")
    width = F.col("width")

    def average(term: Callable[[Column], Column]) -> Column:
        return (
            F.aggregate("closes", F.lit(0.0), lambda total, price: total + term(price))
            / length
        )

    series = build_bar_series(history, close).sliding(
        lambda window: {
            "closes": get_neighbour_prices(close, window, range(1 - length, 1))
        },
        before=length - 1,
    )
    # Average the offsets from the latest close so that constant prices give an exact mean and zero width.
    is_full_window = is_finite(F.get("closes", 0))
    offset = average(lambda price: price - close)
    return (
        series.rows.withColumn("mean_close", F.when(is_full_window, close + offset))
        .withColumn(
            "width",
            F.sqrt(average(lambda price: (price - mean) * (price - mean))) * deviations,
        )
        .select(
            *BAR_KEY,
            mean,
            (mean + width).alias("upper_band"),
            (mean - width).alias("lower_band"),
        )
    )


def compute_macd(
    history: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD), and its EMA (the signal line)."""
    close = F.col("close_price")
    is_first = F.col("is_first")
    series = build_bar_series(history, close).sliding(
        lambda window: {"is_first": F.row_number().over(window) == 1}, before=1
    )
    lengths = {"ema_fast": fast, "ema_slow": slow, "ema_signal": signal}
    averages = {
        name: exponential_average(close, length, is_first)
        for name, length in lengths.items()
    }
    series = smooth(series, **averages).with_columns(
        macd=F.col("ema_fast") - F.col("ema_slow")
    )
    if signal in (fast, slow):
        series = smooth(
            series, macd_signal=exponential_average(F.col("macd"), signal, is_first)
        )
    else:
        # Avoid a second pass: the length-s EMA of EMA(n) equals EMA(s) + (EMA(n) - EMA(s)) * (n - 1) / (n - s).
        fast_term, slow_term = (
            (F.col(name) - F.col("ema_signal"))
            * ((lengths[name] - 1) / (lengths[name] - signal))
            for name in ("ema_fast", "ema_slow")
        )
        series = series.with_columns(macd_signal=fast_term - slow_term)
    return series.rows.select(*BAR_KEY, "ema_fast", "ema_slow", "macd", "macd_signal")


def compute_rsi_atr(history: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range. Both are null for the first ``length`` bars."""

    def lookback_columns(window: WindowSpec) -> dict[str, Column]:
        # The count is exact up to `length` and at least `length` afterwards, which is enough for the warm-up logic.
        return {
            "previous": F.lag("close_price").over(window),
            "changes": F.row_number().over(window) - 1,
        }

    close = F.col("close_price")
    prev_close = F.col("previous")
    change_count = F.col("changes")
    decay = (length - 1) / length
    # Scale up the warm-up values to offset their remaining decay, so the average is seeded with their simple mean.
    weight = F.when(change_count == 0, 0.0).otherwise(
        F.pow(decay, F.least(change_count - length, F.lit(0))) / length
    )
    values = {
        "gain": F.greatest(close - prev_close, F.lit(0.0)),
        "loss": F.greatest(prev_close - close, F.lit(0.0)),
        "atr": F.greatest("high_price", prev_close) - F.least("low_price", prev_close),
    }
    series = build_bar_series(history, *PRICES[1:]).sliding(
        lookback_columns, before=length
    )
    series = smooth(
        series,
        **{name: Smoothing(value * weight, decay) for name, value in values.items()},
    )
    rsi = F.coalesce(
        F.try_divide("gain", F.col("gain") + F.col("loss")) * 100, F.lit(50.0)
    )
    is_ready = change_count >= length
    return series.rows.select(
        *BAR_KEY,
        F.when(is_ready, rsi).alias("rsi"),
        F.when(is_ready, F.col("atr")).alias("atr"),
    )


def compute_heikin_ashi(history: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi bars: close is the OHLC mean, and open is the midpoint of the previous smoothed body."""
    open_price, high, low, close = map(F.col, PRICES)
    mean = open_price / 4 + high / 4 + low / 4 + close / 4
    series = build_bar_series(history, *PRICES, mean.alias("smooth_close")).sliding(
        lambda window: {"previous": F.lag("smooth_close").over(window)}, before=1
    )
    series = smooth(
        series,
        smooth_open=Smoothing(
            F.coalesce(F.col("previous") / 2, open_price / 2 + close / 2), 0.5
        ),
    )
    return series.rows.select(
        *BAR_KEY,
        "smooth_open",
        F.greatest(high, "smooth_open", "smooth_close").alias("smooth_high"),
        F.least(low, "smooth_open", "smooth_close").alias("smooth_low"),
        "smooth_close",
    )


def detect_chart_patterns(history: DataFrame) -> DataFrame:
    """Return one row for each one- or two-bar candlestick pattern that a bar matches."""
    open_price, high, low, close = map(F.col, PRICES)
    top = F.greatest(open_price, close)
    bottom = F.least(open_price, close)
    body = top - bottom
    upper_wick = high - top
    lower_wick = bottom - low
    prev_open = F.col("before.open_price")
    prev_close = F.col("before.close_price")
    patterns = {
        "doji": (high > low) & (body * 10 <= high - low),
        "hammer": (body > 0) & (lower_wick >= body * 2) & (upper_wick <= body),
        "shooting_star": (body > 0) & (upper_wick >= body * 2) & (lower_wick <= body),
        "bullish_engulfing": (open_price < prev_close)
        & (prev_close < prev_open)
        & (prev_open < close),
        "bearish_engulfing": (open_price > prev_close)
        & (prev_close > prev_open)
        & (prev_open > close),
    }
    pairs = with_previous_minute(history, "open_price", "close_price")
    return pairs.select(
        *BAR_KEY, explode_condition_names(patterns).alias("pattern_name")
    ).dropna(subset="pattern_name")
