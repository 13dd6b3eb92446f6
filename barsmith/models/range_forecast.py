"""Forecasting the range of a symbol's next bar as a weighted sum of its recent average ranges."""

import logging
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY
from barsmith.functions.prices import is_finite
from barsmith.functions.times import to_micros
from barsmith.operators.history import build_bar_series
from barsmith.operators.performance import log_range
from barsmith.sinks.tables import write_snapshot
from barsmith.staging import materialize

log = logging.getLogger(__name__)

LOOKBACKS = {"previous_range": 1, "last_3": 3, "last_8": 8, "last_30": 30}

# Stop fitting when an iteration reduces the absolute error by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4
# Residuals are floored at this fraction of the recent range to keep each row's weight in the fit bounded.
_MIN_RESIDUAL = 0.05

Weights = dict[str, float]


def build_range_features(history: DataFrame) -> DataFrame:
    """Compute each bar's ``actual_range`` and moving averages of prior ranges (null for a symbol's first bar)."""

    def build_moving_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.avg("actual_range").over(window.rowsBetween(-size, -1))
            for name, size in LOOKBACKS.items()
        }

    # The ratio of two finite prices can overflow, but the difference of their logarithms cannot.
    actual_range = F.when(is_finite(log_range()), log_range()).otherwise(
        F.log("high_price") - F.log("low_price")
    )
    ranges = build_bar_series(history, actual_range.alias("actual_range"))
    return ranges.sliding(build_moving_averages, before=max(LOOKBACKS.values())).rows


def forecast(weights: Weights) -> Column:
    return F.greatest(_weighted_sum(weights), F.lit(0.0))


def train_and_forecast(
    history: DataFrame, output: str, test_period: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Train on bars before the final ``test_period``, forecast that period, and save the ``model`` and ``errors``."""
    features = materialize(build_range_features(history), "range-features")
    latest_micros = features.agg(F.unix_micros(F.max("window_start"))).first()[0] or 0
    is_training = F.col("window_start") <= F.timestamp_micros(
        F.lit(latest_micros - to_micros(test_period))
    )
    features = features.where(F.col("previous_range").isNotNull())
    weights = _fit_median_regression(features.where(is_training))
    weight_columns = (F.lit(weight).alias(name) for name, weight in weights.items())
    write_snapshot(
        history.sparkSession.range(1, numPartitions=1).select(*weight_columns),
        f"{output}/model",
    )

    forecasts = features.where(~is_training).select(
        *BAR_KEY,
        "actual_range",
        "previous_range",
        forecast(weights).alias("forecast_range"),
    )
    errors = forecasts.agg(
        F.count("*").alias("bar_count"),
        F.avg(F.abs(F.col("forecast_range") - F.col("actual_range"))).alias(
            "forecast_error"
        ),
        F.avg(F.abs(F.col("previous_range") - F.col("actual_range"))).alias(
            "previous_error"
        ),
    )
    log.info(
        "range forecast: %s",
        write_snapshot(errors, f"{output}/errors").first().asDict(),
    )
    return forecasts


def _weighted_sum(weights: Weights) -> Column:
    return sum(F.col(name) * weight for name, weight in weights.items())


def _fit_median_regression(train_df: DataFrame) -> Weights:
    """Minimize absolute error by iteratively reweighted least squares (IRLS), weighting rows by inverse residual.

    Each iteration builds the normal equations in a single aggregation. The model weights start out equal and are
    updated incrementally, so they stay equal wherever the data does not constrain them.
    """
    valid_df = train_df.where(F.col("last_30") > 0)
    weights, previous_loss = dict.fromkeys(LOOKBACKS, 1 / len(LOOKBACKS)), np.inf
    product_exprs = [
        f"sum({a} * {b} / scale)" for a in LOOKBACKS for b in (*LOOKBACKS, "error")
    ]
    while True:
        residuals = valid_df.withColumn(
            "error", F.col("actual_range") - _weighted_sum(weights)
        )
        residuals = residuals.withColumn(
            "scale", F.greatest(F.abs("error"), F.col("last_30") * _MIN_RESIDUAL)
        )
        loss, *sums = (
            total or 0.0
            for total in residuals.selectExpr("sum(abs(error))", *product_exprs).first()
        )
        if loss >= previous_loss * (1 - _CONVERGENCE_TOLERANCE):
            return weights
        equations = np.array(sums).reshape(len(LOOKBACKS), -1)
        previous_loss = loss
        deltas = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[
            0
        ].tolist()
        weights = {
            name: weights[name] + delta
            for name, delta in zip(LOOKBACKS, deltas, strict=True)
        }
