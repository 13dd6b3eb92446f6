"""OHLC aggregates. All use map-side partial aggregation, so a hot key never sends all its rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.columns import PRICES, ColumnOrName, as_column, build_sort_key
from barsmith.functions.prices import PriceRule


def nan_to_null(price: ColumnOrName) -> Column:
    return F.nanvl(price, F.lit(None).cast("double"))


def propagate_open_nan(open_price: ColumnOrName, extreme: ColumnOrName) -> Column:
    """Return the given high or low, or NaN if the bar opens with NaN, since no price compares above or below it."""
    return F.when(F.isnan(open_price), as_column(open_price)).otherwise(
        as_column(extreme)
    )


def aggregate_ohlc(
    order_by: Sequence[str],
    rule: PriceRule,
    *,
    only: Column | None = None,
    names: Sequence[str] = PRICES
) -> list[Column]:
    """Build OHLC aggregates over the ``price`` column, using ``order_by`` to determine the open and close.

    ``rule`` specifies which values can occur, so special cases are handled only when needed: NaNs after the open do
    not affect the high or low, and ties between 0 and -0 keep the earlier value. ``only`` is an optional row filter.
    """
    price, sort_key = F.col("price"), build_sort_key(order_by)
    if only is not None:
        price, sort_key = F.when(only, price), F.when(only, sort_key)
    open_price = F.min_by(price, sort_key)
    close_price = F.max_by(price, sort_key)
    if rule is PriceRule.FINITE:
        extremes = [F.max(price), F.min(price)]
    else:
        extremes = [
            propagate_open_nan(open_price, agg_func(nan_to_null(price)))
            for agg_func in (F.max, F.min)
        ]
    if rule is PriceRule.ANY:
        first_zero = F.min_by(price, F.when(price == 0, sort_key))
        extremes = [
            F.when(extreme == 0, first_zero).otherwise(extreme) for extreme in extremes
        ]
    return [
        expr.alias(name)
        for expr, name in zip((open_price, *extremes, close_price), names, strict=True)
    ]


def rollup_ohlc(order_by: ColumnOrName = "window_start") -> list[Column]:
    """Build the OHLC aggregates that roll up multiple bars into one. Assumes finite prices."""
    return [
        F.min_by("open_price", order_by).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_by).alias("close_price"),
    ]
