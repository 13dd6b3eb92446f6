"""Plausible price bands per symbol and window, computed by sigma clipping log prices until convergence."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY
from barsmith.functions.times import HOUR
from barsmith.operators.ticks import parse_symbol_ticks, with_window_start
from barsmith.staging import broadcast_if_small, materialize

TICKS_PER_ROW = 100_000

_BAND_SCHEMA = (
    "symbol string, window_start timestamp, tick_count bigint, kept_count bigint, "
    "low_price double, high_price double, mean double"
)


@dataclass(frozen=True)
class ClippingTolerance:
    """A log price is an inlier if it is within ``deviations`` standard deviations plus ``slack`` of the mean."""

    deviations: float = 3.0
    slack: float = 1e-6

    def __post_init__(self) -> None:
        if self.deviations < 1 or self.slack <= 0:
            raise ValueError(
                "with less than one deviation, or without slack, a group could lose all its prices"
            )

    def admits(self, price: Column, mean: Column, variance: Column) -> Column:
        return (
            F.abs(F.log(price) - mean)
            <= F.sqrt(variance) * self.deviations + self.slack
        )


def compute_price_bands(
    records: DataFrame,
    window_size: timedelta = HOUR,
    tolerance: ClippingTolerance = ClippingTolerance(),
    ticks_per_row: int = TICKS_PER_ROW,
) -> DataFrame:
    """Compute the price range and geometric mean of each group after removing outliers.

    Groups of at most ``ticks_per_row`` records are collected into a single row and clipped in memory. Larger groups
    are never collected: each iteration runs as a distributed aggregation.
    """
    keys = list(BAR_KEY)
    ticks = parse_symbol_ticks(records, size=window_size).select(*keys, "price")
    group_sizes = with_window_start(records, window_size).groupBy(*keys).count()
    hot_keys = broadcast_if_small(
        group_sizes.where(F.col("count") > ticks_per_row).select(*keys), "large-groups"
    )
    bands = [_clip_small_groups(ticks.join(hot_keys, keys, "left_anti"), tolerance)]
    if not hot_keys.isEmpty():
        bands += _clip_large_groups(
            materialize(ticks.join(hot_keys, keys, "left_semi"), "large-group-ticks"),
            tolerance,
        )
    return reduce(DataFrame.unionByName, bands).select(
        *keys,
        "low_price",
        F.least(F.greatest(F.exp("mean"), "low_price"), "high_price").alias(
            "typical_price"
        ),
        "high_price",
        "kept_count",
        (F.col("tick_count") - F.col("kept_count")).alias("removed_count"),
    )


def _clip_small_groups(ticks: DataFrame, tolerance: ClippingTolerance) -> DataFrame:
    groups = ticks.groupBy(*BAR_KEY).agg(
        F.sort_array(F.collect_list("price")).alias("prices")
    )
    return groups.mapInArrow(partial(_clip_batches, tolerance), _BAND_SCHEMA)


def _clip_batches(
    tolerance: ClippingTolerance, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run vectorized sigma clipping on each batch's groups. A group converges once an iteration removes nothing."""
    for batch in batches:
        prices = batch["prices"].flatten().to_numpy()
        sizes = batch["prices"].value_lengths().to_numpy()
        tick_count = sizes.astype(np.int64)
        kept_count = sizes.astype(np.int64)
        low, high, mean = np.empty((3, len(batch)))
        active = np.arange(len(batch))
        while len(active):
            log_prices = np.log(prices)
            sizes = kept_count[active]
            offsets = np.cumsum(sizes) - sizes
            low[active], high[active] = prices[offsets], prices[offsets + sizes - 1]
            mean[active] = np.add.reduceat(log_prices, offsets) / sizes
            distances = np.abs(log_prices - np.repeat(mean[active], sizes))
            stddev = np.sqrt(np.add.reduceat(distances**2, offsets) / sizes)
            is_inlier = distances <= np.repeat(
                stddev * tolerance.deviations + tolerance.slack, sizes
            )
            kept_count[active] = np.add.reduceat(is_inlier, offsets, dtype=np.int64)
            has_outliers = kept_count[active] < sizes
            prices = prices[is_inlier & np.repeat(has_outliers, sizes)]
            active = active[has_outliers]
        bands = {
            "tick_count": tick_count,
            "kept_count": kept_count,
            "low_price": low,
            "high_price": high,
            "mean": mean,
        }
        yield pa.record_batch({name: batch[name] for name in BAR_KEY} | bands)


def _clip_large_groups(
    ticks: DataFrame, tolerance: ClippingTolerance
) -> list[DataFrame]:
    """Return the groups that converge in each iteration.

    A group's inliers always form a price interval, so only that interval is carried between iterations.
    """
    low, high, mean, variance = (
        F.col(name) for name in ("low_price", "high_price", "mean", "variance")
    )
    is_converged = tolerance.admits(low, mean, variance) & tolerance.admits(
        high, mean, variance
    )
    is_inlier = F.col("price").between(low, high) & tolerance.admits(
        F.col("price"), mean, variance
    )
    converged = []
    inliers = ticks
    tick_count = F.count("*")
    while True:
        group_stats = inliers.groupBy(*BAR_KEY).agg(
            tick_count.alias("tick_count"),
            F.count("*").alias("kept_count"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.avg(F.log("price")).alias("mean"),
            F.var_pop(F.log("price")).alias("variance"),
        )
        group_stats = materialize(group_stats, "band-pass")
        converged.append(group_stats.where(is_converged).drop("variance"))
        if group_stats.where(~is_converged).isEmpty():
            return converged
        unconverged = broadcast_if_small(
            group_stats.where(~is_converged), "unsettled-bands"
        )
        inliers = ticks.join(unconverged, list(BAR_KEY)).where(is_inlier)
        tick_count = F.max("tick_count")
