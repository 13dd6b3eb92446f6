"""Exact pairwise correlations of all symbols' minute returns, computed as a blocked matrix product.

Symbols with enough returns are grouped by trading session and hashed into tiles. Each tile and day is packed once into
a single row, which is replicated only to tiles with overlapping trading activity. One task processes a pair of tiles,
streaming through their days and accumulating the sums needed for Pearson correlation. Task memory depends only on the
tile size, and only pairs that meet the thresholds are emitted as rows.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.times import DAY, MINUTE, window_index
from barsmith.operators.components import find_component_roots
from barsmith.operators.history import filter_valid_rows
from barsmith.operators.performance import with_returns
from barsmith.operators.skew import salted_join
from barsmith.session import get_shuffle_parallelism
from barsmith.staging import materialize, workspace

SYMBOLS_PER_TILE = 1024

_MINUTES_PER_DAY = DAY // MINUTE
# Symbols are tiled by session, the quarter of the day in which they trade most. Daily activity is a 60-bit mask.
_SESSION_MINUTES, _MINUTES_PER_BIT = 360, 24
_PAIR_SCHEMA = "one string, other string, shared_count bigint, correlation double"
# Exponents of the two returns in each sum over shared minutes.
_MOMENTS = ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1))
# A variance this small relative to the mean square is floating-point error, so the returns are treated as constant.
_VARIANCE_EPSILON = 1e-12


def correlated_pairs(
    history: DataFrame,
    min_correlation: float = 0.6,
    min_overlap: int = 30,
    symbols_per_tile: int = SYMBOLS_PER_TILE,
) -> DataFrame:
    """Return the symbol pairs whose returns are correlated over the minutes in which both have a return."""
    minute = F.pmod(window_index("window_start", MINUTE), F.lit(_MINUTES_PER_DAY)).cast(
        "short"
    )
    symbol_days = (
        with_returns(history)
        .where(F.abs("log_return") < math.inf)
        .withColumn("minute", minute)
        .groupBy("symbol", window_index("window_start", DAY).alias("day"))
        .agg(
            F.collect_list(F.struct("minute", "log_return")).alias("returns"),
            F.expr(
                f"bit_or(shiftleft(1L, CAST(minute / {_MINUTES_PER_BIT} AS INT))) AS activity"
            ),
        )
        .select("symbol", "day", "activity", "returns.minute", "returns.log_return")
    )
    symbol_cols = (
        F.least("one", "other").alias("symbol_a"),
        F.greatest("one", "other").alias("symbol_b"),
    )
    with workspace(history.sparkSession, "correlation") as stage:
        symbol_days = stage(symbol_days)
        blocks = stage(
            _group_by_tile_day(
                symbol_days,
                stage(_assign_tiles(symbol_days, min_overlap, symbols_per_tile)),
            )
        )
        pairs = (
            blocks.join(_find_overlapping_tiles(blocks), ["tile", "day"])
            .withColumns(
                {
                    "left": F.least("tile", "partner"),
                    "right": F.greatest("tile", "partner"),
                }
            )
            .repartition(get_shuffle_parallelism(history.sparkSession), "left", "right")
            .sortWithinPartitions("left", "right", "day", "tile")
            .mapInArrow(
                partial(_correlate_tiles, min_correlation, min_overlap), _PAIR_SCHEMA
            )
        )
        return materialize(
            pairs.select(*symbol_cols, "shared_count", "correlation"),
            "correlated-pairs",
        )


def _assign_tiles(
    symbol_days: DataFrame, min_overlap: int, symbols_per_tile: int
) -> DataFrame:
    """Assign each symbol a ``tile``, a ``slot`` among its ``slots``, and an approximate median return as ``centre``."""

    def median_of_medians(array_col: str) -> Column:
        return F.percentile_approx(
            F.sort_array(array_col)[F.shiftright(F.size(array_col), 1)], 0.5
        )

    session = F.floor(median_of_medians("minute") / _SESSION_MINUTES).alias("session")
    num_returns = F.sum(F.size("minute")).alias("returns")
    centre = median_of_medians("log_return").alias("centre")
    symbols = (
        symbol_days.groupBy("symbol")
        .agg(num_returns, session, centre)
        .where(F.col("returns") >= min_overlap)
    )
    sessions = symbols.groupBy("session").agg(
        F.ceil(F.count("*") / symbols_per_tile).alias("tiles")
    )
    tile = F.pmod(F.xxhash64("symbol"), "tiles") * (
        _MINUTES_PER_DAY // _SESSION_MINUTES
    ) + F.col("session")
    tile_window = Window.partitionBy("tile")
    tiled = symbols.join(F.broadcast(sessions), "session").select(
        "symbol", "centre", tile.alias("tile")
    )
    slot = F.row_number().over(tile_window.orderBy("symbol")) - 1
    return tiled.withColumns({"slot": slot, "slots": F.count("*").over(tile_window)})


def _group_by_tile_day(symbol_days: DataFrame, tiles: DataFrame) -> DataFrame:
    members = F.collect_list(
        F.struct("symbol", "slot", "centre", "minute", "log_return")
    ).alias("members")
    activity = F.bit_or("activity").alias("activity")
    return (
        symbol_days.join(tiles, "symbol")
        .groupBy("tile", "slots", "day")
        .agg(activity, members)
    )


def _find_overlapping_tiles(blocks: DataFrame) -> DataFrame:
    """For each tile and day, return the tiles with overlapping trading activity, including the tile itself."""
    partners = blocks.select(
        F.col("tile").alias("partner"), "day", F.col("activity").alias("other_activity")
    )
    overlapping = (
        blocks.select("tile", "day", "activity")
        .join(partners, "day")
        .where("activity & other_activity != 0")
    )
    return overlapping.select("tile", "day", "partner")


def find_comoving_groups(
    history: DataFrame, min_correlation: float = 0.6, min_overlap: int = 30
) -> DataFrame:
    """Group symbols into connected components of the correlation graph, each labelled by its minimum symbol."""
    roots = find_component_roots(
        correlated_pairs(history, min_correlation, min_overlap).select(
            "symbol_a", "symbol_b"
        )
    )
    sizes = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    symbols = filter_valid_rows(history).select("symbol").distinct()
    members = symbols.join(roots.withColumnRenamed("node", "symbol"), "symbol", "left")
    members = members.select(
        "symbol", F.coalesce("root", "symbol").alias("group_symbol")
    )
    members_with_size = salted_join(members, sizes, ["group_symbol"], "left")
    return members_with_size.select(
        "symbol", "group_symbol", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def _compute_return_powers(
    block: pa.RecordBatch, names: np.ndarray
) -> list[np.ndarray]:
    """Raise a tile's returns for one day to the powers 0, 1 and 2, with 0 for missing minutes.

    Fills ``names`` in place. Each symbol's returns are centred, which keeps the sums small without changing the
    correlations.
    """
    symbols, slots, centres, minutes, returns = block["members"].flatten().flatten()
    names[slots.to_numpy()] = symbols.to_numpy(zero_copy_only=False)
    counts = minutes.value_lengths().to_numpy()
    indices = np.repeat(slots.to_numpy(), counts), minutes.flatten().to_numpy()
    mask, values = np.zeros((2, len(names), _MINUTES_PER_DAY))
    mask[indices], values[indices] = 1.0, returns.flatten().to_numpy() - np.repeat(
        centres.to_numpy(), counts
    )
    return [mask, values, values * values]


def _correlate_tiles(
    min_correlation: float, min_overlap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for (left, right), pair_blocks in groupby(
        blocks, key=lambda block: (block["left"][0], block["right"][0])
    ):
        sums, names = 0.0, None
        for _, day_blocks in groupby(pair_blocks, key=lambda block: block["day"][0]):
            # A tile paired with itself has only one block per day, so use it for both sides.
            sides = (list(day_blocks) * 2)[:2]
            names = names or [
                np.empty(side["slots"][0].as_py(), object) for side in sides
            ]
            lhs, rhs = map(_compute_return_powers, sides, names)
            shared_minutes = lhs[0].any(axis=0) & rhs[0].any(axis=0)
            sums += np.stack(
                [
                    lhs[a][:, shared_minutes] @ rhs[b][:, shared_minutes].T
                    for a, b in _MOMENTS
                ]
            )

        count = sums[0].astype(np.int64)
        correlation = _pearson(*sums)
        meets_thresholds = (count >= min_overlap) & (correlation >= min_correlation)
        pair_indices = np.nonzero(
            np.triu(meets_thresholds, 1) if left == right else meets_thresholds
        )
        lhs, rhs = (
            pa.array(side[slots], pa.string())
            for side, slots in zip(names, pair_indices, strict=True)
        )
        metrics = {
            "shared_count": count[pair_indices],
            "correlation": correlation[pair_indices],
        }
        yield pa.record_batch({"one": lhs, "other": rhs} | metrics)


def _pearson(count, sum_x, sum_y, sum_xx, sum_yy, sum_xy) -> np.ndarray:
    """Compute Pearson correlations from matrices of sums, returning NaN where either series is constant."""
    scaled_var_x = count * sum_xx - sum_x**2
    scaled_var_y = count * sum_yy - sum_y**2
    has_variance = (scaled_var_x > _VARIANCE_EPSILON * count * sum_xx) & (
        scaled_var_y > _VARIANCE_EPSILON * count * sum_yy
    )
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan))
    return np.clip((count * sum_xy - sum_x * sum_y) / denominator, -1.0, 1.0)
