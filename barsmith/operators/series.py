"""Skew-tolerant window functions for series that may be too large for a single task.

``Window.partitionBy("symbol")`` sends every row of a symbol to one task. ``Series`` splits long series into blocks of
consecutive rows, evaluates the window per block, and passes only the required state between blocks: one value for a
running aggregate, a few rows for a sliding one. Results match the plain window regardless of the block boundaries,
and if no series needs splitting, so does the query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName
from barsmith.functions.times import window_index
from barsmith.operators.cuts import WeightedSample, find_block_boundaries

BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``. ``combine`` merges two partial results, each null if it covers no rows."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class Series:
    """Rows partitioned into one series per ``by`` key and sorted by ``order``. The order of ties is undefined.

    ``is_cut`` is a predicate for the series that may span multiple blocks, or None if no series is split.
    ``few_cuts`` means their number of blocks is bounded regardless of data size.
    """

    blocked: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None = None
    few_cuts: bool = True

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        least_block: int = 1,
        sample: WeightedSample | None = None,
    ) -> Series:
        """Split long series into blocks of roughly equal size, even when many rows share a timestamp.

        Sampling runs eagerly. ``like`` is a table with similar keys that is cheaper to sample, and ``sample`` is an
        existing sample of either table from ``count_and_sample``.
        """
        boundaries = find_block_boundaries(
            df if like is None else like, partition_by, order_by, least_block, sample
        )
        if boundaries is None:
            return cls(df.withColumn(BLOCK, F.lit(0)), partition_by, order_by)
        return cls(
            boundaries.numbered(df, BLOCK), partition_by, order_by, boundaries.is_cut()
        )

    @classmethod
    def by_calendar(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        time_col: str,
        duration: timedelta,
        ties: Sequence[str] = (),
    ) -> Series:
        """Split into fixed-duration blocks without sampling, for series of bounded density (e.g. a row per minute)."""
        return cls(
            df.withColumn(BLOCK, window_index(time_col, duration)),
            partition_by,
            (time_col, *ties),
            F.lit(True),
            few_cuts=False,
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK)

    @property
    def has_cuts(self) -> bool:
        return self.is_cut is not None

    @property
    def keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.by, BLOCK] if self.has_cuts else [*self.by]

    def with_columns(self, **columns: Column) -> Series:
        return replace(self, blocked=self.blocked.withColumns(columns))

    def where(self, condition: Column) -> Series:
        return replace(self, blocked=self.blocked.where(condition))

    def drop(self, *names: str) -> Series:
        return replace(self, blocked=self.blocked.drop(*names))

    def dealt_over(self, num_partitions: int) -> Series:
        """Repartition by block into ``num_partitions`` instead of the session's shuffle partition count."""
        return replace(
            self, blocked=self.blocked.repartition(num_partitions, *self.keys)
        )

    def gathered(self) -> Series:
        """Repartition by block first, so block aggregates over the same columns share one scan of the split series."""
        return replace(self, blocked=self.blocked.repartition(*self.keys))

    def cut_rows(self) -> DataFrame:
        """Return the rows of the series that may span multiple blocks."""
        return self.blocked.where(self.is_cut)

    def with_block_values(self, block_values: DataFrame) -> Series:
        """Left join a table that has at most one row per block of the split series."""
        key_aliases = {key: f"_twin_{key}" for key in self.keys}
        lookup = block_values.withColumnsRenamed(key_aliases)
        if self.few_cuts:
            # Safe to broadcast: there are at most cuts.MAX_BLOCKS boundaries, each creating at most two blocks.
            lookup = F.broadcast(lookup)
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        return replace(
            self,
            blocked=self.blocked.join(lookup, join_condition, "left").drop(
                *key_aliases.values()
            ),
        )

    def within_block(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *_sort_columns(self.order, backwards)
        )

    def across_blocks(self, backwards: bool = False) -> WindowSpec:
        """Return the window spec for a table with one row per block."""
        return Window.partitionBy(*self.by).orderBy(*_sort_columns([BLOCK], backwards))

    def running(
        self,
        *,
        inclusive: bool = True,
        backwards: bool = False,
        **aggs: RunningAggregate,
    ) -> Series:
        """Add running aggregates over all preceding rows of the series, or all following rows if ``backwards``."""
        row_window = self.within_block(backwards).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        local = self.with_columns(
            **{
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggs.items()
            }
        )
        if not self.has_cuts:
            return local.with_columns(
                **{name: agg.combine(F.lit(None), name) for name, agg in aggs.items()}
            )

        carry_aggs = {f"_carried_{name}": agg for name, agg in aggs.items()}
        block_window = self.across_blocks(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_df = (
            self.cut_rows()
            .groupBy(*self.keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in carry_aggs.items()
                )
            )
            .withColumns(
                {
                    name: agg.aggregate(name).over(block_window)
                    for name, agg in carry_aggs.items()
                }
            )
        )
        combined = {
            name: agg.combine(f"_carried_{name}", name) for name, agg in aggs.items()
        }
        return (
            local.with_block_values(carry_df).with_columns(**combined).drop(*carry_aggs)
        )

    def sliding(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Add window expressions that read at most ``before`` preceding rows and ``after`` following rows."""
        if not self.has_cuts:
            return self.with_columns(**columns(self.within_block()))
        padded = self.blocked.withColumn("_borrowed", F.lit(False))
        for num_rows, backwards in ((before, False), (after, True)):
            if num_rows:
                padded = padded.unionByName(
                    self._margin(num_rows, backwards).withColumn(
                        "_borrowed", F.lit(True)
                    )
                )
        windowed = replace(self, blocked=padded).with_columns(
            **columns(self.within_block())
        )
        return windowed.where(~F.col("_borrowed")).drop("_borrowed")

    def _margin(self, num_rows: int, backwards: bool) -> DataFrame:
        """Copy the ``num_rows`` rows before each block (after it if ``backwards``), even across multiple blocks."""
        value_cols = [
            name
            for name in self.blocked.columns
            if name not in (*self.keys, *self.order)
        ]
        boundary_rows = (
            self.cut_rows()
            .withColumn(
                "_from_edge", F.row_number().over(self.within_block(not backwards))
            )
            .where(F.col("_from_edge") <= num_rows)
            .groupBy(*self.keys)
            .agg(F.collect_list(F.struct(*self.order, *value_cols)).alias("_edge"))
        )
        candidates = F.flatten(
            F.collect_list("_edge").over(
                self.across_blocks(backwards).rowsBetween(-num_rows, -1)
            )
        )
        nearest_rows = F.slice(F.sort_array(candidates, asc=backwards), 1, num_rows)
        return boundary_rows.withColumn("_edge", nearest_rows).select(
            *self.keys, F.inline("_edge")
        )


def _sort_columns(columns: Sequence[str], backwards: bool) -> list[Column]:
    return [F.desc(name) if backwards else F.asc(name) for name in columns]
