"""Streaming bar aggregation that evaluates lateness per record, independent of micro-batch boundaries.

Watermarks advance only between batches, and a stateful function keyed by symbol would send all ticks of a hot symbol,
or of the whole feed, to one task. The aggregation therefore runs in two stages:

1. Each batch is range-partitioned by symbol and arrival order into contiguous *segments* of similar size (the
   ``stretch`` column). In a feed of sorted files, each file split is already a segment, so no ticks are shuffled. A task
   processes its segment in bounded *chunks* (the ``piece`` column). It drops ticks that are late within their chunk and
   pre-aggregates the rest into one partial bar per window.
2. A stateful function merges each symbol's partial bars in order. Relative to earlier chunks, the ticks of a partial
   bar are either all late or all on time, so it can be treated as a single tick. Each call costs milliseconds, so
   symbols are grouped into buckets. The function holds a batch's partial bars in columnar form, processes them in
   bounded *slices*, and emits the bars closed by one slice before starting the next.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barsmith.functions.columns import ARRIVAL_ORDER, FILE_NO, PRICES
from barsmith.functions.times import MINUTE, NO_GRACE, to_micros

PIECE_ROWS = 100_000
SLICE_ROWS = 5_000
# Spark cannot sort a stream, so for an unsorted feed each task buffers its whole segment in memory to sort it.
UNSORTED_ROWS = 250_000

_PRICE_FIELDS = ", ".join(f"{name} double" for name in PRICES)
_BAR_FIELDS = f"size bigint, start bigint, {_PRICE_FIELDS}, tick_count bigint"
_PARTIAL_SCHEMA = f"symbol string, stretch bigint, piece bigint, start bigint, last_time bigint, {_PRICE_FIELDS}, tick_count bigint"
_PARTIAL_COLUMNS = (
    "symbol",
    "stretch",
    "piece",
    "start",
    "last_time",
    *PRICES,
    "tick_count",
)
_BAR_COLUMNS = pd.Index(["symbol", "size", "start", *PRICES, "tick_count"])
# Every symbol has at least one open bar: the one whose window contains its stream time.
_STATE_SCHEMA = (
    f"open_bars array<struct<symbol string, stream_time bigint, {_BAR_FIELDS}>>"
)
# Changing the bucket count breaks compatibility with existing checkpoints.
_STATE_BUCKETS = 256

_MAX_FILE_BYTES = 2**38
_INITIAL_SEGMENT = -1
_INITIAL_STREAM_TIME = -(2**63)


@dataclass(frozen=True)
class Windowing:
    """Window ``size`` and ``grace`` period, plus ``longer`` sizes rolled up from ticks that are on time for ``size``."""

    size: timedelta = MINUTE
    grace: timedelta = NO_GRACE
    longer: tuple[timedelta, ...] = ()

    def __post_init__(self) -> None:
        if self.size <= timedelta(0) or self.grace < timedelta(0):
            raise ValueError(
                "the window size must be positive and the grace period must not be negative"
            )
        if self.longer and (
            self.grace
            or any(size % self.size or size <= self.size for size in self.longer)
        ):
            raise ValueError(
                "longer bars must be multiples of the window size, and need a grace period of zero"
            )


class _Bar(NamedTuple):
    open: float
    high: float
    low: float
    close: float
    ticks: int

    def followed_by(self, later: "_Bar") -> "_Bar":
        high = later.high if later.high > self.high else self.high
        low = later.low if later.low < self.low else self.low
        return _Bar(self.open, high, low, later.close, self.ticks + later.ticks)

    def as_opening(self) -> "_Bar":
        """Return the bar with NaN high and low if its first tick is NaN. Restored bars (no ticks) are unchanged."""
        return (
            self._replace(high=math.nan, low=math.nan)
            if self.ticks and math.isnan(self.open)
            else self
        )


def build_exact_bars(
    ticks: DataFrame,
    windowing: Windowing,
    num_partitions: int,
    *,
    emit_updates: bool = False,
    restored: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a stream of priced ticks into bars per symbol, emitted on close or, with ``emit_updates``, on change.

    ``num_partitions`` is the parallelism per batch and may differ between runs. For an unsorted feed, size it with
    ``compute_sort_parallelism``. ``restored`` is a stream of bars that are already open before the first tick, and
    must arrive in the first batch.
    """
    partials = (
        _assign_segments(ticks, num_partitions)
        .observe("handled", F.count("*").alias("records"))
        .mapInArrow(partial(_reduce_segments, windowing, PIECE_ROWS), _PARTIAL_SCHEMA)
        .observe("spread", F.size(F.collect_set("stretch")).alias("stretch_count"))
    )
    if restored is not None:
        start = F.unix_micros("window_start")
        initial_segment = F.lit(_INITIAL_SEGMENT)
        zero = F.lit(0)
        restored_partials = restored.withColumns(
            {
                "stretch": initial_segment,
                "piece": zero,
                "start": start,
                "last_time": start,
                "tick_count": zero,
            }
        )
        partials = partials.unionByName(restored_partials.select(*partials.columns))
    buckets = partials.withColumn(
        "bucket", F.pmod(F.xxhash64("symbol"), F.lit(_STATE_BUCKETS))
    ).groupBy("bucket")
    bars = buckets.applyInPandasWithState(
        lambda _, frames, state: _update_bucket_state(
            windowing, emit_updates, frames, state, SLICE_ROWS
        ),
        outputStructType=f"symbol string, {_BAR_FIELDS}",
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return bars.select("symbol", *_typed_bar_columns())


def compute_sort_parallelism(batch_rows: int) -> int:
    """Return the number of tasks needed to sort a batch with at most about ``UNSORTED_ROWS`` rows per task."""
    return math.ceil(batch_rows / UNSORTED_ROWS)


def read_checkpoint_open_bars(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read each symbol's stream time and open bars from a ``build_exact_bars`` checkpoint without modifying it."""
    state = spark.read.format("statestore").load(checkpoint_path)
    bars = state.select(F.inline("value.groupState.open_bars"))
    return bars.select(
        "symbol",
        F.timestamp_micros("stream_time").alias("stream_time"),
        *_typed_bar_columns(),
    )


def _typed_bar_columns() -> list[Column]:
    return [
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(F.col("start") + F.col("size")).alias("window_end"),
        # Conversion from pandas turns NaN into null. Bar prices are never missing, so restore the NaN.
        *(F.coalesce(name, F.lit(math.nan)).alias(name) for name in PRICES),
        "tick_count",
    ]


def _assign_segments(ticks: DataFrame, num_partitions: int) -> DataFrame:
    """Add a segment ID (``stretch``) that increases with arrival order. Unsorted ticks keep their arrival columns."""
    columns = ("symbol", F.unix_micros("event_time").alias("time"), "price")
    if FILE_NO in ticks.columns:
        split_id = (
            F.col(FILE_NO).cast("long") * _MAX_FILE_BYTES + F.input_file_block_start()
        )
        return ticks.select(*columns, split_id.alias("stretch"))
    partitioned = ticks.select(*columns, *ARRIVAL_ORDER).repartitionByRange(
        num_partitions, "symbol", *ARRIVAL_ORDER
    )
    return partitioned.withColumn("stretch", F.spark_partition_id().cast("long"))


def _reduce_segments(
    windowing: Windowing, chunk_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split_batches = (
        batch.filter(pc.equal(batch["stretch"], key))
        for batch in batches
        for key in batch["stretch"].unique()
    )
    for segment_id, segment_batches in groupby(
        split_batches, key=lambda batch: batch["stretch"][0]
    ):
        for chunk_id, ticks in enumerate(
            _iter_chunks(_sort_by_arrival(segment_batches), chunk_size)
        ):
            yield _aggregate_chunk(windowing, segment_id, chunk_id, ticks)


def _sort_by_arrival(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Sort a segment by arrival order. Presorted segments are passed through without buffering."""
    first_batch = next(batches)
    batches = chain([first_batch], batches)
    if ARRIVAL_ORDER[0] not in first_batch.column_names:
        return batches
    ticks = pa.Table.from_batches(batches).combine_chunks()
    return ticks.sort_by([(name, "ascending") for name in ARRIVAL_ORDER]).to_batches()


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, remaining = [], chunk_size
    for batch in batches:
        while len(batch) > remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            remaining = chunk_size
        buffer.append(batch)
        remaining -= len(batch)
    yield pa.Table.from_batches(buffer)


def _aggregate_chunk(
    windowing: Windowing, stretch: pa.Scalar, piece: int, table: pa.Table
) -> pa.RecordBatch:
    size = to_micros(windowing.size)
    grace = to_micros(windowing.grace)
    symbols = table["symbol"].dictionary_encode().combine_chunks()
    table = table.drop_columns(["symbol", "stretch"]).append_column(
        "series", symbols.indices
    )
    ticks = table.select(["series", "time", "price"]).to_pandas()

    ticks["start"] = ticks["time"] - ticks["time"] % size
    stream_time = ticks.groupby("series")["time"].cummax()
    windows = ticks[stream_time < ticks["start"] + size + grace].groupby(
        ["series", "start"]
    )
    prices, counts = windows["price"], windows.size()
    columns = {
        "start": counts.index.get_level_values("start"),
        "last_time": windows["time"].max(),
        "open_price": prices.first(skipna=False),
        "high_price": prices.max(),
        "low_price": prices.min(),
        "close_price": prices.last(skipna=False),
        "tick_count": counts,
    }
    names = symbols.dictionary.take(counts.index.get_level_values("series").to_numpy())
    keys = {
        "symbol": names,
        "stretch": pa.repeat(stretch, len(names)),
        "piece": pa.repeat(piece, len(names)),
    }
    return pa.record_batch(
        keys | {name: values.to_numpy() for name, values in columns.items()}
    )


def _update_bucket_state(
    windowing: Windowing,
    emit_updates: bool,
    frames: Iterable[pd.DataFrame],
    state: GroupState,
    slice_size: int = SLICE_ROWS,
) -> Iterator[pd.DataFrame]:
    open_bars = _group_by_symbol(state.get[0] if state.exists else ())
    changed = defaultdict(set)
    for rows in _iter_symbol_partials(frames, slice_size):
        output_rows = []
        for symbol, partials in _group_by_symbol(rows).items():
            open_bars[symbol], changed[symbol], bars = _update_symbol_bars(
                windowing, emit_updates, open_bars[symbol], changed[symbol], partials
            )
            output_rows += [(symbol, *bar) for bar in bars]
        if output_rows:
            yield pd.DataFrame(output_rows, columns=_BAR_COLUMNS)
    state_rows = [(symbol, *bar) for symbol, bars in open_bars.items() for bar in bars]
    state.update((state_rows,))
    # Any slice may change an open bar again, so emit its update once, at the end of the batch.
    if emit_updates and (
        updates := [
            (symbol, *bar)
            for symbol, _, *bar in state_rows
            if tuple(bar[:2]) in changed[symbol]
        ]
    ):
        yield pd.DataFrame(updates, columns=_BAR_COLUMNS)


def _iter_symbol_partials(
    frames: Iterable[pd.DataFrame], slice_size: int
) -> Iterator[Iterable[tuple]]:
    """Yield each symbol's partial bars in order, one slice at a time, as rows take ten times the memory of columns."""
    partials = pd.concat(frames, ignore_index=True)
    symbols, *numeric_columns = columns = [
        partials[name].to_numpy() for name in _PARTIAL_COLUMNS
    ]
    order = np.lexsort([*reversed(numeric_columns), pd.factorize(symbols)[0]])
    for offset in range(0, len(order), slice_size):
        yield zip(
            *(
                column[order[offset : offset + slice_size]].tolist()
                for column in columns
            ),
            strict=True,
        )


def _group_by_symbol(rows: Iterable[tuple]) -> dict[str, list]:
    grouped = defaultdict(list)
    for symbol, *rest in rows:
        grouped[symbol].append(rest)
    return grouped


def _update_symbol_bars(
    windowing: Windowing,
    emit_updates: bool,
    state_rows: list,
    previously_changed: set,
    partials: list,
) -> tuple[list, set, list]:
    """Merge ordered partial bars into one symbol's state.

    Returns the open bars (each with the stream time), the open windows changed so far in this batch, and the
    closed bars to emit.
    """
    sizes = [to_micros(size) for size in (windowing.size, *windowing.longer)]
    grace = to_micros(windowing.grace)
    stream_time = state_rows[0][0] if state_rows else _INITIAL_STREAM_TIME
    bars = {(size, start): _Bar(*bar) for _, size, start, *bar in state_rows}

    changed = set(previously_changed)
    for _, _, start, last_time, *values in partials:
        if start + sizes[0] + grace <= stream_time:
            continue
        stream_time, bar = max(stream_time, last_time), _Bar(*values)
        for size in sizes:
            window = (size, start - start % size)
            bars[window] = (
                bars[window].followed_by(bar) if window in bars else bar.as_opening()
            )
            changed.add(window)

    open_windows = {
        (size, start) for size, start in bars if start + size + grace > stream_time
    }
    windows_to_emit = (changed if emit_updates else bars.keys()) - open_windows
    open_bars = [
        (stream_time, *window, *bars[window]) for window in sorted(open_windows)
    ]
    return (
        open_bars,
        changed & open_windows,
        [(*window, *bars[window]) for window in sorted(windows_to_emit)],
    )
