"""Tests that exact streaming bars buffer a bounded number of ticks per task and are independent of batch splitting."""

import tracemalloc
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barsmith.functions.columns import PRICES
from barsmith.functions.times import HOUR, MINUTE, to_micros
from barsmith.plans.live import queries as live
from barsmith.plans.plain_sql import plain_sql
from barsmith.sources.datasets import read_table
from barsmith.streaming import exact_bars
from barsmith.streaming.exact_bars import PIECE_ROWS, Windowing
from barsmith.streaming.monitor import read_job_log
from barsmith.streaming.recovery import run_recovery_drill
from tests.compare import assert_matches_sql
from tests.rows import make_tick_records, write_tables

BATCH_ROWS = 10_000


def measure_peak_buffered_ticks(symbols: list[str], batch_count: int) -> int:
    """Return the peak number of ticks read but not yet emitted in partial bars (one sorted segment, no late ticks)."""
    symbol_values = [symbols[i % len(symbols)] for i in range(BATCH_ROWS)]
    constant_cols = {
        name: pa.repeat(value, BATCH_ROWS)
        for name, value in {"time": 0, "price": 1.0, "stretch": 0}.items()
    }
    buffered, peak = 0, 0

    def generate_batches():
        nonlocal buffered, peak
        for _ in range(batch_count):
            buffered += BATCH_ROWS
            peak = max(peak, buffered)
            yield pa.record_batch({"symbol": symbol_values} | constant_cols)

    for partials in exact_bars._reduce_segments(
        Windowing(), PIECE_ROWS, generate_batches()
    ):
        buffered -= sum(partials["tick_count"].to_pylist())
    assert buffered == 0
    return peak


def test_long_multi_symbol_segment_is_reduced_incrementally():
    assert (
        measure_peak_buffered_ticks([f"S{i}" for i in range(50)], 45)
        <= PIECE_ROWS + BATCH_ROWS
    )


@pytest.mark.parametrize(
    "query",
    [live.symbol_bars_stream, live.grace_bars_stream, live.resume_from_state_stream],
)
def test_symbol_bars_match_sql_with_small_chunks(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(exact_bars, "PIECE_ROWS", 17)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, plain_sql(query))


def test_recovery_drill_uses_more_tasks_for_large_batches_and_still_rescales(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_bars, "UNSORTED_ROWS", 100)
    data_dir = write_tables(
        tmp_path,
        ticks=make_tick_records((i - i % 7 * 5, str(1 + i % 13)) for i in range(1500)),
    )
    result_df = run_recovery_drill(
        read_table(spark, data_dir, "ticks"), log_folder=f"{tmp_path}/log"
    )
    assert_matches_sql(result_df, data_dir, plain_sql(live.final_bars_restart))
    batches_df = read_job_log(spark, f"{tmp_path}/log").where(
        "query_name = 'bars' AND stretch_count > 0"
    )
    assert [row.stretch_count for row in batches_df.orderBy("event_no").collect()] == [
        10,
        10,
        5,
    ]


def test_long_single_series_segment_is_reduced_incrementally():
    assert (
        measure_peak_buffered_ticks(["all"], 25)
        == measure_peak_buffered_ticks(["all"], 100)
        <= PIECE_ROWS + BATCH_ROWS
    )


@pytest.mark.parametrize("query", [live.final_bars_stream, live.updating_bars_stream])
def test_nan_signed_zeros_and_late_ticks_are_consistent_across_chunks(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(exact_bars, "PIECE_ROWS", 2)
    minute_prices = [
        ["NaN", "1", "2", "3"],
        ["2", "NaN", "NaN", "NaN", "5", "1"],
        ["-0", "0", "0"],
        ["0", "-0", "-0", "4"],
    ]
    ticks = []
    for minute, prices in enumerate(minute_prices * 3, start=1):
        ticks += [*((60 * minute, price) for price in prices), (60 * minute - 1, "99")]
    data_dir = write_tables(tmp_path, ticks=make_tick_records(ticks))
    assert_matches_sql(query(spark, data_dir), data_dir, plain_sql(query))


class FakeGroupState(SimpleNamespace):
    """Test double for the subset of ``GroupState`` used by the state update function."""

    exists = False

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def make_single_tick_partials(
    chunk_ids: np.ndarray, minutes: np.ndarray, symbols: np.ndarray | str = "all"
) -> pd.DataFrame:
    window_starts = minutes * to_micros(MINUTE)
    keys = {
        "symbol": symbols,
        "stretch": 0,
        "piece": chunk_ids,
        "start": window_starts,
        "last_time": window_starts,
    }
    return pd.DataFrame(
        keys | dict.fromkeys(PRICES, 1.0 + chunk_ids % 13) | {"tick_count": 1}
    )


def measure_peak_memory_bytes(bar_count: int, emit_updates: bool) -> int:
    """Return the state update's peak memory usage for a single-series batch of partial bars, ordered latest first."""
    frames = (
        make_single_tick_partials(ids, ids)
        for ids in np.split(np.arange(bar_count)[::-1], bar_count // BATCH_ROWS)
    )
    tracemalloc.start()
    try:
        emitted_count = sum(
            map(
                len,
                exact_bars._update_bucket_state(
                    Windowing(), emit_updates, frames, FakeGroupState()
                ),
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert emitted_count == (bar_count if emit_updates else bar_count - 1)
    return peak


@pytest.mark.parametrize("emit_updates", [False, True])
def test_state_update_memory_per_partial_bar_is_bounded(emit_updates):
    growth_bytes = measure_peak_memory_bytes(
        60_000, emit_updates
    ) - measure_peak_memory_bytes(20_000, emit_updates)
    assert growth_bytes / 40_000 < 200


@pytest.mark.parametrize("emit_updates", [False, True])
@pytest.mark.parametrize(
    "windowing",
    [
        Windowing(),
        Windowing(grace=timedelta(seconds=150)),
        Windowing(longer=(5 * MINUTE, HOUR)),
    ],
)
def test_batch_output_and_state_are_independent_of_slice_size(windowing, emit_updates):
    rng = np.random.default_rng(0)
    chunk_ids = np.arange(600)
    partials = make_single_tick_partials(
        chunk_ids,
        chunk_ids // 8 + rng.integers(4, size=600),
        rng.choice(["A", "B"], 600),
    )

    def run_batches(slice_rows: int):
        state = FakeGroupState()
        for _, batch in partials.groupby(chunk_ids // 150):
            frames = [batch.sample(frac=1, random_state=0)]
            bars = exact_bars._update_bucket_state(
                windowing, emit_updates, frames, state, slice_rows
            )
            yield sorted(
                bar for frame in bars for bar in frame.itertuples(index=False)
            ), sorted(state.get[0])

    expected = list(run_batches(len(partials)))
    assert all(emitted and saved for emitted, saved in expected)
    assert list(run_batches(1)) == list(run_batches(7)) == expected


@pytest.mark.parametrize(
    "query",
    [live.final_bars_stream, live.updating_bars_stream, live.resume_from_state_stream],
)
def test_bars_match_sql_with_small_slices(cramped, awkward_dir, monkeypatch, query):
    monkeypatch.setattr(exact_bars, "SLICE_ROWS", 3)
    assert_matches_sql(query(cramped, awkward_dir), awkward_dir, plain_sql(query))
