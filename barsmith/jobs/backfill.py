"""Batch jobs that apply the streaming job's logic to a captured price topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from barsmith.folders import scratch_scope
from barsmith.functions.columns import RECORD_ID
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import MINUTE, NO_GRACE
from barsmith.operators.bars import build_live_bars
from barsmith.operators.tick_series import build_spike_filtered_bars, flag_spikes
from barsmith.operators.ticks import (
    dead_letters,
    parse_priced_ticks,
    get_rejected_records,
    require_valid_times,
    parse_symbol_ticks,
)
from barsmith.sinks.tables import write_snapshot
from barsmith.staging import materialize


@scratch_scope()
def backfill_bars(
    records: DataFrame,
    output: str,
    size: timedelta = MINUTE,
    grace: timedelta = NO_GRACE,
) -> DataFrame:
    """Store the all-symbol ``bars`` that the live job builds from ``records``, and its ``dead-letters``."""
    _validate_and_route(records, output)
    return write_snapshot(
        build_live_bars(
            parse_priced_ticks(records, size=size),
            size=size,
            grace=grace,
            source=records,
        ),
        f"{output}/bars",
    )


@scratch_scope()
def backfill_symbol_bars(
    records: DataFrame,
    output: str,
    size: timedelta = MINUTE,
    grace: timedelta = NO_GRACE,
    clock: Sequence[str] = ("partition_id",),
) -> DataFrame:
    """Write per-symbol ``bars`` and the ``dead-letters``.

    By default, stream time is tracked per source partition, as in a keyed deployment.
    """
    _validate_and_route(records, output)
    ticks = parse_symbol_ticks(records, PriceRule.POSITIVE, size)
    return write_snapshot(
        build_live_bars(
            ticks, ["symbol"], clock=clock, size=size, grace=grace, source=records
        ),
        f"{output}/bars",
    )


def store_clean_ticks(
    records: DataFrame, output: str, rule: PriceRule = PriceRule.POSITIVE
) -> DataFrame:
    """Write records with a valid price as typed ``ticks``."""
    ticks = parse_priced_ticks(records, rule).select(
        *RECORD_ID, "symbol", "price", "event_time", "window_start"
    )
    return write_snapshot(ticks, f"{output}/ticks")


def store_rejects(records: DataFrame, output: str) -> DataFrame:
    """Write records without a valid price to ``rejects``, excluding dead letters."""
    return write_snapshot(get_rejected_records(records), f"{output}/rejects")


@scratch_scope()
def filter_spikes(records: DataFrame, output: str) -> DataFrame:
    """Write price ``spikes`` with their medians, and the ``bars`` built from the remaining ticks."""
    ticks = materialize(flag_spikes(records), "screened-ticks")
    write_snapshot(ticks.where("is_spike").drop("is_spike"), f"{output}/spikes")
    return write_snapshot(build_spike_filtered_bars(ticks), f"{output}/bars")


def _validate_and_route(records: DataFrame, output: str) -> None:
    """This first pass sees every record, so an invalid event time fails the run before anything is replaced."""
    write_snapshot(dead_letters(require_valid_times(records)), f"{output}/dead-letters")
