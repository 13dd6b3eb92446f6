"""Jobs that load, restore, roll up and expire stored bars."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, EVENT_ORDER, RECORD_ID
from barsmith.functions.times import DAY, to_micros, window_index
from barsmith.operators.changelog import (
    RETENTION,
    get_latest_entries,
    get_retained_bars,
    get_invalid_entries,
)
from barsmith.operators.history import rollup
from barsmith.operators.partial_bars import (
    merge_partials,
    build_partial_bars,
    union_partials,
)
from barsmith.operators.ticks import parse_symbol_ticks
from barsmith.session import cached
from barsmith.sinks.tables import Batch, TimePartitionedTable, write_snapshot

log = logging.getLogger(__name__)

DAILY_LOAD = "daily-load"


def load_new_days(records: DataFrame, table: TimePartitionedTable) -> int:
    """Incrementally merge new records into event-time bars, one UTC arrival date at a time.

    The table stores each load's high-water mark, so a partially loaded day is resumed and still counts only once
    in a bar's ``load_count``. Returns the number of loads performed.
    """
    if last_applied := table.last_applied(DAILY_LOAD):
        received_micros, *record_id = (
            F.lit(value).cast("long") for value in last_applied
        )
        high_water_mark = [F.timestamp_micros(received_micros), *record_id]
        records = records.where(
            (F.col("received_at") >= high_water_mark[0])
            & (F.struct(*ARRIVAL_ORDER) > F.struct(*high_water_mark))
        )
    arrival_position = F.struct(F.unix_micros("received_at"), *RECORD_ID)
    days = sorted(
        records.groupBy(window_index("received_at", DAY))
        .agg(F.max(arrival_position))
        .collect()
    )
    for day, last_position in days:
        in_day = (F.col("received_at") >= _start_of_day(day)) & (
            F.col("received_at") < _start_of_day(day + 1)
        )
        _load_day(
            records.where(in_day), table, day, Batch(DAILY_LOAD, list(last_position))
        )
    if not table.exists():
        _load_day(records, table, 0, None)
    return len(days)


def _load_day(
    records: DataFrame, table: TimePartitionedTable, day: int, batch: Batch | None
) -> None:
    def merge_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        duplicate_loads = F.count_if(F.col("load_day") == day) - 1
        load_aggs = (F.sum("load_count") - duplicate_loads).alias("load_count"), F.max(
            "load_day"
        ).alias("load_day")
        return merge_partials(union_partials(existing, incoming), BAR_KEY, *load_aggs)

    new_bars = build_partial_bars(parse_symbol_ticks(records), EVENT_ORDER)
    table.merge(
        new_bars.withColumns({"load_count": F.lit(1), "load_day": F.lit(day)}),
        BAR_KEY,
        merge_bars,
        batch,
    )


def _start_of_day(day: int) -> Column:
    return F.timestamp_micros(F.lit(day * to_micros(DAY)))


def restore_state(
    changelog: DataFrame, output: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Restore ``bars`` from a state changelog's latest entries, writing unparseable ones to ``quarantine``."""
    with cached(get_latest_entries(changelog)) as entries:
        write_snapshot(get_invalid_entries(entries), f"{output}/quarantine")
        return write_snapshot(get_retained_bars(entries, retention), f"{output}/bars")


def store_rollup(history: DataFrame, output: str) -> DataFrame:
    """Roll up valid one-minute bars into chart timeframes and write them to ``bars``."""
    return write_snapshot(rollup(history), f"{output}/bars")


def expire_bars(
    table: TimePartitionedTable, retention: timedelta = RETENTION, purge: bool = False
) -> int:
    """Delete rows at least ``retention`` older than the table's latest row, and return the number deleted.

    Older partitions are dropped entirely; only the one containing the cutoff is rewritten. ``purge`` immediately
    reclaims storage written through this ``table`` instance; ``unused_folders`` lists what earlier runs left behind.
    """
    periods = table.periods()
    if not periods:
        return 0
    cutoff = table.read_periods(periods[-1:]).agg(
        F.unix_micros(F.max(table.time))
    ).first()[0] - to_micros(retention)
    cutoff_period = table.period_of(cutoff)
    affected_periods = [period for period in periods if period <= cutoff_period]
    has_expired = F.col(table.time) <= F.timestamp_micros(F.lit(cutoff))
    expired_count = table.read_periods(affected_periods).where(has_expired).count()
    if expired_count:
        table.rewrite(
            affected_periods, table.read_periods([cutoff_period]).where(~has_expired)
        )
    if purge:
        table.purge()
    log.info("%s: %d bars expired", table.path, expired_count)
    return expired_count
