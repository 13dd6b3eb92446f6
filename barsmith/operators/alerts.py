"""Stateful checks that compare a record with those that arrived before it.

Each check has a companion function that computes its state. A stream runs the check on the union of each micro-batch
and the previous batch's state; ``is_new`` is 1 for batch rows and 0 for state rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, RECORD_ID
from barsmith.functions.times import shift_timestamp, window_index
from barsmith.operators.cuts import count_and_sample
from barsmith.operators.series import Series, running_max

# Event time comes first because it distinguishes most records, which makes sorting by this key cheap.
DEDUP_KEY = ("event_time", "symbol", "price_text")

_ORDER = ("is_new", *ARRIVAL_ORDER)
_SPANS_PER_BLOCK = 2_000


def union_with_state(batch: DataFrame, state: DataFrame | None) -> DataFrame:
    new_rows = batch.withColumn("is_new", F.lit(1))
    if state is None:
        return new_rows
    return new_rows.unionByName(
        state.withColumn("is_new", F.lit(0)), allowMissingColumns=True
    )


def deduplicate_resends(records: DataFrame, horizon: timedelta) -> DataFrame:
    """Return the new records with no duplicate in the preceding ``horizon``. Dropped duplicates also count."""
    series = Series.balanced(records, DEDUP_KEY, _ORDER).running(
        previous=running_max("received_at"), inclusive=False
    )
    is_resend = F.coalesce(
        F.col("received_at") <= shift_timestamp("previous", horizon), F.lit(False)
    )
    return series.rows.where((F.col("is_new") == 1) & ~is_resend).drop(
        "is_new", "previous"
    )


def get_dedup_state(records: DataFrame, horizon: timedelta) -> DataFrame:
    """Return the last arrival time of each deduplication key seen within ``horizon`` of the latest record."""
    cutoff = records.select(shift_timestamp(F.max("received_at"), -horizon)).scalar()
    recent = records.where(F.col("received_at") >= cutoff)
    return recent.groupBy(*DEDUP_KEY).agg(F.max("received_at").alias("received_at"))


def compute_activity_spans(ticks: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the first and last arrival per symbol and ``max_gap`` window. Longer gaps can only fall between spans."""
    return (
        ticks.groupBy("symbol", window_index("received_at", max_gap).alias("window"))
        .agg(
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
        .drop("window")
    )


def detect_inactivity_gaps(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return gaps longer than ``max_gap`` that end in this batch, or are still open and have just exceeded it."""
    series = Series.by_calendar(
        spans, ["symbol"], "last_seen_at", max_gap * _SPANS_PER_BLOCK, ties=["is_new"]
    )
    gaps = series.sliding(
        lambda window: {"resumed_at": F.lead("first_seen_at").over(window)}, after=1
    ).rows
    stream_time = spans.select(F.max("last_seen_at")).scalar()
    prev_stream_time = (
        spans.where(F.col("is_new") == 0).select(F.max("last_seen_at")).scalar()
    )
    deadline = shift_timestamp("last_seen_at", max_gap)
    is_newly_inactive = (stream_time > deadline) & ~F.coalesce(
        prev_stream_time > deadline, F.lit(False)
    )
    return gaps.where(
        F.coalesce(F.col("resumed_at") > deadline, is_newly_inactive)
    ).select("symbol", "last_seen_at", "resumed_at")


def get_last_seen(spans: DataFrame) -> DataFrame:
    return spans.groupBy("symbol").agg(F.max("last_seen_at").alias("last_seen_at"))


def current_silences(alert_log: DataFrame) -> DataFrame:
    """Return one row per inactivity gap from a log that may contain both its open and its resolved alert."""
    return alert_log.groupBy("symbol", "last_seen_at").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def select_alert_candidates(
    ticks: DataFrame, up_ratio: float, down_ratio: float, like: DataFrame | None = None
) -> DataFrame:
    """Select, in one pass, the few on-time ticks that ``detect_price_jumps`` and ``get_closing_ticks`` need.

    Each row has the previous bar's closing tick as ``closer``, and a ``direction`` if its price is above ``up_ratio``
    or below ``down_ratio`` times the previous close.
    """
    open_window = F.col("latest.window_start")
    price = F.col("price")
    prev_close = F.col("closer.price")
    sample = count_and_sample(ticks if like is None else like, ["symbol"], _ORDER)
    series = (
        Series.balanced(ticks, ["symbol"], _ORDER, like, sample=sample)
        .gathered()
        .running(latest=running_max(_tick_sort_struct()), inclusive=False)
        .where(open_window.isNull() | (F.col("window_start") >= open_window))
        .running(
            closer=running_max(
                F.when(F.col("window_start") > open_window, F.col("latest"))
            )
        )
    )
    return series.with_columns(
        direction=F.when(price > prev_close * up_ratio, "up").when(
            price < prev_close * down_ratio, "down"
        ),
        ends_block=F.lead(price).over(series.within_block()).isNull(),
    ).rows.where(F.col("direction").isNotNull() | F.col("ends_block"))


def detect_price_jumps(candidates: DataFrame) -> DataFrame:
    """Return the price jump alerts for the new ticks."""
    return candidates.where(
        (F.col("is_new") == 1) & F.col("direction").isNotNull()
    ).select(
        *RECORD_ID,
        "symbol",
        "event_time",
        "price",
        F.col("closer.price").alias("previous_close"),
        "direction",
    )


def get_closing_ticks(candidates: DataFrame) -> DataFrame:
    """Return the last tick of each symbol's open bar and of its previous bar."""
    last_ticks = F.array(F.max("closer"), F.max(_tick_sort_struct()))
    return (
        candidates.groupBy("symbol")
        .agg(F.array_compact(last_ticks).alias("both"))
        .select("symbol", F.inline("both"))
    )


def _tick_sort_struct() -> Column:
    return F.struct("window_start", *_ORDER, "price")
