"""Batch aggregation of ticks into time bars, reproducing the output of the live jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from barsmith.functions.bar_text import bar_text
from barsmith.functions.columns import ARRIVAL_ORDER, PRICES, RECORD_ID
from barsmith.functions.ohlc import propagate_open_nan, aggregate_ohlc, nan_to_null
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import (
    MINUTE,
    NO_GRACE,
    shift_timestamp,
    utc_to_ntz,
    window_start,
    ntz_to_utc,
)
from barsmith.operators.lateness import filter_on_time_ticks
from barsmith.operators.positions import POSITION, with_position
from barsmith.operators.series import Series, running_count, running_max, running_min
from barsmith.operators.ticks import parse_priced_ticks, with_window_start


def build_live_bars(
    ticks: DataFrame,
    by: Sequence[str] = (),
    *,
    clock: Sequence[str] | None = None,
    rule: PriceRule = PriceRule.POSITIVE,
    size: timedelta = MINUTE,
    grace: timedelta = NO_GRACE,
    order: Sequence[str] = ARRIVAL_ORDER,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build one bar per series (``by``) and window, matching a live job that reads the priced ``ticks`` in ``order``.

    Late ticks are dropped; ``clock`` lists the keys that stream time is tracked by, and defaults to ``by``.
    ``is_closed`` is false for bars that the live job would not have emitted yet.
    ``source`` is the upstream table of the ticks; pass it if it is cheaper to scan.
    """
    ticks, order = with_position(ticks, order, source)
    return (
        filter_on_time_ticks(
            ticks, by if clock is None else clock, size=size, grace=grace, order=order
        )
        .groupBy("window_start", *by)
        .agg(
            *aggregate_ohlc(order, rule),
            F.count("*").alias("tick_count"),
            F.bool_and("is_closed").alias("is_closed"),
        )
        .withColumn("window_end", shift_timestamp("window_start", size))
        .select(*by, "window_start", "window_end", *PRICES, "tick_count", "is_closed")
    )


def build_running_bars(records: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Return every version of the all-symbol bars, one row per accepted tick. Any numeric price is accepted."""
    priced_ticks, order = with_position(
        parse_priced_ticks(records, PriceRule.ANY, size), ARRIVAL_ORDER, records
    )
    ticks = filter_on_time_ticks(priced_ticks, (), size=size, order=order).drop(
        POSITION
    )
    running_bars = Series.balanced(
        ticks, ["window_start"], ARRIVAL_ORDER, like=with_window_start(records, size)
    ).running(
        opener=running_min(F.struct(*ARRIVAL_ORDER, "price")),
        highest=running_max(nan_to_null("price")),
        lowest=running_min(nan_to_null("price")),
        tick_count=running_count(),
    )
    return running_bars.rows.select(
        *RECORD_ID,
        "window_start",
        F.col("opener.price").alias("open_price"),
        propagate_open_nan("opener.price", "highest").alias("high_price"),
        propagate_open_nan("opener.price", "lowest").alias("low_price"),
        F.col("price").alias("close_price"),
        "tick_count",
    )


def compare_job_outputs(records: DataFrame) -> DataFrame:
    """Return the minutes whose final bar text differs between the simple (updating) job and the production job."""
    # Model each job as a separate series, with its own copy of every tick it accepts.
    job_flags = F.when(
        PriceRule.POSITIVE.accepts("price"), F.lit([True, False])
    ).otherwise(F.lit([True]))
    ticks = parse_priced_ticks(records, PriceRule.ANY).withColumn(
        "is_simple", F.explode(job_flags)
    )
    is_simple = F.col("is_simple")
    return (
        build_live_bars(ticks, ["is_simple"], rule=PriceRule.ANY, source=records)
        .groupBy("window_start")
        .agg(
            F.max(F.when(is_simple, bar_text())).alias("simple_text"),
            F.max(F.when(~is_simple & F.col("is_closed"), bar_text())).alias(
                "production_text"
            ),
        )
        .where(~F.col("simple_text").eqNullSafe(F.col("production_text")))
    )


def build_measurement_bars(
    measurements: DataFrame,
    *,
    series: str,
    sequence: str,
    time: str,
    value: str,
    size: timedelta,
) -> DataFrame:
    """Build bars from any typed table of measurements, using ``sequence`` as the arrival order.

    ``TIMESTAMP_NTZ`` values are windowed by their wall-clock time and returned as ``TIMESTAMP_NTZ``.
    """
    is_ntz = isinstance(measurements.schema[time].dataType, TimestampNTZType)
    # Parquet statistics exclude NaN, so a bare comparison could be pushed down and skip row groups that contain one.
    is_valid_value = F.isnan(value) | (F.col(value) > 0)
    ticks = (
        measurements.where(
            F.col(series).isNotNull() & F.col(time).isNotNull() & is_valid_value
        )
        .select(
            F.col(series).alias("series"),
            F.col(sequence).alias("sequence"),
            (ntz_to_utc(time) if is_ntz else F.col(time)).alias("event_time"),
            F.col(value).cast("double").alias("price"),
        )
        .withColumn("window_start", window_start("event_time", size))
    )
    return build_live_bars(
        ticks, ["series"], size=size, order=("sequence", "event_time", "price")
    ).select(
        F.col("series").alias(series),
        (utc_to_ntz("window_start") if is_ntz else F.col("window_start")).alias(
            "window_start"
        ),
        *(F.col(name).alias(name.replace("price", "value")) for name in PRICES),
        F.col("tick_count").alias("event_count"),
        "is_closed",
    )
