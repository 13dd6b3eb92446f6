"""Feed statistics for capacity planning and monitoring. Sketches keep per-group state small and mergeable."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY
from barsmith.functions.prices import PriceRule
from barsmith.functions.times import DAY, HOUR, millis_between, utc_date, window_start
from barsmith.operators.ticks import parse_symbol_ticks

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute delivery delay percentiles per partition and day, with a rank error of at most 1 / ``accuracy``."""
    delay = millis_between("event_time", "received_at")
    percents = (50, 95, 99)
    quantiles = F.percentile_approx(
        delay, [percent / 100 for percent in percents], accuracy
    )
    return records.groupBy(
        "partition_id", utc_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("record_count"),
        *(
            quantiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ),
        F.max(delay).alias("max_delay_ms"),
    )


def build_quantile_bars(
    records: DataFrame, size: timedelta = HOUR, accuracy: int = 1_000
) -> DataFrame:
    """Build box-plot bars with an exact low and high, and quartiles with a rank error of at most 1 / ``accuracy``."""
    percents = (25, 50, 75)
    quartiles = F.percentile_approx(
        "price", [percent / 100 for percent in percents], accuracy
    )
    return (
        parse_symbol_ticks(records, size=size)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("tick_count"),
            F.min("price").alias("low_price"),
            *(
                quartiles[index].alias(f"p{percent}_price")
                for index, percent in enumerate(percents)
            ),
            F.max("price").alias("high_price"),
        )
    )


def compute_activity_counts(records: DataFrame) -> DataFrame:
    """Count valid ticks and estimate distinct symbols and bars per hour, then merge the hourly sketches per day."""
    hourly = (
        parse_symbol_ticks(records, PriceRule.POSITIVE)
        .groupBy(window_start("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("ticks"),
            # Hash the symbol first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    timeframes = F.create_map(
        F.lit("hour"), "hour", F.lit("day"), window_start("hour", DAY)
    )
    return (
        hourly.select("*", F.explode(timeframes).alias("frame", "period_start"))
        .groupBy("frame", "period_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_count"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_count"),
        )
    )


def hot_symbols(records: DataFrame, percent: int = 1) -> DataFrame:
    """Return exact counts for symbols that account for at least ``percent`` of the records with a non-null symbol."""
    counts = (
        records.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("record_count"))
    )
    total = counts.select(F.sum("record_count")).scalar()
    return counts.withColumn("total_count", total).where(
        F.col("record_count") * 100 >= F.col("total_count") * percent
    )
