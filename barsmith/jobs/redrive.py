"""Redrive corrected dead-letter and rejected records into the stored per-symbol bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, BAR_KEY, RECORD_ID
from barsmith.functions.prices import PriceRule
from barsmith.operators.partial_bars import (
    merge_partials,
    build_partial_bars,
    union_partials,
)
from barsmith.operators.skew import salted_join
from barsmith.operators.ticks import parse_symbol_ticks, with_route
from barsmith.sinks.tables import (
    AppendTable,
    Batch,
    TimePartitionedTable,
    write_snapshot,
)
from barsmith.staging import staged, workspace

_WRITER = "redrive"
_ID = list(RECORD_ID)


def redrive(records: DataFrame, corrections: DataFrame, output: str) -> DataFrame:
    """Merge the earliest valid correction for each rejected record into the ``bars`` table.

    If ``bars`` does not exist, it is initialized from the valid records. Corrected records keep their original arrival
    order. Each is appended to the ``redriven`` ledger before its bar is updated, and ``bars`` tracks the last applied
    ledger version, so the job is idempotent across reruns and crashes. Unused corrections are written to
    ``quarantine`` with a reason.
    """
    spark = records.sparkSession
    bars = TimePartitionedTable(spark, f"{output}/bars")
    ledger = AppendTable(spark, f"{output}/redriven")
    if not bars.exists():
        bars.replace(
            _merge_partial_bars(
                _build_partial_bars(records).withColumn(
                    "redriven_count", F.lit(0).cast("long")
                )
            )
        )

    with staged(corrections.select(_ID).distinct(), "corrected-ids") as ids, workspace(
        spark, "redrive"
    ) as stage:
        matched_records = stage(
            with_route(records.join(ids.join_side(), _ID, "left_semi")).drop(
                "price_text", "price"
            )
        )
        candidates = stage(
            with_route(corrections.groupBy(*_ID, "price_text", "corrected_at").count())
        )
        earliest = F.min(F.struct("corrected_at", "price_text")).alias("chosen")
        first_valid = (
            candidates.where(F.col("route") == "valid")
            .groupBy(_ID)
            .agg(earliest)
            .select(*_ID, "chosen.*")
        )
        rejected = matched_records.where(
            F.col("symbol").isNotNull() & (F.col("route") != "valid")
        ).drop("route")
        if ledger.exists():
            rejected = rejected.join(ledger.read(), _ID, "left_anti")
        version = ledger.version() + 1
        ledger.append(
            rejected.join(first_valid, _ID).withColumn(
                "entry", F.lit(version).cast("long")
            )
        )
        write_snapshot(
            _find_unused_corrections(candidates, matched_records, ledger.read()),
            f"{output}/quarantine",
        )

    pending = ledger.read().where(F.col("entry") > (bars.last_applied(_WRITER) or 0))
    updates = _build_partial_bars(pending).withColumn(
        "redriven_count", F.col("tick_count")
    )
    bars.merge(
        updates,
        BAR_KEY,
        lambda stored, new: _merge_partial_bars(union_partials(stored, new)),
        Batch(_WRITER, version),
    )
    return bars.read()


def _build_partial_bars(records: DataFrame) -> DataFrame:
    return build_partial_bars(
        parse_symbol_ticks(records, PriceRule.POSITIVE), ARRIVAL_ORDER
    )


def _merge_partial_bars(partials: DataFrame) -> DataFrame:
    return merge_partials(
        partials, BAR_KEY, F.sum("redriven_count").alias("redriven_count")
    )


def _find_unused_corrections(
    candidates: DataFrame, matched_records: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the distinct unapplied corrections, each with a ``reason`` and its number of unused ``copies``."""
    correction = F.struct("corrected_at", "price_text")
    record_status = matched_records.select(
        *_ID, "symbol", F.col("route").alias("own_route")
    )
    record_status = record_status.join(
        ledger.select(*_ID, correction.alias("used")), _ID, "left"
    )
    is_applied = correction.eqNullSafe(F.col("used"))
    reason = (
        F.when(F.col("own_route").isNull(), "unknown_record")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("own_route") == "valid", "record_is_valid")
        .when(F.col("route") != "valid", "invalid_value")
        .when(is_applied, "repeated")
        .otherwise("already_corrected")
    )
    copies = (F.col("count") - is_applied.cast("int")).alias("copies")
    joined = salted_join(candidates, record_status, _ID, "left")
    return joined.select(
        *_ID, "price_text", "corrected_at", reason.alias("reason"), copies
    ).where(F.col("copies") > 0)
