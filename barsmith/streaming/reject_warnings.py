"""Per-symbol warnings for runs of consecutive records that a bar job rejects as unparseable or non-positive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barsmith.functions.columns import ARRIVAL_ORDER, RECORD_ID
from barsmith.operators.alerts import union_with_state
from barsmith.operators.cuts import count_and_sample
from barsmith.operators.series import Series, running_min
from barsmith.operators.ticks import REJECTION_REASONS, with_route
from barsmith.session import cached
from barsmith.sinks.tables import Batch, MergeOnReadTable, SnapshotTable
from barsmith.streaming.job import JobSettings, batch_writer

WARNINGS = "warnings"
# Target rows per task. Each task sorts its partition, so parallelism scales with batch size.
TASK_ROWS = 250_000

_COUNT_COLUMNS = tuple(f"{route}_count" for route in REJECTION_REASONS)
_FIRST_RECORD_COLUMNS = (*RECORD_ID, "symbol", "price_text", "started_at")


def warning_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return a table with one row per run: its first record, counts, and ``recovered_at`` once a valid record ends it."""

    def merge_updates(updates: DataFrame) -> DataFrame:
        return updates.groupBy(*_FIRST_RECORD_COLUMNS).agg(
            *(F.max(name).alias(name) for name in (*_COUNT_COLUMNS, "recovered_at"))
        )

    return MergeOnReadTable(spark, path, merge_updates)


def warning_writer(
    records: DataFrame, warnings: MergeOnReadTable, settings: JobSettings
) -> DataStreamWriter:
    """Build a writer that upserts a warning in every batch that starts, extends or ends a run of rejects."""
    open_runs = SnapshotTable(
        records.sparkSession, settings.state_path(records.sparkSession, "open-warnings")
    )
    min_tasks = settings.tasks(records.sparkSession)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_runs(batch_df, open_runs.read_if_exists(), min_tasks)) as runs:
            has_ended = F.col("recovered_at").isNotNull()
            changed = runs.where(has_ended | F.col("has_grown"))
            warnings.append(
                changed.withColumnRenamed("received_at", "started_at"), batch
            )
            open_runs.replace(
                runs.where(~has_ended).drop("has_grown", "recovered_at"), batch
            )

    return batch_writer(records, settings, WARNINGS, process_batch)


def _runs(records: DataFrame, open_runs: DataFrame | None, min_tasks: int) -> DataFrame:
    """Group rejects into runs by the next valid record. Each open run is prepended to the batch as a single reject."""
    counts = (
        (F.col("route") == route).cast("long").alias(f"{route}_count")
        for route in REJECTION_REASONS
    )
    routed = (
        with_route(records)
        .where(F.col("route") != "dead")
        .select("symbol", *ARRIVAL_ORDER, "price_text", *counts)
    )
    is_valid = sum(map(F.col, _COUNT_COLUMNS)) == 0
    order = ("is_new", *ARRIVAL_ORDER)
    unparsed = union_with_state(records, None)
    sample = count_and_sample(unparsed, ["symbol"], order)
    num_tasks = max(min_tasks, math.ceil(sample.row_count / TASK_ROWS))
    series = Series.balanced(
        union_with_state(routed, open_runs),
        ["symbol"],
        order,
        like=unparsed,
        sample=sample,
    )
    next_valid = running_min(F.when(is_valid, F.struct(*order)))
    rejects = (
        series.dealt_over(num_tasks)
        .running(ended_by=next_valid, backwards=True)
        .where(~is_valid)
    )
    runs = rejects.rows.groupBy("symbol", "ended_by").agg(
        F.min(F.struct(*order, "price_text")).alias("first"),
        (F.max("is_new") == 1).alias("has_grown"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    first_record = (f"first.{name}" for name in (*ARRIVAL_ORDER, "price_text"))
    recovered_at = F.col("ended_by.received_at").alias("recovered_at")
    return runs.select(
        "symbol", *first_record, *_COUNT_COLUMNS, "has_grown", recovered_at
    )
