"""Offset tracking for a partitioned topic: offset gaps, unconsumed records and consumer lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.times import window_start
from barsmith.operators.series import Series, running_max
from barsmith.staging import broadcast_if_small

_SECOND = timedelta(seconds=1)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive records of each partition."""
    offsets = records.select("partition_id", "log_offset", "received_at")
    series = Series.balanced(offsets, ["partition_id"], ["log_offset"])
    df = series.running(previous=running_max("log_offset"), inclusive=False).rows
    first_missing = F.col("previous") + 1
    last_missing = F.col("log_offset") - 1
    return df.where(first_missing <= last_missing).select(
        "partition_id",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (F.col("log_offset") - first_missing).alias("missing_count"),
        F.col("received_at").alias("resumed_at"),
    )


def get_committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Return a consumer group's latest committed offset per partition, even if an earlier commit was higher."""
    latest = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return (
        commits.where(F.col("group_name") == group)
        .groupBy("partition_id")
        .agg(latest.alias("next_offset"))
    )


def filter_unconsumed_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's next offset, and all records of partitions without one."""
    is_pending = F.coalesce(F.col("log_offset") >= F.col("next_offset"), F.lit(True))
    return (
        records.join(offsets, "partition_id", "left")
        .where(is_pending)
        .select(*records.columns)
    )


def advance_offsets(offsets: DataFrame, consumed_records: DataFrame) -> DataFrame:
    """Return each partition's next offset after reading ``consumed_records``."""
    new_offsets = consumed_records.select(
        "partition_id", (F.col("log_offset") + 1).alias("next_offset")
    )
    all_offsets = new_offsets.unionByName(offsets.select(*new_offsets.columns))
    return all_offsets.groupBy("partition_id").agg(
        F.max("next_offset").alias("next_offset")
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the partition's end offset and the consumer lag at the time of each commit.

    Commits and records are unioned into one timeline per partition to avoid a non-equi join. Records in a second
    with no commit are pre-aggregated into a single row.
    """
    committed_offsets = commits.groupBy(
        "group_name", "partition_id", F.col("committed_at").alias("time")
    ).agg(F.max("next_offset").alias("next_offset"))
    commit_seconds = committed_offsets.groupBy(
        "partition_id", window_start("time", _SECOND).alias("second")
    ).count()
    arrival_time = F.when(F.col("count").isNull(), F.col("second")).otherwise(
        F.col("received_at")
    )
    arrivals = (
        records.withColumn("second", window_start("received_at", _SECOND))
        .join(
            broadcast_if_small(commit_seconds, "commit-seconds"),
            ["partition_id", "second"],
            "left",
        )
        .groupBy("partition_id", arrival_time.alias("time"))
        .agg(F.max("log_offset").alias("log_offset"))
    )
    timeline = arrivals.withColumn("is_commit", F.lit(0)).unionByName(
        committed_offsets.withColumn("is_commit", F.lit(1)), allowMissingColumns=True
    )
    series = Series.balanced(
        timeline, ["partition_id"], ["time", "is_commit", "log_offset"]
    )
    commit_rows = series.running(
        end_offset=running_max(F.col("log_offset") + 1)
    ).rows.where(F.col("is_commit") == 1)
    lag = F.col("end_offset") - F.col("next_offset")
    return commit_rows.select(
        "group_name",
        "partition_id",
        F.col("time").alias("committed_at"),
        "next_offset",
        "end_offset",
        F.when(lag < 0, 0).otherwise(lag).alias("lag_offsets"),
    )
