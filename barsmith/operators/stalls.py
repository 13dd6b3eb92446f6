"""Distinguish partition stalls from feed-wide outages.

A partition is *active* in a minute if it has a tick whose event time and receive time both fall in that minute. An idle
minute between two active ones is an *outage* if no partition is active, and a *stall* otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import ARRIVAL_ORDER, build_sort_key
from barsmith.functions.times import DAY, MINUTE, shift_timestamp, window_start
from barsmith.operators.lateness import filter_on_time_ticks, window_closings
from barsmith.operators.positions import POSITION, with_position
from barsmith.operators.series import Series, running_max, running_min, running_sum
from barsmith.operators.skew import salted_join
from barsmith.staging import Stage, broadcast_if_small

RUN_KEY = ("partition_id", "start_time", "end_time", "kind")


def find_idle_runs(ticks: DataFrame, stage: Stage) -> DataFrame:
    """Return each partition's maximal runs of consecutive idle minutes of the same kind (stall or outage).

    The feed's consecutive active minutes are grouped into periods, numbered by ``spell``. Each partition's gaps are
    split at the period boundaries, so even a gap of years produces one row per run rather than one per minute.
    """
    minute = F.col("window_start")
    minute_end = shift_timestamp("window_start", MINUTE)
    active_minutes = stage(
        ticks.where(minute == window_start("received_at"))
        .select("partition_id", "window_start")
        .distinct()
    )
    feed_minutes = stage(
        Series.by_calendar(
            active_minutes.select("window_start").distinct(), (), "window_start", DAY
        )
        .running(next_live=running_min(minute), inclusive=False, backwards=True)
        .running(
            spell=running_sum((F.col("next_live") > minute_end).cast("int")),
            inclusive=False,
        )
        .rows
    )
    active_periods = feed_minutes.groupBy("spell").agg(
        F.min(minute).alias("began"),
        F.max(minute_end).alias("ended"),
        F.max("next_live").alias("resumed"),
    )
    gaps = (
        Series.by_calendar(
            active_minutes.join(feed_minutes.drop("next_live"), "window_start"),
            ["partition_id"],
            "window_start",
            DAY,
        )
        .running(
            back=running_min(F.struct(minute, "spell")), inclusive=False, backwards=True
        )
        .rows.where(F.col("back.window_start") > minute_end)
        .withColumn("spell", F.explode(F.sequence("spell", "back.spell")))
    )
    run_structs = (
        F.struct(
            F.greatest(minute_end, start).alias("start_time"),
            F.least("back.window_start", end).alias("end_time"),
            F.lit(kind).alias("kind"),
        )
        for kind, start, end in (
            ("stall", "began", "ended"),
            ("outage", "ended", "resumed"),
        )
    )
    candidate_runs = gaps.join(active_periods, "spell").select(
        "partition_id", F.inline(F.array(*run_structs))
    )
    return stage(candidate_runs.where(F.col("start_time") < F.col("end_time")))


def find_delayed_ticks(
    ticks: DataFrame, idle_runs: DataFrame, stage: Stage
) -> DataFrame:
    """Return ticks that occurred during an idle run and arrived in a later minute, but in order within their partition.

    Each tick includes the columns of its run. ``is_late`` is true if another partition had already closed its window.
    """
    ticks, order = with_position(ticks, ARRIVAL_ORDER)
    delayed = filter_on_time_ticks(ticks, ["partition_id"], order=order).where(
        window_start("received_at") > F.col("window_start")
    )
    closings = broadcast_if_small(
        window_closings(ticks, (), order=order).drop("opened_by"), "feed-closings"
    )
    is_late = F.coalesce(F.col("closed_by") < build_sort_key(order), F.lit(False))
    flagged_ticks = delayed.join(closings, "window_start").withColumn(
        "is_late", is_late
    )
    staged_ticks = stage(flagged_ticks.drop("is_closed", "closed_by", POSITION))
    join_keys = ["partition_id", "window_start"]

    run_starts = idle_runs.select(
        "partition_id",
        F.col("start_time").alias("window_start"),
        F.struct(*RUN_KEY[1:]).alias("begun"),
    )
    delayed_minutes = staged_ticks.select(
        *join_keys, F.lit(True).alias("is_held")
    ).distinct()
    timeline = run_starts.unionByName(delayed_minutes, allowMissingColumns=True)
    minutes_in_runs = (
        Series.by_calendar(
            timeline, ["partition_id"], "window_start", DAY, ties=["is_held"]
        )
        .running(run=running_max("begun"))
        .rows.where(F.col("is_held") & (F.col("window_start") < F.col("run.end_time")))
    )
    return salted_join(
        staged_ticks, minutes_in_runs.select(*join_keys, "run.*"), join_keys
    )
