"""Report jobs that write their supporting records alongside the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.folders import scratch_scope
from barsmith.operators.codec import decode_messages, get_invalid_messages
from barsmith.operators.stalls import RUN_KEY, find_delayed_ticks, find_idle_runs
from barsmith.operators.ticks import parse_priced_ticks
from barsmith.operators.topic_audits import build_bar_versions
from barsmith.sinks.tables import write_snapshot
from barsmith.staging import workspace


@scratch_scope()
def report_stalls(records: DataFrame, output: str) -> DataFrame:
    """Write all outages and any stalls that delayed ticks to ``runs``, and each run's late ticks to ``late-ticks``."""
    ticks = parse_priced_ticks(records)
    with workspace(records.sparkSession, "stalls") as stage:
        runs = find_idle_runs(ticks, stage)
        delayed = stage(find_delayed_ticks(ticks, runs, stage))
        write_snapshot(delayed.where("is_late").drop("is_late"), f"{output}/late-ticks")
        counts = delayed.groupBy(*RUN_KEY).agg(
            F.count("*").alias("held_count"), F.count_if("is_late").alias("late_count")
        )
        run_stats = runs.join(counts, list(RUN_KEY), "left").fillna(
            0, ["held_count", "late_count"]
        )
        return write_snapshot(
            run_stats.where((F.col("kind") == "outage") | (F.col("held_count") > 0)),
            f"{output}/runs",
        )


def store_bar_versions(messages: DataFrame, output: str) -> DataFrame:
    """Write each bar's history from an update topic to ``versions``, and invalid messages to ``quarantine``."""
    with workspace(messages.sparkSession, "bar-versions") as stage:
        decoded = stage(decode_messages(messages))
        write_snapshot(get_invalid_messages(decoded), f"{output}/quarantine")
        return write_snapshot(build_bar_versions(decoded), f"{output}/versions")
