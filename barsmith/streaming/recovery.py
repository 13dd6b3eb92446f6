"""Recovery drill that replays a captured feed to verify the production job's exactly-once output."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.folders import ManagedFolder, create_scratch_folder
from barsmith.sinks.streams import FolderSink
from barsmith.sources.replay import Replay
from barsmith.streaming.bar_jobs import BARS, DEAD_LETTERS, final_bars_job
from barsmith.streaming.exact_bars import compute_sort_parallelism
from barsmith.streaming.job import JobSettings
from barsmith.streaming.monitor import JobMonitor

_JOB_ID = "recovery-drill"


def run_recovery_drill(records: DataFrame, log_folder: str | None = None) -> DataFrame:
    """Run the production job through a simulated crash and a rescale, and return all records from both sinks.

    The first run processes a third of the feed and crashes after writing its last batch but before committing it. The
    second reprocesses that batch, then the next third. The third processes the rest with a different parallelism.
    The feed's files are not numbered, so each batch is repartitioned across tasks as it would be for a live feed.
    Parallelism scales with batch size, with enough headroom for the third run, which uses half as many tasks.
    """
    spark = records.sparkSession
    work_dir = create_scratch_folder(spark, _JOB_ID)
    bars = FolderSink(work_dir.path("bars"))
    dlq = FolderSink(work_dir.path("dead-letters"))

    with Replay(records, numbered=False) as replay, JobMonitor(
        spark, work_dir.name, log_folder
    ):
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            2 * compute_sort_parallelism(replay.batch_rows),
        )
        settings = JobSettings(
            work_dir.name,
            work_dir.path("state"),
            commit_interval=None,
            parallelism=num_tasks,
        )
        batches_per_run = replay.batches // 3
        final_bars_job(
            spark, replay.release(batches_per_run), bars, dlq, settings
        ).run()
        for query_name in (BARS, DEAD_LETTERS):
            _simulate_crash_before_commit(
                work_dir, f"state/{settings.job_id}/{query_name}/commits"
            )
        final_bars_job(
            spark, replay.release(batches_per_run), bars, dlq, settings
        ).run()
        final_bars_job(
            spark,
            replay.release(),
            bars,
            dlq,
            replace(settings, parallelism=num_tasks // 2 or 2),
        ).run()

    bar_records = bars.read(spark).select(F.lit("bar"), "minute_key", "bar_text")
    dead_letters = dlq.read(spark).select(F.lit("dead_letter"), "symbol", "price_text")
    return bar_records.union(dead_letters).toDF("sink", "record_key", "record_value")


def _simulate_crash_before_commit(work_dir: ManagedFolder, commits_dir: str) -> None:
    """Delete the latest commit file from the drill's own checkpoint to simulate a crash just before the commit."""
    if batch_ids := work_dir.names(commits_dir):
        work_dir.discard(f"{commits_dir}/{max(batch_ids, key=int)}")
