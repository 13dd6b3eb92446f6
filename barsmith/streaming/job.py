"""Lifecycle management for a job's streaming queries, which start, stop and fail as one unit."""

import itertools
import logging
import threading
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barsmith.folders import Folder, scratch_scope, state_root
from barsmith.functions.columns import FILE_NO
from barsmith.session import PARQUET_SETTINGS, session_settings
from barsmith.sinks.streams import Sink
from barsmith.sinks.tables import AppendTable, Batch
from barsmith.sources.feeds import Feed

log = logging.getLogger(__name__)

# Keep state off-heap in RocksDB with changelog checkpointing, unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.05
_POLLS_PER_LISTING = 20
_STOP_REQUESTS_DIR = "stop-requests"
_CHECKPOINT_ID_FILE = "checkpoint-id"

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class JobSettings:
    """Runtime settings for a job. A run resumes from earlier runs with the same ``job_id`` and ``state_dir``.

    ``state_dir`` defaults to ``spark.checkpoint.dir``, falling back to the user's state directory on a single machine.
    ``parallelism`` defaults to the session's shuffle partitions.
    Progress is committed every ``commit_interval``. If that is None, the job processes the available input and stops.
    """

    job_id: str
    state_dir: str | None = None
    commit_interval: timedelta | None = timedelta(seconds=10)
    stop_timeout: timedelta = timedelta(seconds=30)
    parallelism: int | None = None

    def state_path(self, spark: SparkSession, name: str) -> str:
        return f"{self.state_dir or state_root(spark)}/{self.job_id}/{name}"

    def checkpoint_id(self, spark: SparkSession, query_name: str) -> str:
        """Get or create an ID stored in the query's checkpoint, so that it has the same lifetime as the batch IDs."""
        checkpoint = Folder(spark, self.state_path(spark, query_name))
        if not checkpoint.exists(_CHECKPOINT_ID_FILE):
            checkpoint.write_text(_CHECKPOINT_ID_FILE, uuid.uuid4().hex)
        return checkpoint.read_text(_CHECKPOINT_ID_FILE)

    def tasks(self, spark: SparkSession) -> int:
        return self.parallelism or int(spark.conf.get("spark.sql.shuffle.partitions"))


class StreamJob:
    """Supervisor for a group of named streaming queries.

    ``sinks`` maps writer names to their outputs. ``feed`` and ``tables`` are used only for logging.
    ``state_stores`` overrides the state partition count for queries with too few keys to need one store per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        writers: Mapping[str, DataStreamWriter],
        sinks: Mapping[str, Sink] | None = None,
        feed: Feed | None = None,
        tables: Sequence[AppendTable] = (),
        state_stores: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.state = "CREATED"
        self._writers, self._sinks = writers, sinks or {}
        self._feed, self._outputs = feed, [
            *self._sinks.values(),
            *(table.path for table in tables),
        ]
        self._shuffle_partitions = {
            name: settings.tasks(spark) for name in writers
        } | dict(state_stores or {})
        self._queries: list[StreamingQuery] = []
        self._stop_requested = threading.Event()

    def run(self) -> None:
        """Block until the input is processed or a stop is requested. If any query fails, stop all and re-raise."""
        # Unlike the rest of a query, a file sink reads the session's settings for as long as it runs.
        with session_settings(self.spark, PARQUET_SETTINGS):
            try:
                self._start_and_watch()
            except BaseException:
                self._enter("FAILED")
                self._stop(patience=timedelta(0))
                raise
            self._enter("STOPPING")
            self._stop(patience=self.settings.stop_timeout / 2)
            self._enter("STOPPED")

    def request_stop(self) -> None:
        """Request a graceful shutdown of ``run``. Safe to call from another thread or a signal handler."""
        self._stop_requested.set()

    def _start_and_watch(self) -> None:
        requests_dir = Folder(
            self.spark, self.settings.state_path(self.spark, _STOP_REQUESTS_DIR)
        )
        stale_requests = set(requests_dir.names())
        poll_counter = itertools.count(1)
        self._start()
        self._enter("RUNNING")
        while self._any_running() and not self._stop_requested.wait(_POLL_SECONDS):
            if (
                next(poll_counter) % _POLLS_PER_LISTING == 0
                and set(requests_dir.names()) - stale_requests
            ):
                self.request_stop()

    def _start(self) -> None:
        job_id = self.settings.job_id
        state_dir = self.settings.state_path(self.spark, "")
        for label, value in (
            ("source", self._feed),
            ("outputs", self._outputs),
            ("state folder", state_dir),
        ):
            if value:
                log.info("job %s: %s %s", job_id, label, value)
        for name, sink in self._sinks.items():
            sink.claim(self.spark, self.settings.checkpoint_id(self.spark, name))
        interval = self.settings.commit_interval
        trigger = {"availableNow": True}
        if interval is not None:
            trigger = {"processingTime": f"{_to_millis(interval)} milliseconds"}
        overrides = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if not self.spark.conf.get(key, None)
        }
        for name, writer in self._writers.items():
            overrides["spark.sql.shuffle.partitions"] = str(
                self._shuffle_partitions[name]
            )
            # A query copies the session's settings when it starts.
            with session_settings(self.spark, overrides):
                writer = writer.queryName(f"{job_id}.{name}").trigger(**trigger)
                self._queries.append(
                    writer.start(
                        checkpointLocation=self.settings.state_path(self.spark, name)
                    )
                )

    def _any_running(self) -> bool:
        running = [query.isActive for query in self._queries]
        for query in self._queries:
            if error := query.exception():
                raise error
        return any(running)

    def _stop(self, patience: timedelta) -> None:
        """Stop all queries, waiting up to ``patience`` for in-flight batches. Interrupted batches rerun on restart."""
        start_time = time.monotonic()
        for query in self._queries:
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and _elapsed_since(start_time) < patience
            ):
                time.sleep(_POLL_SECONDS)
            remaining_ms = max(
                1, _to_millis(self.settings.stop_timeout - _elapsed_since(start_time))
            )
            with session_settings(
                self.spark, {"spark.sql.streaming.stopTimeout": str(remaining_ms)}
            ):
                query.stop()

    def _enter(self, state: str) -> None:
        level = logging.ERROR if state == "FAILED" else logging.INFO
        log.log(level, "job %s: %s -> %s", self.settings.job_id, self.state, state)
        self.state = state


def request_job_stop(spark: SparkSession, settings: JobSettings) -> None:
    """Stop a running job from any process by writing a marker file to its state directory. Later runs ignore it."""
    Folder(spark, settings.state_path(spark, _STOP_REQUESTS_DIR)).write_text(
        uuid.uuid4().hex, ""
    )


def batch_writer(
    df: DataFrame, settings: JobSettings, query_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that passes ``handler`` each batch and its identity, for idempotent writes."""
    checkpoint_id = settings.checkpoint_id(df.sparkSession, query_name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, Batch(settings.job_id, batch_id, checkpoint_id))

    return df.drop(FILE_NO).writeStream.foreachBatch(write_batch)


def per_batch_job(
    df: DataFrame, settings: JobSettings, query_name: str, handler: BatchHandler
) -> StreamJob:
    """Build a job with a single ``batch_writer`` query."""
    return StreamJob(
        df.sparkSession,
        settings,
        {query_name: batch_writer(df, settings, query_name, handler)},
    )


def _elapsed_since(start_time: float) -> timedelta:
    return timedelta(seconds=time.monotonic() - start_time)


def _to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)
