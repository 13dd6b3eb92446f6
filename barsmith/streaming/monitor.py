"""Event logging for streaming jobs, for use in dashboards and alerts."""

import itertools
import json
import logging
import threading
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from barsmith.folders import Folder

log = logging.getLogger(__name__)

EVENT_SCHEMA = (
    "job_id string, query_name string, run_id string, event_no bigint, event string, event_time timestamp, "
    "batch_id bigint, record_count bigint, duration_ms bigint, state_rows bigint, state_bytes bigint, error string, "
    "stretch_count bigint, unparseable_count bigint, non_positive_count bigint"
)
DRAIN_TIMEOUT = timedelta(seconds=30)


class JobMonitor(StreamingQueryListener):
    """Listener that logs the start, batch, stop and failure events of a job and writes them to ``log_dir``, if given.

    Run the job inside ``with JobMonitor(...)``. The directory can be read while the job runs. Events arrive
    asynchronously, so exiting the block waits up to ``drain_timeout`` for pending ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_id: str,
        log_dir: str | None = None,
        drain_timeout: timedelta = DRAIN_TIMEOUT,
    ):
        self._session = spark
        self._drain_timeout = drain_timeout
        self._job_id = job_id
        self._folder = Folder(spark, log_dir) if log_dir else None
        self._numbers = itertools.count(1)
        self._running: dict[str, str] = {}
        self._change = threading.Condition()

    def __enter__(self) -> "JobMonitor":
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        with self._change:
            if not self._change.wait_for(
                lambda: not self._running, self._drain_timeout.total_seconds()
            ):
                log.warning(
                    "job %s: the last events of %s were not recorded",
                    self._job_id,
                    self._running,
                )
        self._session.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        job_id, _, query_name = (event.name or "").rpartition(".")
        if job_id == self._job_id:
            with self._change:
                self._running[str(event.runId)] = query_name
            self._record(event.runId, "started")

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        # Spark counts input rows once per scan and a batch may scan twice, so prefer the exact observed count.
        metrics = {
            name: value
            for row in progress.observedMetrics.values()
            for name, value in row.asDict().items()
        }
        if (
            any(rejected := progress.observedMetrics.get("rejected", ()))
            and str(progress.runId) in self._running
        ):
            log.warning(
                "job %s: batch %d dropped prices: %s",
                self._job_id,
                progress.batchId,
                rejected.asDict(),
            )
        self._record(
            progress.runId,
            "batch",
            batch_id=progress.batchId,
            record_count=metrics.pop("records", progress.numInputRows),
            duration_ms=progress.batchDuration,
            state_rows=sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            state_bytes=sum(
                operator.memoryUsedBytes for operator in progress.stateOperators
            ),
            **metrics,
        )

    def onQueryTerminated(self, event) -> None:
        self._record(
            event.runId,
            "failed" if event.exception else "stopped",
            error=event.exception,
        )
        with self._change:
            self._running.pop(str(event.runId), None)
            self._change.notify_all()

    def _record(self, run_id: uuid.UUID, event: str, **details) -> None:
        query_name = self._running.get(str(run_id))
        if query_name is None:
            return
        event_no = next(self._numbers)
        entry = {
            "job_id": self._job_id,
            "query_name": query_name,
            "run_id": str(run_id),
            "event_no": event_no,
            "event": event,
            "event_time": datetime.now(UTC).isoformat(),
        }
        log.info(
            "job %s, query %s: %s %s", self._job_id, query_name, event, details or ""
        )
        if self._folder:
            self._folder.write_text(
                f"{run_id}-{event_no:010d}.json", json.dumps(entry | details)
            )


def read_job_log(
    spark: SparkSession, log_dir: str, slow_threshold: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Read the event log, adding throughput and an ``alert`` for failures and batches exceeding ``slow_threshold``."""
    is_slow = F.col("duration_ms") > slow_threshold // timedelta(milliseconds=1)
    return (
        spark.read.schema(EVENT_SCHEMA)
        .json(log_dir)
        .withColumns(
            {
                "records_per_second": F.try_divide(
                    F.col("record_count") * 1000.0, "duration_ms"
                ),
                "alert": F.when(F.col("event") == "failed", "job_failed").when(
                    is_slow, "slow_batch"
                ),
            }
        )
    )
