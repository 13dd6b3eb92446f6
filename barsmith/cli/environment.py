"""Read a streaming job's source, sinks and settings from environment variables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from barsmith.sinks.streams import FolderSink, Sink, TopicSink
from barsmith.sources.datasets import SCHEMAS
from barsmith.sources.feeds import Feed, FolderFeed, TopicFeed
from barsmith.streaming.exact_bars import Windowing
from barsmith.streaming.job import JobSettings
from barsmith.streaming.monitor import DRAIN_TIMEOUT

# Bytes read from a folder per micro-batch unless a file limit is set. Bounds task memory usage.
DEFAULT_BATCH_BYTES = 256 << 20


@dataclass(frozen=True)
class Environment:
    """Configuration for the job named ``job``, read from ``variables``.

    Defaults apply only to unset variables, not to empty ones. When a ``*_DIR`` variable specifies a folder, that
    folder is used instead of the corresponding topic.
    """

    job: str
    variables: Mapping[str, str]

    def settings(self) -> JobSettings:
        parallelism = self.variables.get("PARALLELISM")
        return JobSettings(
            job_id=self.variables.get("APPLICATION_ID", self.job),
            state_dir=self.variables.get("STATE_DIR"),
            commit_interval=self._seconds("COMMIT_SECONDS", 10) or None,
            stop_timeout=self._seconds("STOP_SECONDS", 30),
            parallelism=None if parallelism is None else int(parallelism),
        )

    def windowing(self) -> Windowing:
        longer_window_seconds = (
            self.variables.get("LONGER_WINDOW_SECONDS", "").replace(",", " ").split()
        )
        return Windowing(
            size=self._seconds("WINDOW_SECONDS", 60),
            grace=self._seconds("GRACE_SECONDS", 0),
            longer=tuple(
                timedelta(seconds=float(seconds)) for seconds in longer_window_seconds
            ),
        )

    def feed(self) -> Feed:
        if self.variables.get("INPUT_DIR"):
            return self.folder_feed("ticks")
        return TopicFeed(
            self._servers(),
            self.variables.get("INPUT_TOPIC", "price-ticks"),
            records_per_batch=int(
                self.variables.get("BATCH_LIMIT", TopicFeed.records_per_batch)
            ),
        )

    def folder_feed(self, table_name: str) -> FolderFeed:
        """Return a feed that reads the input folder with the schema of ``table_name``."""
        limit_by_bytes = "BATCH_LIMIT" not in self.variables
        return FolderFeed(
            self.required("INPUT_DIR"),
            SCHEMAS[table_name],
            files_per_batch=int(
                self.variables.get("BATCH_LIMIT", FolderFeed.files_per_batch)
            ),
            file_format=self.variables.get("INPUT_FORMAT", "parquet"),
            bytes_per_batch=(
                int(self.variables.get("BATCH_BYTES", DEFAULT_BATCH_BYTES))
                if limit_by_bytes
                else None
            ),
        )

    def output(self) -> Sink:
        return self._sink("OUTPUT", default_topic=self.job)

    def dead_letters(self) -> Sink:
        return self._sink("DLQ", default_topic="price-dead-letters")

    def required(self, name: str) -> str:
        if value := self.variables.get(name):
            return value
        raise ValueError(f"the job {self.job} needs the environment variable {name}")

    def monitor_folder(self) -> str | None:
        return self.variables.get("MONITOR_DIR") or None

    def monitor_drain_timeout(self) -> timedelta:
        return self._seconds("MONITOR_DRAIN_SECONDS", DRAIN_TIMEOUT.total_seconds())

    def _sink(self, prefix: str, default_topic: str) -> Sink:
        if folder := self.variables.get(f"{prefix}_DIR"):
            return FolderSink(folder, self.variables.get("OUTPUT_FORMAT", "parquet"))
        slack = self._seconds(
            "CLOCK_SLACK_SECONDS", TopicSink.clock_slack.total_seconds()
        )
        return TopicSink(
            self._servers(),
            self.variables.get(f"{prefix}_TOPIC", default_topic),
            clock_slack=slack,
        )

    def _servers(self) -> str:
        return self.variables.get("BOOTSTRAP_SERVERS", "localhost:9092")

    def _seconds(self, name: str, default: float) -> timedelta:
        return timedelta(seconds=float(self.variables.get(name, default)))
