"""Versioned output tables with atomic commits and idempotent batch writes.

Each write goes to a new ``v<number>-<id>`` folder and is committed by writing a small ``_version.json`` manifest
last. Readers therefore never see a partial write, a job can read the table it is overwriting, and retrying a batch
recorded in the manifest is a no-op. A table supports only one writer at a time.

A writer deletes only the superseded data that it wrote itself. Data from earlier runs is left in place;
``unused_folders`` lists it for external cleanup.
"""

import json
import math
import re
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.folders import Folder, ManagedFolder
from barsmith.functions.times import DAY, to_micros, window_index
from barsmith.session import PARQUET_SETTINGS, session_settings
from barsmith.staging import staged

_VERSION_FILE = "_version.json"
_VERSION_NAME_PATTERN = re.compile(r"v\d{10}-")
_PERIOD = "period"

# Number of superseded versions retained for in-flight queries.
RETAINED_VERSIONS = 10

# Append tables compact a size tier once it has this many folders. Folders of FULL_FOLDER_BYTES or more are excluded.
FOLDERS_PER_MERGE = 8
FULL_FOLDER_BYTES = 16 << 30

Transform = Callable[[DataFrame], DataFrame]
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class CheckpointMismatchError(RuntimeError):
    """The output belongs to another checkpoint. Batch IDs would restart at 0 and be treated as already committed."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} was written under another checkpoint: restore that state folder or use a new output"
        )


@dataclass(frozen=True)
class Batch:
    """An input batch identifier. A writer's positions increase monotonically and are scoped to its ``checkpoint``."""

    writer: str
    position: int | list[int]
    checkpoint: str | None = None


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int | list[int]] = field(default_factory=dict)
    checkpoints: dict[str, str | None] = field(default_factory=dict)


class _Table:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)
        self._recent: deque[_Version] = deque(maxlen=RETAINED_VERSIONS + 1)
        self._written: dict[ManagedFolder, set[str]] = {}

    def exists(self) -> bool:
        return self._head() is not None

    def version(self) -> int:
        """Return the number of committed writes."""
        return (self._head() or _Version()).number

    def last_applied(self, writer: str) -> int | list[int] | None:
        return (self._head() or _Version()).applied.get(writer)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is already committed. Raise if the writer's checkpoint has changed."""
        head = self._head()
        if not (batch and head and batch.writer in head.applied):
            return False
        if head.checkpoints.get(batch.writer) != batch.checkpoint:
            raise CheckpointMismatchError(self.path)
        return head.applied[batch.writer] >= batch.position

    def read(self) -> DataFrame:
        return self._scan(self._live_folders())

    def unused_folders(self) -> list[str]:
        """List superseded, expired and uncommitted folders. Uncommitted ones are orphaned unless a writer is active."""
        live_folders = set(self._live_folders())
        active_versions = {folder.split("/")[0] for folder in live_folders} | set(
            self._newest()
        )
        versions = {
            name for name in self._root.names() if _VERSION_NAME_PATTERN.match(name)
        }
        partitions = {
            f"{version}/{name}"
            for version in active_versions - live_folders
            for name in self._root.names(version)
        }
        return [
            self._root.path(folder)
            for folder in sorted(
                (versions - active_versions) | (partitions - live_folders)
            )
        ]

    def purge(self) -> None:
        """Delete this writer's superseded data immediately, even if in-flight queries may still read it."""
        if self._recent:
            self._recent = deque([self._recent[-1]], self._recent.maxlen)
            self._retire()

    def _live_folders(self) -> list[str]:
        return list(self._required_head().folders.values())

    def _newest(self) -> list[str]:
        """Return a list with the latest committed version's folder name, or an empty list if there is none."""
        committed = (
            name
            for name in reversed(self._root.names())
            if self._root.exists(f"{name}/{_VERSION_FILE}")
        )
        return list(islice(committed, 1))

    def _head(self) -> _Version | None:
        if self._recent:
            return self._recent[-1]
        for name in self._newest():
            return _Version(
                **json.loads(self._root.read_text(f"{name}/{_VERSION_FILE}"))
            )
        return None

    def _required_head(self) -> _Version:
        head = self._head()
        if head is None:
            raise FileNotFoundError(
                f"nothing has been written to the table at {self.path}"
            )
        return head

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._required_head().schema)
        if not folders:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema.toNullable()
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self._root.path, folders))

    def _write(self, rows: DataFrame, *partition_by: str) -> ManagedFolder:
        folder = ManagedFolder(self.spark, self.path, f"v{self.version() + 1:010d}")
        with session_settings(rows.sparkSession, PARQUET_SETTINGS):
            rows.write.partitionBy(*partition_by).parquet(folder.path())
        return folder

    def _publish(
        self,
        folder: ManagedFolder,
        schema: StructType,
        folders: dict[str, str],
        batch: Batch | None,
    ) -> None:
        head = self._head() or _Version()
        applied = head.applied | ({batch.writer: batch.position} if batch else {})
        checkpoints = head.checkpoints | (
            {batch.writer: batch.checkpoint} if batch else {}
        )
        version = _Version(
            head.number + 1, schema.jsonValue(), folders, applied, checkpoints
        )
        folder.write_text(_VERSION_FILE, json.dumps(asdict(version)))
        self._recent.append(version)
        self._written[folder] = {
            data_path
            for data_path in folders.values()
            if data_path.startswith(folder.name)
        }
        self._retire()

    def _retire(self) -> None:
        """Delete this writer's data that no retained version references. Keep the latest folder for its manifest."""
        referenced_paths = {
            folder for version in self._recent for folder in version.folders.values()
        }
        for version_folder, data_paths in list(self._written.items())[:-1]:
            if data_paths.isdisjoint(referenced_paths):
                version_folder.discard()
                del self._written[version_folder]
                continue
            for data_path in data_paths - referenced_paths:
                version_folder.discard(
                    data_path.removeprefix(f"{version_folder.name}/")
                )
            data_paths &= referenced_paths


class AppendTable(_Table):
    """An append-only table that applies each batch at most once.

    Each batch writes only its own rows. Size-tiered compaction merges folders of similar size, so both the folder
    count and the write amplification grow logarithmically with the table size.
    """

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if self.has_applied(batch):
            return
        tier = self._add(rows, batch)
        while (
            tier is not None
            and len(tier_folders := self._folders_of_tier(tier)) >= FOLDERS_PER_MERGE
        ):
            tier = self._add(
                self._scan(tier_folders).hint("rebalance"),
                None,
                replacing=tier_folders,
                least_tier=tier + 1,
            )

    def _add(
        self,
        rows: DataFrame,
        batch: Batch | None,
        replacing: Sequence[str] = (),
        least_tier: int = 0,
    ) -> int | None:
        """Commit a new folder and return its size tier, or None if it has reached ``FULL_FOLDER_BYTES``."""
        rows = self._as_stored(rows)
        folder = self._write(rows)
        size_bytes = max(folder.size(), 1 << 20)
        tier = (
            max(least_tier, int(math.log(size_bytes, FOLDERS_PER_MERGE)))
            if size_bytes < FULL_FOLDER_BYTES
            else None
        )
        retained_folders = {
            key: name
            for key, name in (self._head() or _Version()).folders.items()
            if name not in replacing
        }
        self._publish(
            folder,
            rows.schema,
            retained_folders | {f"{tier}:{folder.name}": folder.name},
            batch,
        )
        return tier

    def _folders_of_tier(self, tier: int) -> list[str]:
        return [
            name
            for key, name in self._required_head().folders.items()
            if key.startswith(f"{tier}:")
        ]

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return rows


class MergeOnReadTable(AppendTable):
    """A table of appended changes, which ``merge_fn`` reduces to one row per key on both write and read.

    ``merge_fn`` must accept its own output and return the same result however the changes are grouped.
    """

    def __init__(self, spark: SparkSession, path: str, merge_fn: Transform):
        super().__init__(spark, path)
        self._fold = merge_fn

    def changes(self) -> DataFrame:
        """Return the changes as stored, so callers can filter by key before merging."""
        return super().read()

    def read(self) -> DataFrame:
        folders = self._live_folders()
        return (
            self._scan(folders)
            if len(folders) == 1
            else self._fold(self._scan(folders))
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return self._fold(rows)


class SnapshotTable(_Table):
    """A table that each write fully overwrites. Any reader can load it directly from the latest committed folder."""

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        if not self.has_applied(batch):
            folder = self._write(rows)
            self._publish(folder, rows.schema, {"all": folder.name}, batch)
        return self.read()

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def stream(self) -> DataFrame:
        """Return the current snapshot as a stream that delivers all rows in its first micro-batch."""
        (folder,) = self._live_folders()
        schema = StructType.fromJson(self._required_head().schema)
        return self.spark.readStream.schema(schema).parquet(self._root.path(folder))


class TimePartitionedTable(_Table):
    """A time-partitioned table for large, infrequent loads. Each load rewrites only the affected partitions (periods)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str = "window_start",
        span: timedelta = DAY,
    ):
        super().__init__(spark, path)
        self.time = time
        self.span = span

    def periods(self) -> list[int]:
        """Return the stored periods, numbered from the epoch."""
        head = self._head()
        return sorted(int(period) for period in head.folders) if head else []

    def period_of(self, epoch_micros: int) -> int:
        return epoch_micros // to_micros(self.span)

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        folders = self._required_head().folders
        return self._scan(
            [folders[str(period)] for period in periods if str(period) in folders]
        )

    def replace(self, rows: DataFrame) -> None:
        self.rewrite(self.periods(), rows)

    def rewrite(
        self, periods: Collection[int], rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Overwrite the partitions for ``periods`` with ``rows``, which may also add new partitions."""
        if self.has_applied(batch):
            return
        head = self._head()
        existing_folders = head.folders if head else {}
        retained_folders = {
            period: folder
            for period, folder in existing_folders.items()
            if int(period) not in periods
        }
        folder = self._write(rows.withColumn(_PERIOD, self._period()), _PERIOD)
        new_folders = {
            name.removeprefix(f"{_PERIOD}="): f"{folder.name}/{name}"
            for name in folder.names()
        }
        if conflicts := retained_folders.keys() & new_folders.keys():
            raise ValueError(
                f"rows fall in stored periods that are not being rewritten: {sorted(conflicts)}"
            )
        self._publish(folder, rows.schema, retained_folders | new_folders, batch)

    def merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        combine: Combine,
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``changes`` by ``key``, replacing the matched rows with ``combine(matched rows, changes)``.

        Only the affected partitions are rewritten. If the changes are small enough to broadcast, the unmatched rows
        in those partitions are copied without a shuffle.
        """
        if self.has_applied(batch):
            return
        if not self.exists():
            self.rewrite((), combine(changes.limit(0), changes), batch)
            return
        with staged(changes, "changes") as staged_changes:
            affected_periods = {
                period
                for (period,) in staged_changes.rows.select(self._period())
                .distinct()
                .collect()
            }
            existing_df = self.read_periods(affected_periods)
            keys_df = staged_changes.join_side().select(*key)
            upserted_df = combine(
                existing_df.join(keys_df, list(key), "left_semi"), staged_changes.rows
            )
            unchanged_df = existing_df.join(keys_df, list(key), "left_anti")
            self.rewrite(
                affected_periods,
                upserted_df.unionByName(unchanged_df, allowMissingColumns=True),
                batch,
            )

    def _period(self) -> Column:
        return window_index(self.time, self.span)


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``rows`` and read it back."""
    return SnapshotTable(rows.sparkSession, path).replace(rows)
