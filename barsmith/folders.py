"""Folder operations for any Hadoop-compatible file system, and scratch space on shared storage."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """Thin wrapper around the Hadoop FileSystem API for a single folder. Names are relative to that folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List a folder's entries in sorted order, skipping hidden ones as Spark's readers do."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def create(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        target = self._locate(name)
        temp_path = self._as_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, target)

    def rename(self, name: str, new_name: str) -> None:
        self._rename(self._locate(name), self._locate(new_name))

    def _locate(self, name: str):
        return self._as_path(self.path(name))

    def _rename(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")


class ManagedFolder(Folder):
    """A new, uniquely named folder. The library only deletes files in managed folders created by the current run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def move(self, name: str, new_name: str, modified_ms: int) -> None:
        """Set a file's modification time and move it within the folder."""
        self._files.setTimes(self._locate(name), modified_ms, -1)
        self.rename(name, new_name)

    def discard(self, name: str = "") -> None:
        """Recursively delete the folder, or an entry that the current run wrote to it."""
        self._files.delete(self._locate(name), True)


_scoped_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar(
    "scratch_in_scope"
)


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    _require_local_mode(spark)
    return _get_local_scratch_root()


def state_root(spark: SparkSession) -> str:
    """Return the default root folder for job state. Unlike scratch space, it is stable across processes."""
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir.rstrip("/")
    _require_local_mode(spark)
    return str(
        Path(
            os.environ.get("XDG_STATE_HOME") or Path.home() / ".local/state", "barsmith"
        )
    )


def _require_local_mode(spark: SparkSession) -> None:
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="barsmith-")


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new scratch folder on shared storage."""
    folder = ManagedFolder(spark, f"{shared_root(spark)}/barsmith", prefix)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within the block. Results must be written out before then."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()
