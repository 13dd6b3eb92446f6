"""Helpers for building small test inputs: records, Parquet tables and files for streaming sources."""

import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.columns import ARRIVAL_ORDER
from barsmith.sources.datasets import SCHEMAS, table_path
from barsmith.sources.feeds import FolderFeed
from barsmith.streaming.job import JobSettings

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_tick_records(
    ticks: Iterable[tuple[float, str | None]],
    symbol: str | None = "A",
    first_offset: int = 0,
) -> list[tuple]:
    """Build tick records from (event time in seconds after ``BASE_TIME``, price text) pairs in arrival order."""
    indexed_ticks = enumerate(ticks, start=first_offset)
    return [
        (0, offset, symbol, text, timestamp_at(seconds), timestamp_at(offset))
        for offset, (seconds, text) in indexed_ticks
    ]


def make_minute_bars(
    symbol: str, prices: Iterable[tuple[float, float, float, float]]
) -> list[tuple]:
    """Build ``bar_history`` rows for consecutive minutes starting at ``BASE_TIME``."""
    return [
        (symbol, timestamp_at(60 * minute), timestamp_at(60 * minute + 60), *bar)
        for minute, bar in enumerate(prices)
    ]


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = enumerate(field.split() for field in SCHEMAS[name].split(", "))
    return pa.table(
        {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (column, dtype) in fields
        }
    )


def create_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(name, rows),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def read_in_arrival_order(data_dir: str, name: str = "ticks") -> pa.Table:
    return pq.read_table(table_path(data_dir, name)).sort_by(
        [(column, "ascending") for column in ARRIVAL_ORDER]
    )


def delete_last_commits(settings: JobSettings) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in Path(settings.state_dir).glob(f"{settings.job_id}/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


class Inbox:
    """A streaming source directory in which each delivered file becomes one micro-batch."""

    def __init__(self, folder: Path, name: str = "ticks"):
        folder.mkdir()
        self.feed = FolderFeed(str(folder), SCHEMAS[name], files_per_batch=1)
        self._folder, self._name = folder, name
        self._clock = int(folder.stat().st_mtime)

    def deliver(self, rows: list[tuple] | pa.Table) -> None:
        self._clock += 1
        temp_path = self._folder / "_arriving"
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else create_arrow_table(self._name, rows)
            ),
            temp_path,
        )
        os.utime(temp_path, (self._clock, self._clock))
        temp_path.rename(self._folder / f"{self._clock}.parquet")
