"""Feeds: sources that deliver records in bounded batches, starting from the earliest record."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.datasets import SCHEMAS, TICK_SCHEMA, table_path


class Feed(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the currently available records as a batch DataFrame."""

    def interleave(self, records_df: DataFrame) -> DataFrame:
        """Interleave records for a job that evaluates lateness across partitions and does not output ``received_at``."""


@dataclass(frozen=True)
class FolderFeed:
    """A file source that watches a folder. File modification times determine the arrival order.

    If set, ``bytes_per_batch`` limits the batch size instead of ``files_per_batch``.
    """

    path: str
    schema: str = TICK_SCHEMA
    files_per_batch: int = 64
    file_format: str = "parquet"
    bytes_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        if self.bytes_per_batch:
            return reader.option("maxBytesPerTrigger", self.bytes_per_batch).load(
                self.path
            )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).load(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.file_format).schema(self.schema).load(self.path)

    def interleave(self, records_df: DataFrame) -> DataFrame:
        return records_df


def create_table_feed(
    data_dir: str, table_name: str, files_per_batch: int
) -> FolderFeed:
    """Create a feed that reads a table's files in place, for jobs that do not depend on batch order."""
    # The streaming file source rejects a single-file path but accepts a glob that matches one file.
    folder, _, basename = table_path(data_dir, table_name).rpartition("/")
    return FolderFeed(f"{folder}/{{{basename}}}", SCHEMAS[table_name], files_per_batch)


@dataclass(frozen=True)
class TopicFeed:
    """A Kafka source with the symbol as key and the price text as value. Requires Spark's Kafka connector.

    ``received_at`` is the start time of the record's batch and does not change if the batch is retried.
    """

    servers: str
    topic: str
    records_per_batch: int = 1_000_000
    connector: str = "kafka"

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(**self._options())
        return _parse_kafka_records(
            reader.option("maxOffsetsPerTrigger", self.records_per_batch).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _parse_kafka_records(
            spark.read.format(self.connector).options(**self._options()).load()
        )

    def interleave(self, records_df: DataFrame) -> DataFrame:
        """Order a batch like a consumer that always reads from the partition whose next record is oldest.

        If a backlog were read one partition at a time, the first partition would make records in all others late.
        To avoid this, ``received_at`` is set to the running maximum event time per partition within the batch.
        """
        return records_df.drop("received_at").mapInArrow(
            _with_running_max_time, TICK_SCHEMA
        )

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }


def _parse_kafka_records(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("symbol"),
        F.col("value").cast("string").alias("price_text"),
        F.col("timestamp").alias("event_time"),
        F.current_timestamp().alias("received_at"),
    )


def _with_running_max_time(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append ``received_at`` as the running maximum event time per partition.

    Streaming DataFrames do not support window functions, so this relies on each task reading its partition in
    offset order.
    """
    max_times = {}
    for batch in batches:
        partitions = batch["partition_id"].to_numpy()
        times = batch["event_time"].to_numpy().copy()
        for partition in np.unique(partitions):
            indices = np.flatnonzero(partitions == partition)
            times[indices] = np.maximum(
                np.maximum.accumulate(times[indices]),
                max_times.get(partition, times[indices[0]]),
            )
            max_times[partition] = times[indices[-1]]
        yield batch.append_column(
            "received_at", pa.array(times, batch["event_time"].type)
        )
