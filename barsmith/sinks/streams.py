"""Append-only sinks for streaming queries."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barsmith.folders import Folder
from barsmith.functions.columns import ColumnOrName, as_column
from barsmith.session import cached
from barsmith.sinks.tables import CheckpointMismatchError

BATCH_HEADER = "barsmith-batch"

_CHECKPOINT_ID_FILE = "_checkpoint-id"


class Sink(Protocol):
    def writer(
        self, df: DataFrame, key: ColumnOrName, value: ColumnOrName
    ) -> DataStreamWriter:
        """Return a stream writer for ``df``. Only key/value sinks use ``key`` and ``value``."""

    def claim(self, spark: SparkSession, checkpoint_id: str) -> None:
        """Raise if the sink would mistake this checkpoint's batches for already committed ones."""


@dataclass(frozen=True)
class FolderSink:
    """A file sink that writes all columns. Spark's file commit log provides exactly-once output."""

    path: str
    file_format: str = "parquet"

    def writer(
        self, df: DataFrame, key: ColumnOrName, value: ColumnOrName
    ) -> DataStreamWriter:
        return df.writeStream.format(self.file_format).option("path", self.path)

    def claim(self, spark: SparkSession, checkpoint_id: str) -> None:
        folder = Folder(spark, self.path)
        if not folder.exists(_CHECKPOINT_ID_FILE):
            folder.write_text(_CHECKPOINT_ID_FILE, checkpoint_id)
        elif folder.read_text(_CHECKPOINT_ID_FILE) != checkpoint_id:
            raise CheckpointMismatchError(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.file_format).load(self.path)


@dataclass(frozen=True)
class TopicSink:
    """A sink that writes text records to a Kafka topic. Requires Spark's Kafka connector.

    The connector is not transactional, so each record carries a header identifying its batch. Only the first batch
    after startup can be a retry, so that batch is deduplicated against the records it has already sent. A task
    retry within a batch can still produce duplicates, which have the same key, value and header.
    ``clock_slack`` is the tolerated clock skew: how far record timestamps may lag behind batch timestamps.
    """

    servers: str
    topic: str
    connector: str = "kafka"
    clock_slack: timedelta = timedelta(minutes=15)

    def claim(self, spark: SparkSession, checkpoint_id: str) -> None:
        """No-op. Headers include both the query ID and the batch ID, so multiple checkpoints can share a topic."""

    def writer(
        self, df: DataFrame, key: ColumnOrName, value: ColumnOrName
    ) -> DataStreamWriter:
        may_be_retry = True

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_retry
            batch_tag = f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
            with cached(batch_df):
                self._send(
                    self._unsent(batch_df, batch_tag) if may_be_retry else batch_df,
                    batch_tag,
                )
            may_be_retry = False

        # In a streaming query, current_timestamp() returns the time of the batch's first attempt.
        started_ms = F.unix_millis(F.current_timestamp()).alias("started_ms")
        records_df = df.select(
            as_column(key).alias("key"), as_column(value).alias("value"), started_ms
        )
        return records_df.writeStream.foreachBatch(write_batch)

    def _unsent(self, batch_df: DataFrame, batch_tag: str) -> DataFrame:
        started_ms = batch_df.agg(F.min("started_ms")).first()[0]
        if started_ms is None:
            return batch_df
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "includeHeaders": "true",
            "startingTimestamp": str(
                started_ms - self.clock_slack // timedelta(milliseconds=1)
            ),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        recent_df = (
            batch_df.sparkSession.read.format(self.connector).options(**options).load()
        )
        sent_df = recent_df.where(F.array_contains("headers", _batch_header(batch_tag)))
        return batch_df.select("key", "value").exceptAll(
            sent_df.selectExpr("string(key)", "string(value)")
        )

    def _send(self, records_df: DataFrame, batch_tag: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
            "topic": self.topic,
        }
        tagged_df = records_df.select(
            "key", "value", F.array(_batch_header(batch_tag)).alias("headers")
        )
        tagged_df.write.format(self.connector).options(**options).mode("append").save()


def _batch_header(batch_tag: str) -> Column:
    return F.struct(
        F.lit(BATCH_HEADER).alias("key"), F.lit(batch_tag).cast("binary").alias("value")
    )
