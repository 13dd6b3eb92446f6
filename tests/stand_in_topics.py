"""A file-backed fake of Spark's Kafka connector that uses the connector's column and option names.

Topics are stored in the directory given as the bootstrap server address. Each file holds one write's pickled records.
"""

import pickle
import sys
import time
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def produce(servers: str, topic: str, records: list[tuple]) -> None:
    """Append (key, value, timestamp, headers) records to a topic."""
    Path(servers, f"{topic}.{time.time_ns()}").write_bytes(pickle.dumps(records))


def consume(servers: str, topic: str) -> list[tuple]:
    return [
        record
        for path in sorted(Path(servers).glob(f"{topic}.*"))
        for record in pickle.loads(path.read_bytes())
    ]


class FakeKafkaDataSource(DataSource):
    def schema(self) -> str:
        return (
            "key binary, value binary, timestamp timestamp, headers array<struct<key: string, value: binary>>, "
            "partition int, offset bigint"
        )

    def reader(self, schema):
        return _Reader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


class _Client:
    def __init__(self, options):
        self.options = options
        self.servers = options["kafka.bootstrap.servers"]

    def rows(self) -> list[tuple]:
        records = enumerate(consume(self.servers, self.options["subscribe"]))
        return [
            (_as_bytes(key), _as_bytes(value), *rest, 0, offset)
            for offset, (key, value, *rest) in records
        ]


class _Reader(_Client, DataSourceReader):
    def read(self, partition):
        return iter(self.rows())


class _StreamReader(_Client, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {
            "next": (
                0 if self.options["startingOffsets"] == "earliest" else len(self.rows())
            )
        }

    def read(self, start):
        end = {
            "next": min(
                len(self.rows()),
                start["next"] + int(self.options["maxOffsetsPerTrigger"]),
            )
        }
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start, end):
        return iter(self.rows()[start["next"] : end["next"]])


class _Writer(_Client, DataSourceWriter):
    def write(self, rows):
        records = [
            (
                row.key,
                row.value,
                datetime.now(UTC),
                [tuple(header) for header in row.headers],
            )
            for row in rows
        ]
        produce(self.servers, self.options["topic"], records)
        return WriterCommitMessage()


def _as_bytes(text: str | None) -> bytes | None:
    return None if text is None else text.encode()
