"""Replay a captured topic as a feed, so that any streaming job can run on historical data."""

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.folders import create_scratch_folder
from barsmith.functions.columns import ARRIVAL_ORDER, FILE_NO
from barsmith.sources.feeds import FolderFeed
from barsmith.staging import write_parquet

MIN_FILE_ROWS = 40_000
MAX_FILE_ROWS = 2_000_000


class Replay:
    """A copy of ``records_df`` on shared storage, sorted by arrival order and split into numbered files.

    Each batch has at most one file per cluster core. The batch count is chosen to keep files under
    ``MAX_FILE_ROWS`` and is at least ``min_batches``. Files become visible in ``feed`` when they are released.
    If ``numbered`` is false, the feed omits the file number column that tells jobs the files are sorted.
    The copy is deleted on exit from the ``with`` block.
    """

    def __init__(
        self, records_df: DataFrame, min_batches: int = 3, numbered: bool = True
    ):
        spark = records_df.sparkSession
        row_count = records_df.count()
        num_cores = spark.sparkContext.defaultParallelism
        self.batches = max(
            min_batches, math.ceil(row_count / (num_cores * MAX_FILE_ROWS))
        )
        self.batch_rows = math.ceil(row_count / self.batches)
        num_files = self.batches * min(
            num_cores, row_count // (self.batches * MIN_FILE_ROWS) + 1
        )
        self._folder = create_scratch_folder(spark, "replay")
        self._folder.create("feed")
        sorted_df = records_df.repartitionByRange(
            num_files, *ARRIVAL_ORDER
        ).sortWithinPartitions(*ARRIVAL_ORDER)
        staged_df = write_parquet(
            sorted_df.withColumn(FILE_NO, F.spark_partition_id()),
            self._folder.path("held"),
        )
        self._held = sorted(self._folder.names("held"), key=_parse_part_number)
        self._clock = int(time.time()) - len(self._held)
        files_per_batch = max(1, math.ceil(len(self._held) / self.batches))
        schema = (staged_df if numbered else staged_df.drop(FILE_NO)).schema
        self.feed = FolderFeed(
            self._folder.path("feed"), schema.toDDL(), files_per_batch
        )

    def release(self, num_batches: int | None = None) -> FolderFeed:
        """Publish the next ``num_batches`` batches to the feed, or all remaining batches by default."""
        num_files = (
            len(self._held)
            if num_batches is None
            else num_batches * self.feed.files_per_batch
        )
        files_to_release, self._held = self._held[:num_files], self._held[num_files:]
        for name in files_to_release:
            self._clock += 1
            self._folder.move(
                f"held/{name}", f"feed/{name}", modified_ms=self._clock * 1000
            )
        return self.feed

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()


def _parse_part_number(file_name: str) -> int:
    """Extract the partition index from a Spark output file name of the form ``part-<n>-...``."""
    return int(file_name.split("-")[1])
