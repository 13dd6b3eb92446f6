"""Materialize intermediate results on shared storage to truncate lineage, measure their size and survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.folders import Folder, create_scratch_folder
from barsmith.session import PARQUET_SETTINGS, session_settings

BROADCAST_BYTES_CONF = "spark.barsmith.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# For data read once or twice, only the symbol column has low enough cardinality to justify dictionary encoding.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#symbol": "true",
}
# Disable compression and dictionary encoding so that the size on disk reflects the raw data size.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def write_parquet(
    rows: DataFrame, path: str, options: Mapping[str, str] = _FAST_WRITE_OPTIONS
) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist yet, and read them back."""
    with session_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch folder so that downstream steps can reuse them without recomputation."""
    return write_parquet(rows, create_scratch_folder(rows.sparkSession, purpose).path())


class MaterializedFrame:
    """A DataFrame materialized in ``folder``, with its size checked against ``spark.barsmith.broadcastBytes``."""

    def __init__(self, rows: DataFrame, folder: Folder):
        self.rows = write_parquet(rows, folder.path(), _UNCOMPRESSED_WRITE_OPTIONS)
        self.is_small = folder.size() <= int(
            rows.sparkSession.conf.get(
                BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def join_side(self) -> DataFrame:
        """Hint a broadcast join if the data is small, otherwise a sort-merge join, where AQE splits skewed partitions."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def broadcast_if_small(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` and choose a join hint based on their size.

    Adaptive query execution would also detect a small side, but only after shuffling the large one.
    """
    return MaterializedFrame(
        rows, create_scratch_folder(rows.sparkSession, purpose)
    ).join_side()


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[MaterializedFrame]:
    """Yield ``rows`` as a ``MaterializedFrame`` and delete its files on exit."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield MaterializedFrame(rows, folder)
    finally:
        folder.discard()


Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames, and delete everything it wrote on exit."""
    folder = create_scratch_folder(spark, purpose)
    step_counter = count()
    try:
        yield lambda rows: write_parquet(
            rows, folder.path(f"step-{next(step_counter)}")
        )
    finally:
        folder.discard()
