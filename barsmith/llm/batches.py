"""Running numpy and Arrow code inside tasks on a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take some tens of bytes per byte of text.
SLICE_BYTES = 2 << 20
# A vector that tasks add up is shuffled in blocks of this many cells.
SUM_BLOCK = 2048

Slices = Iterator[pa.RecordBatch]


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most ``SLICE_BYTES`` of text beyond their first row."""
    slice_of_row = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    return pairwise(
        [*np.flatnonzero(np.diff(slice_of_row, prepend=-1)).tolist(), len(texts)]
    )


def map_partitions(
    rows: DataFrame, work: Callable[[Slices], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Give ``work`` each partition as slices of bounded ``text``. It yields lists of columns that fit ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:stop]
            for batch in batches
            for start, stop in iter_slice_bounds(batch["text"])
        )
        for columns in work(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(task, schema)


def map_slices(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """``map_tasks`` for work that keeps nothing from one slice to the next."""
    return map_partitions(rows, lambda slices: map(work, slices), schema)


def map_texts_to_double(
    measure: Callable[[pa.Array], np.ndarray], text: Column
) -> Column:
    """A double column from a function of a slice of texts."""

    @F.arrow_udf("double")
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure(texts[start:stop]) for start, stop in iter_slice_bounds(texts)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return measured(text)


def sum_corpus_vectors(
    texts: DataFrame, add: Callable[[np.ndarray, pa.Array], None], size: int
) -> np.ndarray:
    """A vector of ``size`` integers to which ``add(vector, texts)`` has added every text.

    Each task fills a vector of its own. These are summed block by block on many tasks, so only the total is collected.
    """
    blocks = -(-size // SUM_BLOCK)
    schema = "block long, cells binary"

    def fill(slices: Slices) -> Iterator[list]:
        vector = np.zeros((blocks, SUM_BLOCK), np.int64)
        for rows in slices:
            add(vector.reshape(-1), rows["text"])
        used = np.flatnonzero(vector.any(axis=1))
        yield [used, [vector[block].tobytes() for block in used]]

    def summed(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(
                batch["block"].to_pylist(), batch["cells"], strict=True
            ):
                sums[block] = sums.get(block, 0) + np.frombuffer(
                    cells.as_buffer(), np.int64
                )
        return sums

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := summed(batches):
            yield pa.record_batch(
                {
                    "block": list(sums),
                    "cells": [cells.tobytes() for cells in sums.values()],
                }
            )

    merged = (
        map_partitions(texts.select("text"), fill, schema)
        .repartition("block")
        .mapInArrow(merge, schema)
    )
    total = np.zeros((blocks, SUM_BLOCK), np.int64)
    for block, cells in summed(merged.toArrow().to_batches()).items():
        total[block] = cells
    return total.reshape(-1)[:size]


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the positions at which each begins and the last ends."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_run_indices_and_positions(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the runs between ``bounds``, the number of its run and its place in it."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return owners, np.arange(len(owners)) - bounds[owners]
