"""Detect series that are too large for one task and compute the boundaries that split them into blocks.

Boundaries are estimated from a sample. They only affect how work is distributed, never the results.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

BLOCK_ROWS_CONF = "spark.barsmith.blockRows"
DEFAULT_BLOCK_ROWS = 1_000_000

# Caps the sample size, and therefore the number of boundaries and any data with one row per boundary.
MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 20
_MIN_SAMPLES_PER_BLOCK = 5
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class BlockBoundaries:
    """Sorted boundary ``keys``, each a series hash followed by the values of the ordering columns."""

    by: Sequence[str]
    order: Sequence[str]
    keys: list[list[int]]

    def is_cut(self) -> Column:
        """Return whether the row belongs to a series that is split into blocks."""
        hashes = ", ".join(
            f"{series_hash}L" for series_hash in sorted({key[0] for key in self.keys})
        )
        return F.expr(f"{_series_hash(self.by)} IN ({hashes})")

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a block ID that increases at each boundary, using a binary search with one projection per step."""
        stride = 1 << len(self.keys).bit_length()
        padded = self.keys + self.keys[-1:] * (stride - 1 - len(self.keys))
        df = df.withColumns(
            {"_sort_key": _sort_key(df, self.by, self.order), name: F.lit(0)}
        )
        while stride > 1:
            pivots = f"from_json('{json.dumps(padded[stride // 2 - 1 :: stride])}', 'array<array<bigint>>')"
            df = df.withColumn(
                name, F.expr(f"{name} * 2 + if(_sort_key > {pivots}[{name}], 1, 0)")
            )
            stride //= 2
        return df.drop("_sort_key")


@dataclass(frozen=True)
class WeightedSample:
    """Sampled keys in the ``BlockBoundaries`` format, each weighted by the number of rows it represents."""

    picks: list[tuple[list[int], int]]

    @property
    def row_count(self) -> int:
        return sum(weight for _, weight in self.picks)

    def is_dense_enough(self, block_rows: int) -> bool:
        return all(
            weight <= max(1, block_rows / _MIN_SAMPLES_PER_BLOCK)
            for _, weight in self.picks
        )


def count_and_sample(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> WeightedSample:
    """Count and sample rows in one pass, for inputs where counting needs a full scan, such as a micro-batch.

    Each task assigns its rows round-robin to a few buckets and returns each bucket's size and one random row's key.
    """
    cores_per_task = df.sparkSession.sparkContext.defaultParallelism / max(
        1, df.rdd.getNumPartitions()
    )
    num_buckets = math.ceil(
        _SAMPLES_PER_BLOCK * _BLOCKS_PER_TASK * max(1, cores_per_task)
    )
    temp_cols = {
        "_task": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id() % num_buckets,
        "_lot": F.rand(0),
    }
    # Aggregate each key part separately: min_by on an array forces a sort, while min_by on numbers does not.
    key = F.array(*(F.min_by(part, "_lot") for part in _key_parts(df, by, order)))
    return WeightedSample(
        df.withColumns(temp_cols)
        .groupBy("_task", "_slot")
        .agg(key, F.count("*"))
        .drop(*temp_cols)
        .collect()
    )


def find_block_boundaries(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    min_block_rows: int = 1,
    sample: WeightedSample | None = None,
) -> BlockBoundaries | None:
    """Return boundaries for series exceeding the average rows per core or four full blocks, or None if there are none.

    ``order`` columns must be timestamps or integers. Blocks never shrink below ``min_block_rows`` just for parallelism.
    If ``sample`` is given, ``df`` is scanned only when the sample is too sparse for the block size.
    """
    spark = df.sparkSession
    count = sample.row_count if sample else df.count()
    configured_rows = int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))
    balanced_rows = max(
        min_block_rows,
        count / (_BLOCKS_PER_TASK * spark.sparkContext.defaultParallelism),
    )
    block_rows = math.ceil(
        max(min(configured_rows, balanced_rows), count / MAX_BLOCKS, 1)
    )
    if count <= _BLOCKS_PER_TASK * block_rows:
        return None
    if sample and sample.is_dense_enough(block_rows):
        keys = _find_block_end_keys(sample.picks, block_rows)
    else:
        samples_per_block = min(block_rows, _SAMPLES_PER_BLOCK)
        sampled_rows = (
            df.sample(samples_per_block / block_rows, seed=0)
            .select(_sort_key(df, by, order))
            .collect()
        )
        keys = _find_block_end_keys(
            [(key, 1) for (key,) in sampled_rows], samples_per_block
        )
    return BlockBoundaries(by, order, keys) if keys else None


def _find_block_end_keys(
    weighted_keys: list[tuple[list[int], int]], block_weight: int
) -> list[list[int]]:
    """Return the keys where a large series' cumulative weight completes a block, excluding the series' last key."""
    end_keys = []
    for _, series in groupby(
        sorted(weighted_keys), key=lambda weighted_key: weighted_key[0][0]
    ):
        keys, weights = zip(*series, strict=True)
        if sum(weights) > _BLOCKS_PER_TASK * block_weight:
            block_counts = pairwise(
                total // block_weight for total in accumulate(weights[:-1], initial=0)
            )
            end_keys += [
                key
                for key, (before, after) in zip(keys[:-1], block_counts, strict=True)
                if after > before
            ]
    return end_keys


def _series_hash(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in by)})" if by else "0L"


def _sort_key(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Column:
    """Build an integer array that sorts rows by series and then by ``order``, nulls first."""
    return F.array(*_key_parts(df, by, order))


def _key_parts(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> list[Column]:
    timestamp_cols = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    parts = (
        F.unix_micros(name) if name in timestamp_cols else F.col(name) for name in order
    )
    return [
        F.expr(_series_hash(by)),
        *(F.coalesce(part, F.lit(-(2**63))) for part in parts),
    ]
