"""Exponential smoothing over entire series: ``y[i] = decay * y[i - 1] + term[i]``.

Window functions cannot express a recurrence, so sorted rows are streamed through NumPy. Because the recurrence is
linear, the blocks of a long series can run in parallel: each needs only the previous block's final value, and those
values follow the same recurrence with one row per block.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.series import BLOCK, Series


@dataclass(frozen=True)
class Smoothing:
    """Recurrence parameters: the finite ``term`` each row adds, and the ``decay`` factor for the previous result."""

    term: Column
    decay: float


def exponential_average(value: Column, span: int, is_first: Column) -> Smoothing:
    """Define an exponential moving average seeded with the first value, with ``alpha = 2 / (span + 1)``."""
    alpha = 2 / (span + 1)
    return Smoothing(F.when(is_first, value).otherwise(value * alpha), 1 - alpha)


def smooth(series: Series, **smoothings: Smoothing) -> Series:
    """Add one smoothed column per keyword argument."""
    decays = {name: smoothing.decay for name, smoothing in smoothings.items()}
    terms = series.with_columns(
        **{name: smoothing.term for name, smoothing in smoothings.items()},
        _row_no=F.row_number().over(series.within_block()),
        _steps=F.lit(1),
    )
    if series.has_cuts:
        is_first = F.col("_row_no") == 1
        seeded_terms = {
            name: F.col(name)
            + F.zeroifnull(F.when(is_first, F.col("_before")[name] * decay))
            for name, decay in decays.items()
        }
        terms = (
            terms.with_block_values(_compute_block_start_values(terms, decays))
            .with_columns(**seeded_terms)
            .drop("_before")
        )
    smoothed = _accumulate(terms.blocked, series.keys, series.order, decays)
    return replace(series, blocked=smoothed.drop("_row_no", "_steps"))


def _compute_block_start_values(
    terms: Series, decays: Mapping[str, float]
) -> DataFrame:
    block_window = terms.within_block().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decayed_sums = (
        F.sum(F.col(name) * F.pow(decay, "_rows_after")).alias(name)
        for name, decay in decays.items()
    )
    block_terms = (
        terms.cut_rows()
        .withColumn("_rows_after", F.count("*").over(block_window) - F.col("_row_no"))
        .groupBy(*terms.keys)
        .agg(F.count("*").alias("_steps"), *decayed_sums)
        .withColumn("_row_no", F.row_number().over(terms.across_blocks()))
    )
    end_values = _accumulate(block_terms, terms.by, [BLOCK], decays)
    return end_values.select(
        *terms.keys,
        F.lag(F.struct(*decays)).over(terms.across_blocks()).alias("_before"),
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    decays: Mapping[str, float],
) -> DataFrame:
    """Replace terms with smoothed values. Each row applies ``_steps`` decay steps; ``_row_no`` 1 resets the state."""
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(partial(_accumulate_batches, decays), df.schema)


def _accumulate_batches(
    decays: Mapping[str, float], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_values = dict.fromkeys(decays, 0.0)
    for batch in batches:
        has_previous = batch["_row_no"].to_numpy() > 1
        steps = batch["_steps"].to_numpy()
        for name, decay in decays.items():
            smoothed = _solve_recurrence(
                last_values[name],
                has_previous * decay**steps,
                batch[name].to_numpy().copy(),
            )
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(smoothed)
            )
            last_values[name] = smoothed[-1]
        yield batch


def _solve_recurrence(
    initial_value: float, decays: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Solve ``y[i] = decays[i] * y[i - 1] + terms[i]`` in place with a prefix scan, doubling the stride each pass."""
    terms[0] += decays[0] * initial_value
    stride = 1
    while stride < len(terms):
        terms[stride:] += decays[stride:] * terms[:-stride]
        decays[stride:] = decays[stride:] * decays[:-stride]
        stride *= 2
    return terms
