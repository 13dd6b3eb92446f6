"""Encode a multi-column ordering as a single numeric sort key.

To find the first or last row of each group by a struct, Spark sorts all rows in a task. With a numeric key it keeps
only one entry per group, so task memory scales with the number of groups rather than the number of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

POSITION = "_position"

_MAX_DIGITS = 38


def with_position(
    df: DataFrame, order_by: Sequence[str], source_df: DataFrame | None = None
) -> tuple[DataFrame, Sequence[str]]:
    """Return ``df`` and the fewest sort columns equivalent to ``order_by``, with nulls first.

    Timestamp and integer columns are packed into a new ``POSITION`` column if their combined ranges fit in a decimal.
    Otherwise ``order_by`` is returned unchanged. The ranges are computed eagerly, from ``source_df`` if given, which
    must be a table that the rows of ``df`` were taken from.
    """
    types = {name: df.schema[name].dataType for name in order_by}
    if len(order_by) == 1 or not all(
        isinstance(dtype, IntegralType | TimestampType) for dtype in types.values()
    ):
        return df, order_by
    cols = [
        F.unix_micros(name) if isinstance(dtype, TimestampType) else F.col(name)
        for name, dtype in types.items()
    ]
    bounds = (
        F.array(F.zeroifnull(F.min(col)), F.zeroifnull(F.max(col))) for col in cols
    )
    ranges = (df if source_df is None else source_df).agg(*bounds).first()
    # Mixed-radix encoding: each column is one digit, with 0 reserved for null.
    bases = [max_value - min_value + 2 for min_value, max_value in ranges]
    if math.prod(bases) >= 10**_MAX_DIGITS:
        return df, order_by

    sort_key, capacity = F.lit(0), 1
    for col, (min_value, _), base in zip(cols, ranges, bases, strict=True):
        capacity *= base
        digit, dtype = F.zeroifnull(
            col.cast(_select_position_type(base)) - min_value + 1
        ), _select_position_type(capacity)
        sort_key = sort_key.cast(dtype) * F.lit(str(base)).cast(dtype) + digit
    return df.withColumn(POSITION, sort_key), (POSITION,)


def _select_position_type(max_value: int) -> str:
    return "long" if max_value < 2**63 else f"decimal({_MAX_DIGITS}, 0)"
