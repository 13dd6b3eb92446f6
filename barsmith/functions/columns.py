"""Column names and sort orders shared across the library."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Sort orders for topic records: by arrival at the consumer, and by producer-assigned event time.
ARRIVAL_ORDER = ("received_at", "partition_id", "log_offset")
EVENT_ORDER = ("event_time", "partition_id", "log_offset")

# Optional file sequence number, for feeds that are sorted by arrival both within and across files.
FILE_NO = "file_no"

RECORD_ID = ("partition_id", "log_offset")
BAR_KEY = ("symbol", "window_start")
# Key for sort-based aggregations. Feeds are nearly time-ordered, so putting time first cuts their runtime by a third.
BAR_KEY_BY_TIME = ("window_start", "symbol")
PRICES = ("open_price", "high_price", "low_price", "close_price")


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def build_sort_key(order_by: Sequence[str]) -> Column:
    """Combine the ``order_by`` columns into a single sort key."""
    return F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to prevent repeated evaluation.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generators.
    An expensive expression wrapped this way is evaluated once per row, however many downstream filters use it.
    """
    return F.explode(F.array(expr))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def explode_condition_names(conditions: dict[str, Column]) -> Column:
    """Generate one row per condition, containing its name if it is true and null otherwise."""
    return F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
