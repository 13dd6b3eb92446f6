"""Collect neighbouring prices into an array. Lag/lead is several times cheaper than a sliding window aggregate."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName

# Sentinel for a neighbour outside the series. Unlike null, it lets Spark use its primitive array sort.
MISSING_PRICE = math.inf


def get_neighbour_prices(
    price: ColumnOrName, window: WindowSpec, offsets: Iterable[int]
) -> Column:
    """Return the finite prices at the given row ``offsets``. Negative offsets refer to preceding rows."""
    filled = F.coalesce(price, F.lit(MISSING_PRICE))
    return F.array(
        *(
            F.lead(filled, offset, MISSING_PRICE).over(window) if offset else filled
            for offset in offsets
        )
    )


def lower_median(sorted_prices: ColumnOrName) -> Column:
    """Return the lower median of the non-missing prices, or null if there are none."""
    price_count = F.coalesce(
        F.nullifzero(F.array_position(sorted_prices, MISSING_PRICE)) - 1,
        F.size(sorted_prices),
    )
    return F.get(sorted_prices, F.shiftright(price_count - 1, 1).cast("int"))
