"""Parse and validate price strings."""

import math
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.columns import ColumnOrName, as_column

# Java double literal formats, as used by the feed's producers. Spark's cast accepts all of them, but also accepts
# strings such as "inf" and "nan", which are not valid prices.
_PADDING = r"[\x00-\x20]*+"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_HEXADECIMAL = (
    r"0[xX](?:[0-9a-fA-F]++\.?+[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?+[0-9]++"
)
_NUMBER = rf"\A{_PADDING}[+-]?+(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?+|NaN|Infinity){_PADDING}\z"
# Fast path: nearly all prices are plain decimals, which are much cheaper to match.
_PLAIN_DECIMAL = r"\A[0-9]+\.[0-9]+\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return true if ``text`` is null, empty, or only spaces and control characters. The result is never null."""
    text = as_column(text)
    return text.isNull() | ((text < "!") & text.rlike(rf"\A{_PADDING}\z"))


def to_number(text: ColumnOrName) -> Column:
    """Parse ``text`` to the nearest double, or return null if it is not a number."""
    text = as_column(text)
    return F.when(
        text.rlike(_PLAIN_DECIMAL) | text.rlike(_NUMBER), text.try_cast("double")
    )


def is_finite(number: ColumnOrName) -> Column:
    """Return true for finite values. NaN yields false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


class PriceRule(Enum):
    """Validation rule that defines which numbers a job accepts as prices."""

    ANY = "any number"
    POSITIVE = "above zero, or NaN"
    FINITE = "finite and above zero"

    def accepts(self, number: ColumnOrName) -> Column:
        number = as_column(number)
        if self is PriceRule.ANY:
            return number.isNotNull()
        if self is PriceRule.POSITIVE:
            return number > 0
        return (number > 0) & (number < math.inf)


def classify_record(text: ColumnOrName, number: ColumnOrName) -> Column:
    """Classify a record for routing as ``dead``, ``unparseable``, ``non_positive`` or ``valid``."""
    return (
        F.when(PriceRule.POSITIVE.accepts(number), "valid")
        .when(as_column(number).isNotNull(), "non_positive")
        .when(is_blank(text), "dead")
        .otherwise("unparseable")
    )
