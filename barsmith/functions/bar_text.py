"""Format and parse ``open,high,low,close`` text, the value of published bars and state changelog entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.columns import PRICES, ColumnOrName, as_column
from barsmith.functions.prices import to_number

# Six decimal places, rounded half away from zero. NaN, Infinity and null are written literally.
PRICE_FORMAT = "%.6f"
BAR_FORMAT = "%.6f,%.6f,%.6f,%.6f"


def price_text(price: ColumnOrName) -> Column:
    """Format a single price as it appears in a serialized bar."""
    return F.when(as_column(price).isNotNull(), F.format_string(PRICE_FORMAT, price))


def bar_text() -> Column:
    """Format a row's OHLC prices as text, or return null if all four are null."""
    return F.when(F.coalesce(*PRICES).isNotNull(), F.format_string(BAR_FORMAT, *PRICES))


def split_bar_fields(text: ColumnOrName) -> Column:
    """Split ``text`` on commas, dropping trailing empty fields."""
    return F.split(F.rtrim(text, F.lit(",")), ",")


def parse_bar_prices(fields: ColumnOrName) -> Column:
    """Parse the first four fields into a struct of OHLC prices. Missing or non-numeric fields become null."""
    return F.struct(
        *(
            to_number(F.get(fields, index)).alias(name)
            for index, name in enumerate(PRICES)
        )
    )
