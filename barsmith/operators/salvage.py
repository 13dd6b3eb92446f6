"""Recover prices from rejected records so that a producer's formatting errors do not cause data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY, RECORD_ID, evaluate_once
from barsmith.functions.prices import PriceRule, to_number
from barsmith.operators.skew import salted_join
from barsmith.operators.ticks import parse_symbol_ticks, with_window_start, with_route
from barsmith.staging import materialize

# Leading or trailing currency symbols and whitespace, and underscores between digits.
_TRIM_CHAR_CLASS = r"[\p{Sc}\p{Z}\x00-\x20]"
_FORMATTING_PATTERN = rf"\A{_TRIM_CHAR_CLASS}++|(?<!{_TRIM_CHAR_CLASS}){_TRIM_CHAR_CLASS}++\z|(?<=[0-9])_(?=[0-9])"
# Digits with a consistent thousands separator, optionally followed by a different decimal separator and a fraction.
_GROUPED_NUMBER_PATTERN = r"\A([1-9][0-9]{0,2}([,.'’\p{Z}])[0-9]{3}(?:\2[0-9]{3}){0,8})(?:(?!\2)[.,]([0-9]+))?\z"


def salvage_ticks(
    records: DataFrame, upper_factor: float = 1.02, lower_factor: float = 0.98
) -> DataFrame:
    """Recover a ``price`` from unparseable records with currency symbols, digit separators or a decimal comma.

    ``is_plausible`` indicates whether the price is between ``lower_factor`` times the low and ``upper_factor`` times
    the high of the symbol's valid ticks in that minute. It is null if there are no such ticks or the symbol is missing.
    Ambiguous text like ``1,234`` is parsed with a decimal comma, unless a thousands separator gives a plausible price.
    """
    cleaned_text = F.col("bare")
    candidates = (
        with_window_start(with_route(records))
        .where(F.col("route") == "unparseable")
        .withColumn(
            "bare",
            evaluate_once(F.regexp_replace("price_text", _FORMATTING_PATTERN, "")),
        )
        .withColumn("grouped", evaluate_once(_parse_grouped_number(cleaned_text)))
        .withColumn(
            "price",
            F.coalesce(to_number(F.translate(cleaned_text, ",", ".")), "grouped"),
        )
        .where(PriceRule.FINITE.accepts("price"))
    )
    ranges = (
        parse_symbol_ticks(records)
        .groupBy(*BAR_KEY)
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
    )

    def is_plausible(price_col: str) -> Column:
        return F.col(price_col).between(
            F.col("low") * lower_factor, F.col("high") * upper_factor
        )

    return (
        salted_join(materialize(candidates, "salvaged"), ranges, BAR_KEY, "left")
        .withColumn(
            "price",
            F.when(is_plausible("grouped"), F.col("grouped")).otherwise(F.col("price")),
        )
        .select(
            *RECORD_ID,
            "symbol",
            "event_time",
            "price_text",
            "price",
            is_plausible("price").alias("is_plausible"),
        )
    )


def _parse_grouped_number(text: Column) -> Column:
    integer_part = F.regexp_replace(
        F.regexp_extract(text, _GROUPED_NUMBER_PATTERN, 1), "[^0-9]", ""
    )
    return to_number(
        F.concat_ws(
            ".", integer_part, F.regexp_extract(text, _GROUPED_NUMBER_PATTERN, 3)
        )
    )
