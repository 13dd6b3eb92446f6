"""Batch jobs that process exported tick files."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.folders import scratch_scope
from barsmith.functions.columns import BAR_KEY, EVENT_ORDER, RECORD_ID
from barsmith.functions.ohlc import aggregate_ohlc
from barsmith.functions.prices import PriceRule
from barsmith.operators.codec import encode
from barsmith.operators.exports import (
    get_invalid_lines,
    extract_exported_ticks,
    find_missing_ticks,
    parse_lines,
    build_repaired_bars,
)
from barsmith.operators.ticks import dead_letters, parse_symbol_ticks
from barsmith.session import cached
from barsmith.sinks.exports import export_csv
from barsmith.sinks.tables import AppendTable, TimePartitionedTable, write_snapshot
from barsmith.sources.line_files import read_lines
from barsmith.staging import staged


@scratch_scope()
def ingest_files(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Append records from a folder of JSON-lines files to ``ticks``, and invalid lines to ``quarantine``.

    Rows already in the target table are skipped, so files can be reloaded or overlap with earlier loads.
    """
    ticks_table = AppendTable(spark, f"{output}/ticks")
    with cached(parse_lines(read_lines(spark, input_dir))) as parsed:
        invalid_lines = get_invalid_lines(parsed)
        _append_new_rows(
            AppendTable(spark, f"{output}/quarantine"),
            invalid_lines,
            invalid_lines.columns,
        )
        _append_new_rows(ticks_table, extract_exported_ticks(parsed), list(RECORD_ID))
    return ticks_table.read()


def export_bars(lines: DataFrame, output: str) -> DataFrame:
    """Write event-time ``bars`` per symbol as CSV, with ``quarantine`` and ``dead-letters``, and read the bars back."""
    with cached(parse_lines(lines)) as parsed, cached(
        extract_exported_ticks(parsed)
    ) as records:
        write_snapshot(get_invalid_lines(parsed), f"{output}/quarantine")
        write_snapshot(dead_letters(records), f"{output}/dead-letters")
        bars = (
            parse_symbol_ticks(records, PriceRule.POSITIVE)
            .groupBy(*BAR_KEY)
            .agg(*aggregate_ohlc(EVENT_ORDER, PriceRule.POSITIVE))
        )
        return export_csv(encode(bars, "symbol"), output, "bars")


@scratch_scope()
def repair_bars(lines: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Write ticks found only in the exports to ``missed-ticks``, and upsert the affected minutes into ``bars``."""
    with cached(parse_lines(lines).drop("line_text")) as parsed:
        missing_ticks = write_snapshot(
            find_missing_ticks(parsed, records), f"{output}/missed-ticks"
        )
    bars_table = TimePartitionedTable(lines.sparkSession, f"{output}/bars")
    bars_table.merge(
        build_repaired_bars(missing_ticks, records),
        BAR_KEY,
        lambda _existing, repaired: repaired,
    )
    return bars_table.read()


def _append_new_rows(table: AppendTable, df: DataFrame, key_columns: list[str]) -> None:
    """Append the rows whose keys are not already in the table.

    A batch is small relative to the table, so a semi-join on the batch's keys avoids shuffling the table.
    """
    if not table.exists():
        table.append(df)
        return
    with staged(df, "load") as batch:
        existing_rows = table.read().join(
            batch.join_side().select(*key_columns), key_columns, "left_semi"
        )
        table.append(batch.rows.join(existing_rows, key_columns, "left_anti"))
