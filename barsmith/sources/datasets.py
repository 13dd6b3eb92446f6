"""Schemas and readers for the tables in a market data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

TICK_SCHEMA = (
    "partition_id bigint, log_offset bigint, symbol string, price_text string, "
    "event_time timestamp, received_at timestamp"
)
BAR_MESSAGE_SCHEMA = "partition_id bigint, log_offset bigint, symbol string, minute_key string, bar_text string, received_at timestamp"

SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "tick_lines": "file_name string, line_no bigint, line_text string",
    "tick_labels": "partition_id bigint, log_offset bigint, is_bad boolean",
    "tick_corrections": "partition_id bigint, log_offset bigint, price_text string, corrected_at timestamp",
    "offset_commits": "group_name string, partition_id bigint, next_offset bigint, committed_at timestamp",
    "bar_history": (
        "symbol string, window_start timestamp, window_end timestamp, "
        "open_price double, high_price double, low_price double, close_price double"
    ),
    "bar_messages": BAR_MESSAGE_SCHEMA,
    "state_changelog": (
        "partition_id bigint, log_offset bigint, symbol string, window_start timestamp, "
        "bar_text string, received_at timestamp"
    ),
    "bar_lookups": "lookup_id bigint, symbol string, from_time timestamp, to_time timestamp",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet data from ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)
