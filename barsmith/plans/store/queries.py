"""Queries over the tables ``bar_history``, ``bar_messages``, ``state_changelog`` and ``bar_lookups``."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.folders import create_scratch_folder
from barsmith.functions.columns import BAR_KEY, PRICES, RECORD_ID
from barsmith.jobs import maintenance, reports
from barsmith.operators import codec, history, lookups, topic_audits
from barsmith.sinks.tables import TimePartitionedTable
from barsmith.sources.datasets import read_table

MARKET_TIMEZONE = "America/New_York"


def bar_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored bars and encode them as bar topic records."""
    return codec.encode(
        history.deduplicate_bars(read_table(spark, data_dir, "bar_history")), *BAR_KEY
    )


def bar_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode bar topic records into typed bars, requiring exactly four numeric fields."""
    decoded = codec.decode_messages(read_table(spark, data_dir, "bar_messages"))
    return decoded.select(*RECORD_ID, *BAR_KEY, *PRICES, "status")


def bar_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode bar topic records as the simple job does, ignoring fields after the fourth."""
    decoded = codec.decode_lenient(read_table(spark, data_dir, "bar_messages"))
    return decoded.select(*RECORD_ID, *PRICES, "extra_fields", "status")


def duplicate_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars published more than once and count the versions inconsistent with the previous one."""
    return topic_audits.find_duplicate_bars(read_table(spark, data_dir, "bar_messages"))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each published bar with its validity interval, for point-in-time reads."""
    return reports.store_bar_versions(
        read_table(spark, data_dir, "bar_messages"),
        create_scratch_folder(spark, "versions").path(),
    )


def bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bar topic against the stored bars, per symbol and day."""
    messages = read_table(spark, data_dir, "bar_messages")
    return topic_audits.reconcile(messages, read_table(spark, data_dir, "bar_history"))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data quality rule violations in the stored bars."""
    return history.find_rule_violations(read_table(spark, data_dir, "bar_history"))


def state_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the last 24 hours of a bar store from its state changelog and save the result."""
    return maintenance.restore_state(
        read_table(spark, data_dir, "state_changelog"),
        create_scratch_folder(spark, "restore").path(),
    )


def bar_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 24-hour retention to a copy of the bar history and return the remaining bars."""
    table = TimePartitionedTable(
        spark, create_scratch_folder(spark, "retention").path()
    )
    table.replace(history.deduplicate_bars(read_table(spark, data_dir, "bar_history")))
    maintenance.expire_bars(table, purge=True)
    return table.read()


def timeframe_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the bar history into 5-, 15-, 60-, 240- and 1,440-minute bars and store them."""
    return maintenance.store_rollup(
        read_table(spark, data_dir, "bar_history"),
        create_scratch_folder(spark, "rollup").path(),
    )


def local_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly bars in the New York time zone."""
    return history.build_calendar_bars(
        read_table(spark, data_dir, "bar_history"), MARKET_TIMEZONE
    )


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to an hour in the minute bars with the last close."""
    return history.fill_gaps(read_table(spark, data_dir, "bar_history"))


def range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one aggregated bar for each requested symbol and time range."""
    return lookups.range_lookup(
        read_table(spark, data_dir, "bar_lookups"),
        read_table(spark, data_dir, "bar_history"),
    )


def asof_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close as of each request's end time, if it is at most a day old."""
    return lookups.asof_prices(
        read_table(spark, data_dir, "bar_lookups"),
        read_table(spark, data_dir, "bar_history"),
    )
