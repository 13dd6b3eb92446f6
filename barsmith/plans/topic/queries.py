"""Queries over the tables ``ticks``, ``tick_lines`` and ``offset_commits``."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.folders import create_scratch_folder
from barsmith.functions.columns import BAR_KEY, PRICES
from barsmith.functions.times import HOUR
from barsmith.jobs import backfill, files, maintenance, redrive, reports
from barsmith.operators import (
    bars,
    exports,
    feed_stats,
    interleaving,
    lateness,
    offsets,
    salvage,
    tick_series,
)
from barsmith.operators import range_bars as movement
from barsmith.sinks.tables import TimePartitionedTable
from barsmith.sources.datasets import read_table
from barsmith.sources.line_files import write_lines


def final_bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and store the streaming job's all-symbol one-minute bars."""
    return backfill.backfill_bars(
        read_table(spark, data_dir, "ticks"),
        create_scratch_folder(spark, "backfill").path(),
    )


def symbol_bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and store per-symbol one-minute bars, tracking stream time per source partition."""
    bars_df = backfill.backfill_symbol_bars(
        read_table(spark, data_dir, "ticks"),
        create_scratch_folder(spark, "backfill").path(),
    )
    return bars_df.select(*BAR_KEY, *PRICES, "tick_count")


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records with a valid price, assign them to one-minute windows and store them."""
    return backfill.store_clean_ticks(
        read_table(spark, data_dir, "ticks"),
        create_scratch_folder(spark, "clean").path(),
    )


def rejected_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the records with a non-numeric or non-positive price, along with the rejection reason."""
    return backfill.store_rejects(
        read_table(spark, data_dir, "ticks"),
        create_scratch_folder(spark, "rejects").path(),
    )


def salvaged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover prices from rejected records and check them against the valid ticks in the same minute."""
    return salvage.salvage_ticks(read_table(spark, data_dir, "ticks"))


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``tick_corrections`` to dropped records, merge them into the stored per-symbol bars and return the bars."""
    ticks_df = read_table(spark, data_dir, "ticks")
    corrections_df = read_table(spark, data_dir, "tick_corrections")
    bars_df = redrive.redrive(
        ticks_df, corrections_df, create_scratch_folder(spark, "redrive").path()
    )
    return bars_df.select(*BAR_KEY, *PRICES, "tick_count", "redriven_count")


def running_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple job's running all-symbol bar after each accepted tick."""
    return bars.build_running_bars(read_table(spark, data_dir, "ticks"))


def variant_bar_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes for which the simple and production jobs publish different bars."""
    return bars.compare_job_outputs(read_table(spark, data_dir, "ticks"))


def order_sensitive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-symbol bars whose open, close or existence depends on the order in which the topic is consumed."""
    return interleaving.find_order_sensitive_bars(read_table(spark, data_dir, "ticks"))


def incremental_bar_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build event-time bars incrementally, with one load per arrival date."""
    table = TimePartitionedTable(
        spark, create_scratch_folder(spark, "daily-load").path()
    )
    maintenance.load_new_days(read_table(spark, data_dir, "ticks"), table)
    return table.read().select(*BAR_KEY, *PRICES, "tick_count", "load_count")


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid ticks that reach the all-symbol job after their one-minute window has closed."""
    return lateness.late_ticks(read_table(spark, data_dir, "ticks"))


def stream_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the all-symbol job's stream time with the consumer's wall-clock time for each minute."""
    return lateness.stream_time_history(read_table(spark, data_dir, "ticks"))


def late_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose event times made other ticks late. A large ``ahead_ms`` suggests clock skew."""
    return lateness.find_drop_causes(read_table(spark, data_dir, "ticks"))


def grace_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late data each candidate grace period would still drop."""
    return lateness.compute_grace_losses(read_table(spark, data_dir, "ticks"))


def late_tick_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections for per-symbol bars affected by late or out-of-order ticks."""
    return lateness.compute_restatements(read_table(spark, data_dir, "ticks"))


def bar_emit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each per-symbol bar waited for the tick that closed its window."""
    return lateness.compute_emit_delays(read_table(spark, data_dir, "ticks"))


def partition_stall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition stalls and feed outages, with the number of ticks each one delayed and made late."""
    return reports.report_stalls(
        read_table(spark, data_dir, "ticks"),
        create_scratch_folder(spark, "stalls").path(),
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured topic."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "ticks"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every offset commit."""
    return offsets.compute_consumer_lag(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "ticks"),
    )


def tick_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exported files from their archive table and ingest them into a typed tick table."""
    restore_folder = create_scratch_folder(spark, "restored-exports")
    try:
        write_lines(read_table(spark, data_dir, "tick_lines"), restore_folder.path())
        return files.ingest_files(
            spark, restore_folder.path(), create_scratch_folder(spark, "ingest").path()
        )
    finally:
        restore_folder.discard()


def file_bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-symbol bars from the exported files, write them as CSV and read them back."""
    return files.export_bars(
        read_table(spark, data_dir, "tick_lines"),
        create_scratch_folder(spark, "export").path(),
    )


def invalid_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in each exported partition an invalid event time would stop the bar job."""
    return exports.check_event_times(
        exports.parse_lines(read_table(spark, data_dir, "tick_lines"))
    )


def missed_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bars to include ticks found only in the standby exports."""
    lines_df = read_table(spark, data_dir, "tick_lines")
    ticks_df = read_table(spark, data_dir, "ticks")
    return files.repair_bars(
        lines_df, ticks_df, create_scratch_folder(spark, "repair").path()
    )


def tick_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 100-tick bars for each symbol."""
    return tick_series.build_tick_count_bars(read_table(spark, data_dir, "ticks"))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build range bars for each symbol, using a 1% price range."""
    return movement.build_range_bars(read_table(spark, data_dir, "ticks"))


def spike_filtered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars, excluding ticks that deviate more than 2% from the rolling median."""
    return backfill.filter_spikes(
        read_table(spark, data_dir, "ticks"),
        create_scratch_folder(spark, "spikes").path(),
    )


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and minute."""
    return tick_series.compute_time_weighted_prices(
        read_table(spark, data_dir, "ticks")
    )


def event_series_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the values in the ``events`` table into hourly bars per event type."""
    events_df = read_table(spark, data_dir, "events")
    return bars.build_measurement_bars(
        events_df,
        series="event_type",
        sequence="event_id",
        time="ts",
        value="value",
        size=HOUR,
    )


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the delivery delay per partition and day."""
    return feed_stats.compute_delay_quantiles(read_table(spark, data_dir, "ticks"))


def active_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active symbols and their bars per hour and per day."""
    return feed_stats.compute_activity_counts(read_table(spark, data_dir, "ticks"))


def hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 1% of the feed's keyed records."""
    return feed_stats.hot_symbols(read_table(spark, data_dir, "ticks"))
