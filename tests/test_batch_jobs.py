"""Tests for batch job side outputs, failure handling and idempotency.

The corrupted lines and bar text in this module are synthetic.
"""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barsmith.functions.columns import BAR_KEY, PRICES
from barsmith.jobs import backfill, files, maintenance, reports
from barsmith.jobs.redrive import redrive
from barsmith.operators.codec import decode_lenient
from barsmith.operators.exports import parse_lines, check_event_times
from barsmith.operators.history import deduplicate_bars
from barsmith.plans.plain_sql import plain_sql
from barsmith.plans.topic import queries as topic
from barsmith.session import session_settings
from barsmith.sinks.tables import AppendTable, TimePartitionedTable, SnapshotTable
from barsmith.sources.datasets import read_table
from barsmith.sources.line_files import read_lines
from tests.compare import to_sorted_rows, assert_matches_sql, assert_same_rows, select
from tests.rows import BASE_TIME, make_tick_records, timestamp_at, create_df

BEFORE_1970 = -BASE_TIME.timestamp() - 0.001


def read_snapshot(spark, path):
    return SnapshotTable(spark, str(path)).read()


def make_json_line(offset: int, timestamp: int = 1000) -> str:
    return f'{{"partition":3,"offset":{offset},"key":"A","value":"1.5","timestamp":{timestamp}}}'


@pytest.mark.parametrize("job", [backfill.backfill_bars, backfill.backfill_symbol_bars])
def test_backfill_overwrites_outputs_unless_event_time_is_invalid(spark, tmp_path, job):
    rows = make_tick_records([(10, "1"), (70, "2"), (80, None), (90, " "), (310, "3")])
    assert job(create_df(spark, "ticks", rows), str(tmp_path)).count() == 3
    assert (
        job(
            create_df(spark, "ticks", rows), str(tmp_path), timedelta(minutes=5)
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="invalid event time at partition 0, offset 9"):
        job(
            create_df(
                spark,
                "ticks",
                make_tick_records([(BEFORE_1970, "-1")], symbol=None, first_offset=9),
            ),
            str(tmp_path),
        )
    assert_same_rows(
        read_snapshot(spark, tmp_path / "bars").select(*PRICES),
        [(1.0, 2.0, 1.0, 2.0), (3.0,) * 4],
    )
    assert_same_rows(
        read_snapshot(spark, tmp_path / "dead-letters"),
        create_df(spark, "ticks", rows[2:4]),
    )


def test_every_record_is_routed_to_clean_ticks_rejects_or_dead_letters(
    spark, awkward_dir, tmp_path
):
    records = read_table(spark, awkward_dir, "ticks")
    for job in (
        backfill.backfill_bars,
        backfill.store_clean_ticks,
        backfill.store_rejects,
    ):
        job(records, str(tmp_path))
    outputs = (
        read_snapshot(spark, tmp_path / name).select("log_offset")
        for name in ("ticks", "rejects", "dead-letters")
    )
    assert_same_rows(
        [row for output in outputs for row in to_sorted_rows(output)],
        records.select("log_offset"),
    )


def test_spikes_are_quarantined_with_their_medians(spark, tmp_path):
    backfill.filter_spikes(
        create_df(
            spark, "ticks", make_tick_records(enumerate(["10", "10.1", "99", "10.05"]))
        ),
        str(tmp_path),
    )
    assert to_sorted_rows(
        read_snapshot(spark, tmp_path / "spikes").select(
            "log_offset", "price", "median"
        )
    ) == [(2, 99.0, 10.05)]


def test_line_numbers_are_stable_across_splits_when_parallelism_changes(
    cramped, tmp_path
):
    contents = {
        "a b+c%41.jsonl": [
            f"line {line_no}" * (line_no % 4) for line_no in range(9000)
        ],
        "short": ["only\r"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    expected = [
        (name, line_no, text)
        for name, lines in contents.items()
        for line_no, text in enumerate(lines, 1)
    ]
    lines = read_lines(cramped, str(tmp_path))
    with session_settings(cramped, {"spark.sql.files.maxPartitionBytes": "33000"}):
        assert_same_rows(lines, expected)


def test_ingest_appends_only_new_records_and_quarantines_invalid_lines(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "out")
    exports_dir.mkdir()
    (exports_dir / "1.jsonl").write_text(
        "\n".join(
            [
                make_json_line(1),
                make_json_line(2)[:20],
                make_json_line(3, timestamp=-1),
                make_json_line(4),
            ]
        )
    )
    files.ingest_files(spark, str(exports_dir), output_dir)
    (exports_dir / "2.jsonl").write_text(
        "\n".join([make_json_line(4), make_json_line(5)])
    )
    assert to_sorted_rows(
        files.ingest_files(spark, str(exports_dir), output_dir).select("log_offset")
    ) == [(1,), (4,), (5,)]
    assert to_sorted_rows(AppendTable(spark, f"{output_dir}/quarantine").read()) == [
        ("1.jsonl", 2, make_json_line(2)[:20], "malformed"),
        ("1.jsonl", 3, make_json_line(3, timestamp=-1), "invalid_time"),
    ]


def test_export_rerun_overwrites_bars_quarantine_and_dead_letters(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        bars = files.export_bars(
            read_table(spark, awkward_dir, "tick_lines"), str(tmp_path)
        )
    assert_matches_sql(bars, awkward_dir, plain_sql(topic.file_bars_export))
    generic_reader = spark.read.options(
        header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    assert generic_reader.csv(f"{tmp_path}/bars").count() == bars.count()
    valid_lines_sql = (
        "SELECT file_name, line_no FROM export_records WHERE event_time IS NOT NULL"
    )
    invalid_lines = select(
        awkward_dir,
        f"SELECT file_name, line_no FROM tick_lines EXCEPT {valid_lines_sql}",
    )
    assert_same_rows(
        read_snapshot(spark, tmp_path / "quarantine").select("file_name", "line_no"),
        invalid_lines,
    )
    dead_letter_texts = {
        row.price_text
        for row in read_snapshot(spark, tmp_path / "dead-letters").collect()
    }
    assert {None, ""} <= dead_letter_texts <= {None, "", "  ", "\t\n", "\x00\x1f"}


def test_repair_preserves_unrelated_bars_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    lines, records = (
        read_table(spark, awkward_dir, name) for name in ("tick_lines", "ticks")
    )
    unrelated_bars = files.repair_bars(
        create_df(spark, "tick_lines", [("f", 1, make_json_line(1))]),
        records,
        str(tmp_path),
    )
    for _ in range(2):
        bars = files.repair_bars(lines, records, str(tmp_path))
    assert_same_rows(bars.where("symbol = 'A'"), unrelated_bars)
    assert_matches_sql(
        bars.where("symbol != 'A'"), awkward_dir, plain_sql(topic.missed_tick_repair)
    )


def test_fail_fast_errors_include_partition_and_offset(spark):
    lines = parse_lines(
        create_df(
            spark,
            "tick_lines",
            [
                ("f", 1, make_json_line(7, timestamp=0)),
                ("f", 2, make_json_line(8, timestamp=-1)),
            ],
        )
    )
    assert to_sorted_rows(
        check_event_times(lines.where("line_no = 1"), fail_on_invalid=True)
    ) == [(3, 1, 0, None, 1)]
    with pytest.raises(Exception, match="partition 3, offset 8"):
        check_event_times(lines, fail_on_invalid=True).count()
    with pytest.raises(Exception, match="partition 2, offset 41"):
        decode_lenient(
            create_df(
                spark, "bar_messages", [(2, 41, "A", None, "1,2,3", timestamp_at(0))]
            ),
            fail_on_error=True,
        ).count()


def test_incremental_load_resumes_from_previous_load_even_mid_day(
    spark, small_dir, tmp_path
):
    records = read_table(spark, small_dir, "ticks")
    days = select(
        small_dir,
        "SELECT DISTINCT date_trunc('day', received_at) FROM ticks ORDER BY 1",
    )
    first_day = records.where(F.unix_micros("received_at") < days[1][0])
    until_noon = records.where(
        F.unix_micros("received_at") < (days[1][0] + days[2][0]) // 2
    )
    run_inputs = (first_day, until_noon, until_noon, records, records)
    load_counts = [
        maintenance.load_new_days(df, TimePartitionedTable(spark, str(tmp_path)))
        for df in run_inputs
    ]
    assert load_counts == [1, 1, 0, len(days) - 1, 0]
    bars = (
        TimePartitionedTable(spark, str(tmp_path))
        .read()
        .select(*BAR_KEY, *PRICES, "tick_count", "load_count")
    )
    assert_matches_sql(bars, small_dir, plain_sql(topic.incremental_bar_merge))


def test_expiry_returns_removed_count_and_is_idempotent(spark, awkward_dir, tmp_path):
    bars = deduplicate_bars(read_table(spark, awkward_dir, "bar_history"))
    TimePartitionedTable(spark, str(tmp_path)).replace(bars)
    removed_counts = [
        maintenance.expire_bars(TimePartitionedTable(spark, str(tmp_path)))
        for _ in range(2)
    ]
    assert removed_counts == [
        bars.count() - TimePartitionedTable(spark, str(tmp_path)).read().count(),
        0,
    ]
    assert removed_counts[0] > 0


def test_expiry_with_purge_deletes_expired_files(spark, awkward_dir, tmp_path):
    table = TimePartitionedTable(spark, str(tmp_path))
    table.replace(deduplicate_bars(read_table(spark, awkward_dir, "bar_history")))
    assert maintenance.expire_bars(table, purge=True) > 0
    assert (
        spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count()
        == table.read().count()
    )


def test_redrive_is_exactly_once_across_crash_reruns_and_later_corrections(
    spark, tmp_path, monkeypatch
):
    ticks = make_tick_records(
        [(0, "2"), (1, "x"), (2, "3"), (60, None)]
    ) + make_tick_records([(0, "x")], None, first_offset=4)
    initial_corrections = [
        (1, "9", 5),
        (1, "9", 5),
        (1, "8", 6),
        (1, "0", 1),
        (0, "7", 1),
        (4, "7", 1),
        (77, "7", 1),
    ]
    records = create_df(spark, "ticks", ticks)
    later_corrections = [(1, "5", 2), (3, "4", 9)]

    def run_redrive(corrections):
        rows = [
            (0, offset, text, timestamp_at(second))
            for offset, text, second in corrections
        ]
        return redrive(
            records, create_df(spark, "tick_corrections", rows), str(tmp_path)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TimePartitionedTable, "merge", lambda *_: 1 / 0)
        run_redrive(initial_corrections)
    for _ in range(2):
        bars = run_redrive(initial_corrections + later_corrections).select(
            *PRICES, "tick_count", "redriven_count"
        )
        assert_same_rows(bars, [(2.0, 9.0, 2.0, 3.0, 3, 1), (4.0, 4.0, 4.0, 4.0, 1, 1)])
    assert to_sorted_rows(
        read_snapshot(spark, tmp_path / "quarantine").select(
            "log_offset", "price_text", "reason"
        )
    ) == [
        (0, "7", "record_is_valid"),
        (1, "0", "invalid_value"),
        (1, "5", "already_corrected"),
        (1, "8", "already_corrected"),
        (1, "9", "repeated"),
        (4, "7", "no_symbol"),
        (77, "7", "unknown_record"),
    ]


def test_stall_report_splits_gap_into_stall_and_outage_and_lists_late_ticks(
    spark, tmp_path
):
    # Each tick is (partition, event second, receipt second). No partition is active in minutes 3 and 4.
    ticks = [
        (0, 0, 0),
        (1, 1, 1),
        (0, 60, 60),
        (0, 120, 120),
        (1, 70, 300),
        (1, 130, 301),
        (1, 80, 302),
        (1, 303, 303),
    ]
    rows = [
        (
            partition,
            offset,
            "A",
            "1",
            timestamp_at(event_second),
            timestamp_at(receipt_second),
        )
        for offset, (partition, event_second, receipt_second) in enumerate(ticks)
    ]
    gaps = reports.report_stalls(create_df(spark, "ticks", rows), str(tmp_path))
    minute_cols = (
        (F.unix_seconds(name) - int(BASE_TIME.timestamp())) / 60
        for name in ("start_time", "end_time")
    )
    actual = gaps.select(
        "partition_id", *minute_cols, "kind", "held_count", "late_count"
    )
    assert_same_rows(
        actual, [(1, 1.0, 3.0, "stall", 2, 1), (1, 3.0, 5.0, "outage", 0, 0)]
    )
    assert to_sorted_rows(
        read_snapshot(spark, tmp_path / "late-ticks").select("log_offset", "kind")
    ) == [(4, "stall")]


def test_restore_quarantines_corrupt_latest_version_without_falling_back(
    spark, tmp_path
):
    versions = [
        ("lost", "1,1,1,1"),
        ("lost", "1,2"),
        ("kept", "1,2"),
        ("kept", "2,2,2,2"),
        ("gone", None),
    ]
    changelog = [
        (0, offset, symbol, timestamp_at(0), text, timestamp_at(offset))
        for offset, (symbol, text) in enumerate(versions)
    ]
    bars = maintenance.restore_state(
        create_df(spark, "state_changelog", changelog), str(tmp_path)
    )
    assert to_sorted_rows(bars.select("symbol", "close_price")) == [("kept", 2.0)]
    assert to_sorted_rows(
        read_snapshot(spark, tmp_path / "quarantine").select("symbol", "bar_text")
    ) == [("lost", "1,2")]
