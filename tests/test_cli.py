"""Tests for the CLI and the environment variables that configure live jobs."""

import os
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from barsmith.cli.environment import Environment
from barsmith.cli.live_jobs import LIVE_JOBS
from barsmith.cli.main import main
from barsmith.sinks.exports import read_export
from barsmith.sinks.streams import TopicSink
from barsmith.sinks.tables import SnapshotTable
from barsmith.sources.datasets import table_path
from barsmith.sources.feeds import TopicFeed
from barsmith.streaming.exact_bars import Windowing
from barsmith.streaming.job import JobSettings
from tests.compare import to_sorted_rows
from tests.rows import Inbox, make_tick_records, write_tables

RECORDS = make_tick_records([(10, "1"), (20, None), (70, "2"), (130, "3")])

pytestmark = pytest.mark.usefixtures("spark")


def test_defaults_apply_to_unset_variables_only():
    default_env = Environment("final-bars", {})
    assert default_env.feed() == TopicFeed("localhost:9092", "price-ticks")
    assert default_env.output() == TopicSink("localhost:9092", "final-bars")
    assert default_env.windowing() == Windowing(timedelta(minutes=1), timedelta(0))
    assert default_env.settings() == JobSettings(
        "final-bars", None, timedelta(seconds=10), timedelta(seconds=30)
    )
    assert Environment("final-bars", {"DLQ_TOPIC": ""}).dead_letters().topic == ""


def test_missing_variable_error_includes_variable_name(spark, tmp_path):
    with pytest.raises(ValueError, match="OUTPUT_DIR"):
        LIVE_JOBS["bar-table"](
            spark, Environment("bar-table", {"INPUT_DIR": str(tmp_path)})
        )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_every_live_job_can_be_configured_from_environment(
    spark, empty_dir, tmp_path, name
):
    output_vars = {
        f"{kind}_DIR": str(tmp_path / kind)
        for kind in ("OUTPUT", "DLQ", "STATE", "QUARANTINE", "POSITIONS")
    }
    input_vars = {
        "INPUT_DIR": Inbox(tmp_path / "in").feed.path,
        "STATE_LOG_DIR": table_path(empty_dir, "state_changelog"),
        "HISTORY_DIR": table_path(empty_dir, "bar_history"),
        "COMMITS_DIR": table_path(empty_dir, "offset_commits"),
        "READER_GROUP": "archiver",
        "SOURCE_PARTITIONS": "0,1",
    }
    assert (
        LIVE_JOBS[name](
            spark, Environment(name, input_vars | output_vars)
        ).settings.job_id
        == name
    )


def test_stream_and_open_bars_commands(spark, tmp_path, monkeypatch, capsys):
    Inbox(tmp_path / "INPUT").deliver(RECORDS)
    for kind in ("INPUT", "OUTPUT", "DLQ", "STATE"):
        monkeypatch.setenv(f"{kind}_DIR", str(tmp_path / kind))
    for name, value in {
        "COMMIT_SECONDS": "0",
        "WINDOW_SECONDS": "120",
        "OUTPUT_FORMAT": "json",
    }.items():
        monkeypatch.setenv(name, value)
    main(["stream", "final-bars"])
    bars = spark.read.json(f"{tmp_path}/OUTPUT")
    assert to_sorted_rows(bars) == [
        ("1.000000,2.000000,1.000000,2.000000", "2024-01-01T00:00")
    ]
    main(["open-bars", "final-bars", "--state-dir", f"{tmp_path}/STATE"])
    assert "|3.0" in capsys.readouterr().out


def test_restarted_process_resumes_from_default_state_dir(spark, tmp_path):
    inbox = Inbox(tmp_path / "INPUT")
    spark_defaults = [
        "spark.master local[2]",
        "spark.ui.enabled false",
        "spark.sql.shuffle.partitions 2",
    ]
    spark_defaults.append("spark.driver.defaultJavaOptions -XX:TieredStopAtLevel=1")
    (tmp_path / "spark-defaults.conf").write_text("\n".join(spark_defaults))
    env_vars = {
        f"{kind}_DIR": str(tmp_path / kind) for kind in ("INPUT", "OUTPUT", "DLQ")
    }
    env_vars |= {
        "COMMIT_SECONDS": "0",
        "SPARK_CONF_DIR": str(tmp_path),
        "XDG_STATE_HOME": str(tmp_path),
    }
    for records in (RECORDS[:3], RECORDS[3:]):
        inbox.deliver(records)
        command = [sys.executable, "-m", "barsmith", "stream", "final-bars"]
        subprocess.run(
            command,
            cwd=Path(__file__).parents[1],
            env=os.environ | env_vars,
            check=True,
            timeout=300,
        )
    assert (tmp_path / "barsmith" / "final-bars").exists()
    assert spark.read.parquet(env_vars["OUTPUT_DIR"]).count() == 2


def test_backfill_with_custom_window_size(spark, tmp_path):
    main(
        [
            "backfill",
            table_path(write_tables(tmp_path, ticks=RECORDS), "ticks"),
            f"{tmp_path}/out",
            "--window",
            "120",
        ]
    )
    bars = SnapshotTable(spark, f"{tmp_path}/out/bars").read()
    assert to_sorted_rows(bars.select("tick_count", "is_closed")) == [
        (1, False),
        (2, True),
    ]


def test_export_from_input_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.jsonl").write_text(
        '{"partition":0,"offset":0,"key":"","value":"2","timestamp":0}\n'
    )
    main(["export", f"{tmp_path}/in", f"{tmp_path}/out"])
    bars = read_export(spark, f"{tmp_path}/out/bars")
    assert to_sorted_rows(bars) == [
        ("", "1970-01-01T00:00", "2.000000,2.000000,2.000000,2.000000")
    ]


def test_training_stores_the_model_and_its_result(spark, small_dir, tmp_path):
    main(["train-shapes", table_path(small_dir, "bar_history"), str(tmp_path)])
    assert SnapshotTable(spark, f"{tmp_path}/centres").read().count() == 8
    assert SnapshotTable(spark, f"{tmp_path}/result").read().count() > 8


def test_runs_query_by_name(tmp_path, capsys):
    main(["query", "hot_symbols", write_tables(tmp_path, ticks=RECORDS)])
    assert "|A     |4           |4          |" in capsys.readouterr().out
