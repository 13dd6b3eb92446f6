"""Tests that table writes are atomic and idempotent, and that writers delete only their own files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barsmith.folders import Folder, scratch_scope, shared_root, state_root
from barsmith.sinks import tables
from barsmith.sinks.exports import export_csv
from barsmith.sinks.tables import (
    RETAINED_VERSIONS,
    AppendTable,
    Batch,
    CheckpointMismatchError,
    TimePartitionedTable,
    SnapshotTable,
)
from barsmith.staging import materialize
from tests.compare import to_sorted_rows, assert_same_rows


def create_numbers_df(spark, *values: int):
    """Create one row per value `n`, with `window_start` falling `n` days after the Unix epoch."""
    df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias("n")
    )
    return df.withColumn("window_start", F.timestamp_seconds(F.col("n") * 86_400 + 5))


def content(table) -> list[int]:
    return sorted(row.n for row in table.read().collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(create_numbers_df(spark, 1))
    with pytest.raises(Exception, match="halfway"):
        SnapshotTable(spark, str(tmp_path)).replace(
            create_numbers_df(spark, 2, 3).where(
                "assert_true(n < 3, 'halfway') IS NULL"
            )
        )
    table = SnapshotTable(spark, str(tmp_path))
    assert content(table) == [1]
    table.replace(table.read().union(create_numbers_df(spark, 4)))
    assert content(SnapshotTable(spark, str(tmp_path))) == [1, 4]


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path):
    for value, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1), Batch("a", 0)]
    ):
        AppendTable(spark, str(tmp_path)).append(create_numbers_df(spark, value), batch)
    assert content(AppendTable(spark, str(tmp_path))) == [0, 2, 3]


def test_append_raises_on_checkpoint_mismatch(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).append(
        create_numbers_df(spark, 0), Batch("job", 5, "old")
    )
    with pytest.raises(CheckpointMismatchError):
        AppendTable(spark, str(tmp_path)).append(
            create_numbers_df(spark, 1), Batch("job", 0, "new")
        )


@pytest.mark.parametrize(
    ("fan_in", "batches", "oldest_folders"),
    [(3, 3**3 + 3**2 + 2, 3), (8, 3 * 8**2 + 8, 10)],
)
def test_compaction_limits_folders_read_after_many_batches(
    spark, tmp_path, monkeypatch, fan_in, batches, oldest_folders
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", fan_in)
    writer = AppendTable(spark, str(tmp_path))
    for value in range(batches):
        writer.append(create_numbers_df(spark, value), Batch("job", value))
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    df = AppendTable(spark, str(tmp_path)).read()
    assert (
        len({name for _, name in exists_calls}) == 2
        and len({Path(path).parent for path in df.inputFiles()}) == 4
    )
    assert sorted(row.n for row in df.collect()) == list(range(batches))
    # Only the folders of the oldest readable version remain on disk, plus one folder per later version.
    assert len(list(tmp_path.iterdir())) == oldest_folders + RETAINED_VERSIONS


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = TimePartitionedTable(spark, str(tmp_path))
    table.replace(create_numbers_df(spark, -1, 0, 1))
    unaffected_files = table.read_periods([-1, 0]).inputFiles()
    for _ in range(2):
        table.merge(
            create_numbers_df(spark, 1, 2),
            ["n"],
            lambda existing_df, updates_df: existing_df.union(updates_df),
            Batch("job", 0),
        )
    assert content(table) == [-1, 0, 1, 1, 2]
    assert table.read_periods([-1, 0]).inputFiles() == unaffected_files


def test_rewrite_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = TimePartitionedTable(spark, str(tmp_path))
    table.replace(create_numbers_df(spark, 0, 1))
    with pytest.raises(ValueError, match="not being rewritten"):
        table.rewrite([0], create_numbers_df(spark, 1))
    assert content(table) == [0, 1]


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(create_numbers_df(spark, 0))
    (tmp_path / "notes.txt").write_text("someone else's")
    existing_paths = set(tmp_path.iterdir())
    table = SnapshotTable(spark, str(tmp_path))
    for value in range(RETAINED_VERSIONS + 3):
        table.replace(create_numbers_df(spark, value))
    assert existing_paths < set(tmp_path.iterdir())
    assert len(set(tmp_path.iterdir()) - existing_paths) == RETAINED_VERSIONS + 1
    assert existing_paths - set(map(Path, table.unused_folders())) == {
        tmp_path / "notes.txt"
    }


def test_superseded_partitions_are_listed_then_deleted_without_affecting_active_partitions(
    spark, tmp_path
):
    table = TimePartitionedTable(spark, str(tmp_path))
    table.replace(create_numbers_df(spark, 0, 1))
    table.rewrite([0], table.read_periods([]))
    (superseded_path,) = map(Path, table.unused_folders())
    assert superseded_path.name == "period=0" and superseded_path.exists()
    for _ in range(RETAINED_VERSIONS):
        table.rewrite([2], create_numbers_df(spark, 2))
    assert not superseded_path.exists()
    assert content(TimePartitionedTable(spark, str(tmp_path))) == [1, 2]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, str(tmp_path / "nothing")).read()


def test_csv_export_round_trips_special_strings(spark, tmp_path):
    rows = [
        (text,)
        for text in (
            "",
            " a ",
            'say "a,b"',
            "two\nlines",
            "\r\n",
            "#note",
            "back\\",
            "null",
            "試",
        )
    ]
    assert_same_rows(
        export_csv(spark.createDataFrame(rows, "text string"), str(tmp_path), "texts"),
        rows,
    )


def test_csv_export_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "texts").mkdir()
    with pytest.raises(FileExistsError):
        export_csv(create_numbers_df(spark, 1), str(tmp_path), "texts")


def test_scratch_scope_deletes_only_data_created_within_it(spark):
    unscoped_file = materialize(create_numbers_df(spark, 1), "test").inputFiles()[0]
    with scratch_scope():
        scoped_file = materialize(create_numbers_df(spark, 2), "test").inputFiles()[0]
    assert (
        Folder(spark, unscoped_file).exists(),
        Folder(spark, scoped_file).exists(),
    ) == (True, False)


def test_materialize_writes_under_shared_root(spark):
    materialized_df = materialize(create_numbers_df(spark, 7), "test")
    assert all(
        shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert to_sorted_rows(materialized_df.select("n")) == [(7,)]


def make_unconfigured_session(
    master: str, checkpoint_dir: str | None = None
) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("root", [shared_root, state_root])
@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master, root):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        root(make_unconfigured_session(master))


def test_default_state_root_is_stable_across_sessions(tmp_path, monkeypatch):
    monkeypatch.setenv("XDG_STATE_HOME", str(tmp_path))
    sessions = (
        make_unconfigured_session("local[2]"),
        make_unconfigured_session("local", "/one/of/its/own"),
    )
    assert set(map(state_root, sessions)) == {f"{tmp_path}/barsmith"}
