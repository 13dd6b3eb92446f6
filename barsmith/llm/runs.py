"""Resumable corpus pipeline runner. Each stage is checkpointed, so a failed run loses at most one stage."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.folders import Folder, ManagedFolder, scratch_scope
from barsmith.llm.queries import read_corpus_table
from barsmith.staging import write_parquet

INPUT_TABLES = ("documents", "labels", "benchmark")
_PROVENANCE_FILE = "_origin.json"

StageFunction = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    name: str
    path: str
    rows: int
    was_stored: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, StageFunction]],
    data_dir: str,
    output: str,
) -> list[StageResult]:
    """Run each stage on the previous stage's output and write its result as Parquet to ``output/<name>``.

    Results are written to a staging folder and renamed on completion. Stages with existing results are skipped.
    Raises ``FileExistsError`` if ``output`` contains anything but results of the same stages on the same input files.
    """
    root = Folder(spark, output)
    fingerprints = {
        name: _fingerprint_table(read_corpus_table(spark, data_dir, name))
        for name in INPUT_TABLES
    }
    _claim_output_folder(
        root,
        json.dumps({"stages": [name for name, _ in stages], "inputs": fingerprints}),
    )
    docs = read_corpus_table(spark, data_dir)
    results = []
    for name, stage in stages:
        if not (was_stored := root.exists(name)):
            with scratch_scope():
                _publish(stage(spark, docs, data_dir), root, name)
        docs = spark.read.parquet(root.path(name))
        results.append(StageResult(name, root.path(name), docs.count(), was_stored))
    return results


def _fingerprint_table(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading any data columns."""
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]


def _claim_output_folder(root: Folder, provenance: str) -> None:
    if not root.exists(_PROVENANCE_FILE) and not root.names():
        root.write_text(_PROVENANCE_FILE, provenance)
    if (
        not root.exists(_PROVENANCE_FILE)
        or root.read_text(_PROVENANCE_FILE) != provenance
    ):
        raise FileExistsError(
            f"{root.path()} was not made by these stages from this input; choose a new folder"
        )


def _publish(df: DataFrame, root: Folder, stage_name: str) -> None:
    staging_folder = ManagedFolder(root.spark, root.path(), f"_{stage_name}")
    try:
        write_parquet(df, staging_folder.path())
        root.rename(staging_folder.name, stage_name)
    finally:
        staging_folder.discard()
