"""Tests that Series matches native window functions while splitting hot keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.operators.cuts import count_and_sample, find_block_boundaries
from barsmith.operators.series import (
    BLOCK,
    Series,
    running_count,
    running_max,
    running_min,
)
from barsmith.operators.smoothing import Smoothing, smooth
from tests.compare import to_sorted_rows, assert_same_rows
from tests.rows import timestamp_at

ORDER = ["time", "id"]


@pytest.fixture
def rows(any_session):
    """Return a skewed DataFrame: about half the rows share one key, and about half of those share one timestamp."""
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "b", "", None]
    values = [None, *map(float, range(50))]
    data = [
        (
            rng.choice(keys),
            timestamp_at(rng.choice([7, rng.randrange(100)])),
            n,
            rng.choice(values),
        )
        for n in range(800)
    ]
    data.append(("single", timestamp_at(0), -1, 1.0))
    return any_session.createDataFrame(
        data, "key string, time timestamp, id bigint, value double"
    )


@pytest.fixture(params=["balanced", "balanced in one pass", "by_calendar"])
def series(request, rows):
    if request.param == "balanced":
        return Series.balanced(rows, ["key"], ORDER)
    if request.param == "balanced in one pass":
        return Series.balanced(
            rows, ["key"], ORDER, sample=count_and_sample(rows, ["key"], ORDER)
        )
    return Series.by_calendar(rows, ["key"], "time", timedelta(seconds=2), ties=["id"])


@pytest.mark.parametrize(
    ("direction", "frame"),
    [
        ({}, (Window.unboundedPreceding, 0)),
        ({"inclusive": False, "backwards": True}, (1, Window.unboundedFollowing)),
    ],
)
def test_running_aggregates_match_native_window(rows, series, direction, frame):
    window = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(*frame)
    actual = series.running(
        high=running_max("value"),
        low=running_min("value"),
        n=running_count(),
        **direction,
    )
    expected_cols = (
        aggregate.over(window)
        for aggregate in (F.max("value"), F.min("value"), F.count("*"))
    )
    assert_same_rows(actual.rows, rows.select("*", *expected_cols))


def test_sliding_frames_match_native_window(rows, series):
    def build_columns(window):
        return {
            "near": F.sum("value").over(window.rowsBetween(-7, 4)),
            "next": F.lead("id").over(window),
        }

    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*ORDER))
    )
    assert_same_rows(series.sliding(build_columns, before=7, after=4).rows, expected_df)


@pytest.mark.parametrize("decay", [0.0, 0.999])
def test_smoothing_matches_sequential_recurrence(rows, series, decay):
    acc_by_key, expected = {}, []
    for key, _, row_id, value in sorted(to_sorted_rows(rows), key=lambda row: row[1:3]):
        acc_by_key[key] = acc_by_key.get(key, 0.0) * decay + (value or 0.0)
        expected.append((row_id, acc_by_key[key]))
    smoothed = smooth(series, result=Smoothing(F.zeroifnull("value"), decay))
    assert_same_rows(smoothed.rows.select("id", "result"), expected, tolerance=1e-12)


def test_only_hot_key_is_split_into_balanced_blocks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100)
    df = spark.range(60_000).select(
        "id", key.alias("key"), F.lit(timestamp_at(0)).alias("time")
    )
    blocks = (
        Series.balanced(df, ["key"], ORDER)
        .blocked.groupBy("key", BLOCK)
        .count()
        .collect()
    )
    assert max(block["count"] for block in blocks) < 60_000 / 8
    assert sorted(block.key for block in blocks if block.key != -1) == list(range(100))


@pytest.mark.parametrize("tasks", [1, 4])
def test_single_pass_sample_has_exact_count_and_splits_hot_key_without_rescan(
    spark, tasks
):
    key = F.when(F.col("id") % 5 >= 2, F.col("id") % 100)
    df = spark.range(60_001, numPartitions=tasks).select(
        "id", key.alias("key"), F.lit(timestamp_at(0)).alias("time")
    )
    sample = count_and_sample(df, ["key"], ORDER)
    assert (sample.row_count, len(sample.picks)) == (60_001, 320)
    fail_on_read_df = df.where(F.assert_true(F.col("id") < 0).isNull())
    series = Series.balanced(df, ["key"], ORDER, like=fail_on_read_df, sample=sample)
    blocks = series.blocked.groupBy("key", BLOCK).count().collect()
    assert max(block["count"] for block in blocks) < 60_000 / 8
    assert len([block for block in blocks if block.key is not None]) == 60


def test_undersized_sample_triggers_resampling(cramped):
    df = cramped.range(2_000, numPartitions=1)
    assert find_block_boundaries(
        df, [], ["id"], sample=count_and_sample(df, [], ["id"])
    ) == find_block_boundaries(df, [], ["id"])


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") % 100)
    series = Series.balanced(df, ["key"], ["id"])
    assert not series.has_cuts
    assert (
        series.running(before=running_count(), inclusive=False)
        .rows.agg(F.min("before"))
        .first()[0]
        == 0
    )
