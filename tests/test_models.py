"""Tests for the ML models: holdout performance, data leakage and degenerate inputs."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from barsmith.models import bad_ticks, bar_shapes, range_forecast, regimes
from barsmith.models.saving import get_latest_model_path
from barsmith.sinks.tables import SnapshotTable
from barsmith.sources.datasets import read_table
from tests.compare import to_sorted_rows, assert_same_rows, select
from tests.rows import make_tick_records, create_df, make_minute_bars


def collect_snapshot(spark, path) -> list:
    return SnapshotTable(spark, str(path)).read().collect()


def test_bad_tick_model_meets_holdout_auc_threshold(spark, medium_dir, tmp_path):
    records_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("ticks", "tick_labels")
    )
    rows = to_sorted_rows(
        bad_ticks.train_and_score(records_df, labels_df, str(tmp_path))
    )
    finite_ticks = select(
        medium_dir,
        "SELECT partition_id, log_offset, log_offset % 5 = 0 FROM finite_ticks",
    )
    assert_same_rows([row[:3] for row in rows], finite_ticks)
    scores = {row[:2]: row[3] for row in rows}
    assert all(0 <= score <= 1 for score in scores.values())

    holdout_sql = "SELECT partition_id, log_offset, bool_or(is_bad) FROM tick_labels WHERE log_offset % 5 = 0 GROUP BY ALL"
    labels = {
        row[:2]: row[2] for row in select(medium_dir, holdout_sql) if row[:2] in scores
    }
    negatives, positives = (
        sorted(scores[key] for key, label in labels.items() if label is is_bad)
        for is_bad in (False, True)
    )
    auc = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(negatives) * len(positives))
    assert auc >= 0.9
    assert collect_snapshot(spark, tmp_path / "quality")[
        0
    ].area_under_roc == pytest.approx(auc, abs=1e-3)

    model = LogisticRegressionModel.load(
        get_latest_model_path(spark, f"{tmp_path}/model")
    )
    rescored_df = bad_ticks.score(
        bad_ticks.build_tick_features(records_df), model
    ).select("partition_id", "log_offset", "bad_score")
    assert_same_rows(rescored_df, [(*key, score) for key, score in scores.items()])


def test_holdout_labels_do_not_affect_bad_tick_scores(spark, awkward_dir, tmp_path):
    records_df, labels_df = (
        read_table(spark, awkward_dir, name) for name in ("ticks", "tick_labels")
    )
    flipped_df = labels_df.withColumn(
        "is_bad", F.col("is_bad") != (F.col("log_offset") % 5 == 0)
    )
    baseline_df, rescored_df = (
        bad_ticks.train_and_score(records_df, df, str(tmp_path))
        for df in (labels_df, flipped_df)
    )
    assert_same_rows(baseline_df, rescored_df, 1e-9)


def test_price_spike_scores_highest_without_labels(spark, tmp_path):
    records_df = create_df(
        spark,
        "ticks",
        make_tick_records(
            enumerate(["10.01", "10", "10.02", "100", "10.01", "10.03", "10"])
        ),
    )
    scores_df = bad_ticks.train_and_score(
        records_df, create_df(spark, "tick_labels", []), str(tmp_path)
    )
    assert scores_df.orderBy(F.desc("bad_score")).first().log_offset == 3


def test_range_forecast_beats_naive_baseline(spark, medium_dir, tmp_path):
    rows = to_sorted_rows(
        range_forecast.train_and_forecast(
            read_table(spark, medium_dir, "bar_history"), str(tmp_path)
        )
    )
    holdout_sql = """
        SELECT symbol, window_start, ln(high_price / low_price) AS actual,
            lag(actual) OVER (PARTITION BY symbol ORDER BY window_start) AS previous
        FROM sound_bars
        QUALIFY previous IS NOT NULL AND window_start > max(window_start) OVER () - INTERVAL 48 HOUR"""
    assert_same_rows([row[:4] for row in rows], select(medium_dir, holdout_sql), 1e-12)

    actual, previous, forecast = np.array([row[2:] for row in rows]).T
    errors = np.abs(forecast - actual).mean(), np.abs(previous - actual).mean()
    assert forecast.min() >= 0 and errors[0] <= 0.9 * errors[1]
    assert collect_snapshot(spark, tmp_path / "errors")[0] == pytest.approx(
        (len(rows), *errors)
    )
    assert (
        collect_snapshot(spark, tmp_path / "model")[0].asDict().keys()
        == range_forecast.LOOKBACKS.keys()
    )


def test_range_forecast_has_no_lookahead_bias(cramped, awkward_dir, tmp_path):
    history_df = read_table(cramped, awkward_dir, "bar_history")
    rows = to_sorted_rows(range_forecast.train_and_forecast(history_df, str(tmp_path)))
    cutoff = sorted(row[1] for row in rows)[len(rows) // 2]
    factor = F.when(F.unix_micros("window_start") >= cutoff, 1 + 1e-9).otherwise(1)
    perturbed_df = history_df.withColumn("high_price", F.col("high_price") * factor)
    perturbed_rows = to_sorted_rows(
        range_forecast.train_and_forecast(perturbed_df, str(tmp_path))
    )
    assert_same_rows(
        *(
            [(*row[:2], row[4]) for row in run if row[1] <= cutoff]
            for run in (rows, perturbed_rows)
        ),
        1e-13,
    )


def test_range_forecast_handles_empty_training_set(spark, tmp_path):
    history_df = create_df(
        spark, "bar_history", make_minute_bars("A", [(1.0, 2.0, 1.0, 2.0)] * 5)
    )
    forecasts_df = range_forecast.train_and_forecast(history_df, str(tmp_path))
    assert [row.forecast_range for row in forecasts_df.collect()] == pytest.approx(
        [math.log(2)] * 4
    )


def test_range_forecasts_stay_finite_after_high_low_ratio_overflow(spark, tmp_path):
    history_df = create_df(
        spark,
        "bar_history",
        make_minute_bars("A", [(1.0, 1e300, 1e-300, 1.0)] + [(1.0, 2.0, 1.0, 2.0)] * 3),
    )
    forecasts = range_forecast.train_and_forecast(history_df, str(tmp_path)).collect()
    assert len(forecasts) == 3 and all(
        math.isfinite(row.forecast_range) for row in forecasts
    )


def test_shape_clusters_reach_local_optimum_no_worse_than_initial_centroids(
    setting, tmp_path
):
    spark, data_dir = setting
    rows = to_sorted_rows(
        bar_shapes.cluster_shapes(
            read_table(spark, data_dir, "bar_history"), str(tmp_path)
        )
    )
    features_sql = """
        SELECT symbol, window_start, (open_price - low_price) / (high_price - low_price),
            (close_price - low_price) / (high_price - low_price)
        FROM sound_bars
        WHERE high_price > low_price"""
    assert_same_rows([row[:4] for row in rows], select(data_dir, features_sql))
    assert_same_rows(
        list({row[4:] for row in rows}), collect_snapshot(spark, tmp_path / "centres")
    )

    points = np.array([row[2:4] for row in rows])
    cluster_ids = np.array([row[4] for row in rows])
    assigned_centroids = np.array([row[5:] for row in rows])
    cluster_means = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )

    def compute_inertia(centroids) -> float:
        return (
            ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).min(axis=1).sum()
        )

    inertia = ((points - assigned_centroids) ** 2).sum()
    assert set(cluster_ids) == set(range(8))
    assert inertia == pytest.approx(
        compute_inertia(np.unique(assigned_centroids, axis=0))
    )
    assert inertia <= compute_inertia(bar_shapes.INITIAL_CENTROIDS)
    assert ((points - cluster_means[cluster_ids]) ** 2).sum() >= 0.98 * inertia


@pytest.mark.parametrize(("shapes", "clusters"), [(1, 1), (3, 3), (9, 8)])
def test_near_identical_shapes_leave_no_empty_clusters(
    spark, tmp_path, shapes, clusters
):
    bars = make_minute_bars(
        "A", [(1 + i / 10_000, 2.0, 1.0, 1.0) for i in range(shapes)] * 3
    )
    clustered_df = bar_shapes.cluster_shapes(
        create_df(spark, "bar_history", bars), str(tmp_path)
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(clusters))


@pytest.fixture(params=[256, 1], ids=["one stretch", "a stretch a day"])
def any_stretches(request, monkeypatch):
    monkeypatch.setattr(regimes, "_DAYS_PER_STRETCH", request.param)


def test_regime_model_recovers_true_states_and_transition_probabilities(
    any_session, any_stretches, tmp_path
):
    rng, true_states = random.Random(11), [False]
    for _ in range(5999):
        true_states.append(rng.random() < (0.96 if true_states[-1] else 0.01))
    log_ranges = (
        math.exp(rng.gauss(-5.8 if turbulent else -7, 0.5)) for turbulent in true_states
    )
    bars = make_minute_bars(
        "A", [(1.0, math.exp(log_range), 1.0, 1.0) for log_range in log_ranges]
    )
    labels_df = regimes.label_regimes(
        create_df(any_session, "bar_history", bars), str(tmp_path)
    ).orderBy("window_start")
    matches = [
        (row.regime == "turbulent") == turbulent
        for row, turbulent in zip(labels_df.collect(), true_states, strict=True)
    ]
    (model,) = collect_snapshot(any_session, tmp_path / "model")
    assert np.mean(matches) > 0.98
    transition_probs = [
        np.mean([prev != curr for prev, curr in pairwise(true_states) if prev == state])
        for state in (False, True)
    ]
    assert [model.enter_probability, model.leave_probability] == pytest.approx(
        transition_probs, rel=0.1
    )


def test_regime_propagates_across_day_boundary(spark, any_stretches, tmp_path):
    """Flat bars carry no signal, so the regime of those just after midnight must come from the previous day."""
    rng = random.Random(12)
    flat_minutes = range(1440, 1443)
    levels = (
        rng.gauss(-4 if 1300 <= minute < 1440 else -7, 0.3)
        for minute in range(flat_minutes.stop)
    )
    highs = (
        1.0 if minute in flat_minutes else math.exp(math.exp(level))
        for minute, level in enumerate(levels)
    )
    history_df = create_df(
        spark,
        "bar_history",
        make_minute_bars("A", [(1.0, high, 1.0, 1.0) for high in highs]),
    )
    labels = (
        regimes.label_regimes(history_df, str(tmp_path))
        .orderBy("window_start")
        .collect()
    )
    assert [row.regime for row in labels] == ["calm"] * 1300 + ["turbulent"] * 143


def test_regime_model_labels_every_bar_and_classifies_flat_symbols_as_calm(
    spark, awkward_dir, tmp_path
):
    rows = to_sorted_rows(
        regimes.label_regimes(
            read_table(spark, awkward_dir, "bar_history"), str(tmp_path)
        )
    )
    assert_same_rows(
        [row[:2] for row in rows],
        select(awkward_dir, "SELECT symbol, window_start FROM sound_bars"),
    )
    assert all(0 <= probability <= 1 for row in rows for probability in row[3:])
    assert {row[2] for row in rows if row[0] == "flat"} == {"calm"}
