"""Calm and turbulent regimes: a two-state hidden Markov model per symbol, fitted by Baum-Welch.

The model sees the logarithm of each bar's range as normal around the level of the regime it is in. Flat bars, mostly
minutes with a single trade, say nothing about volatility and count as unobserved.

A symbol's bars are one sequence, but each day is worked on by itself. It yields its sums and a 2x2 *transfer matrix*
from the regime at its start to that at the next day's. Chaining these tells every day what the days before and after it
say about its edges. So a step of the fit is a map over days followed by one aggregation per symbol. Few such steps are
needed, because they start from fits that tasks make on their own, each of a bounded *stretch* of a symbol's days.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.times import DAY, window_index
from barsmith.operators.history import sound_bars
from barsmith.operators.performance import log_range
from barsmith.session import get_shuffle_parallelism
from barsmith.sinks.tables import write_snapshot
from barsmith.staging import materialize, workspace

PARAMETERS = (
    "calm_level",
    "turbulent_level",
    "variance",
    "enter_probability",
    "leave_probability",
)

_SUFFICIENT_STATS = (
    "seen",
    "total",
    "squares",
    "turbulent",
    "turbulent_total",
    "steps",
    "from_turbulent",
    "enters",
    "leaves",
)
# The chance of turbulence at a day's first bar by the days before it, and at the next day's by those after it.
_BOUNDARY_COLUMNS = ("entering", "following")
# The cells of a transfer matrix that lead to calm and to turbulence, in each direction of time.
_FORWARDS = ((0, 2), (1, 3))
_BACKWARDS = ((0, 1), (2, 3))
_NUMERIC_FIELDS_DDL = ", ".join(
    f"{name} double" for name in (*PARAMETERS, *_BOUNDARY_COLUMNS, *_SUFFICIENT_STATS)
)
_STATS_SCHEMA = (
    f"symbol string, day bigint, {_NUMERIC_FIELDS_DDL}, transfer array<double>"
)
# Before any data, a regime lasts 50 bars. The belief weighs as much as one switch, which steadies thin symbols.
_PRIOR_BARS = 50.0
_MIN_VARIANCE = 1e-4
_DAYS_PER_MATRIX = 500
_DAYS_PER_STRETCH = 256
# The SQL functions that the update of the parameters uses, for arrays.
_NUMPY_FUNCTIONS = SimpleNamespace(
    lit=float,
    abs=np.abs,
    log=np.log,
    least=np.minimum,
    greatest=lambda *terms: reduce(np.maximum, terms),
)


def label_regimes(
    history: DataFrame, output: str, tolerance: float = 0.02, give_up_after: int = 1000
) -> DataFrame:
    """Save each symbol's ``model`` and label its bars in hindsight, with the model's switching odds per bar.

    It fails rather than return a symbol that has not settled after ``give_up_after`` steps.
    """
    level = F.when(log_range().between(1e-300, 1e300), F.log(log_range())).alias(
        "level"
    )
    days = materialize(
        sound_bars(history)
        .groupBy("symbol", window_index("window_start", DAY).alias("day"))
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.unix_micros("window_start").alias("start"), level)
                )
            ).alias("bars")
        )
        .select("symbol", "day", "bars.start", "bars.level"),
        "bar-days",
    )
    fitted = _fit(days, tolerance, give_up_after)
    write_snapshot(fitted.select("symbol", *PARAMETERS), f"{output}/model")
    odds = ("enter_probability", "leave_probability")
    schema = f"symbol string, {' double, '.join(odds)} double, start array<bigint>, turbulent array<double>"
    return (
        _with_parameters(days, fitted)
        .mapInPandas(_label_regimes, schema)
        .select("symbol", *odds, F.inline(F.arrays_zip("start", "turbulent")))
        .select(
            "symbol",
            F.timestamp_micros("start").alias("window_start"),
            F.when(F.col("turbulent") > 0.5 + 1e-9, "turbulent")
            .otherwise("calm")
            .alias("regime"),
            F.col("turbulent").alias("turbulent_probability"),
            *odds,
        )
    )


def _with_parameters(days: DataFrame, symbols: DataFrame) -> DataFrame:
    return days.join(
        symbols.select("symbol", *PARAMETERS, F.inline("edges")), ["symbol", "day"]
    )


def _fit(days: DataFrame, tolerance: float, give_up_after: int) -> DataFrame:
    """Improve each symbol's parameters and the ``edges`` of its days until all move by less than ``tolerance``."""
    moving = _initialize_parameters(days, tolerance, give_up_after)
    settled = []
    updated = _estimate_parameters(
        list(map(F.sum, _SUFFICIENT_STATS)), list(map(F.first, PARAMETERS)), F
    )
    estimates = [
        value.alias(name)
        for value, name in zip(updated, (*PARAMETERS, "moved"), strict=True)
    ]
    chain = F.sort_array(
        F.collect_list(F.struct("day", "transfer", *_BOUNDARY_COLUMNS))
    ).alias("chain")
    with workspace(days.sparkSession, "regime-steps") as stage:
        for _ in range(give_up_after):
            expected = _with_parameters(days.drop("start"), moving).mapInPandas(
                _compute_sufficient_stats, _STATS_SCHEMA
            )
            improved = stage(
                _with_boundary_beliefs(
                    expected.groupBy("symbol").agg(*estimates, chain)
                )
            )
            settled.append(improved.where(F.col("moved") < tolerance))
            moving = improved.where(F.col("moved") >= tolerance)
            if moving.isEmpty():
                return materialize(reduce(DataFrame.union, settled), "regime-fit")
    raise ArithmeticError(
        f"some symbols' regimes have not settled after {give_up_after} steps"
    )


def _initialize_parameters(
    days: DataFrame, tolerance: float, most_steps: int
) -> DataFrame:
    """The edges that a symbol's stretches have found, and the mean of their parameters, weighted by observed bars."""
    width = get_shuffle_parallelism(days.sparkSession)
    lots = max(width, days.count() // _DAYS_PER_MATRIX)
    stretches = days.drop("start").withColumn(
        "stretch", F.floor(F.col("day") / _DAYS_PER_STRETCH)
    )
    dealt = stretches.withColumn(
        "lot", F.pmod(F.xxhash64("symbol", "stretch"), F.lit(lots))
    ).repartition(width, "lot")
    schema = f"symbol string, day bigint, weight double, {' double, '.join(_BOUNDARY_COLUMNS + PARAMETERS)} double"
    fitted = dealt.groupBy("lot").applyInPandas(
        lambda lot: _fit_segments(lot, tolerance, most_steps), schema
    )
    means = (
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in PARAMETERS
    )
    return fitted.groupBy("symbol").agg(
        *means, F.collect_list(F.struct("day", *_BOUNDARY_COLUMNS)).alias("edges")
    )


def _fit_segments(
    days: pd.DataFrame, tolerance: float, most_steps: int
) -> pd.DataFrame:
    """Each day with its edges and the parameters of its stretch, once a further step would change little."""
    days = days.sort_values(["symbol", "day"], ignore_index=True).assign(
        **dict.fromkeys(_BOUNDARY_COLUMNS, 0.5)
    )
    days["stretch"] = days.groupby(["symbol", "stretch"]).ngroup()
    days["weight"] = [np.isfinite(levels).sum() + 1 for levels in days["level"]]
    levels = (
        days.set_index("stretch")["level"].explode().astype(float).groupby("stretch")
    )
    mean = levels.mean().fillna(0.0)
    spread = levels.std(ddof=0).fillna(0.0)
    guess = (
        mean - spread / 2,
        mean + spread,
        spread * spread / 2 + _MIN_VARIANCE,
        1 / _PRIOR_BARS,
        1 / _PRIOR_BARS,
    )
    moving = fits = pd.DataFrame(dict(zip(PARAMETERS, guess, strict=True)))
    for _ in range(most_steps):
        unsettled = days.join(moving, on="stretch", how="inner")
        expected = pd.concat(_compute_sufficient_stats([unsettled])).assign(
            stretch=unsettled["stretch"]
        )
        sums = expected.groupby("stretch")[list(_SUFFICIENT_STATS)].sum()
        *improved, moved = _estimate_parameters(
            sums.to_numpy().T, moving.to_numpy().T, _NUMPY_FUNCTIONS
        )
        edges = _get_neighbour_beliefs(expected)
        shifted = (
            (edges - expected[edges.columns])
            .abs()
            .max(axis=1)
            .groupby(expected["stretch"])
            .max()
        )
        is_moving = np.maximum(shifted, moved) >= tolerance
        moving = pd.DataFrame(np.column_stack(improved), moving.index, PARAMETERS)[
            is_moving
        ]
        if moving.empty:
            break
        fits.update(moving)
        days.update(edges)
    return days.join(fits, on="stretch")[
        ["symbol", "day", "weight", *_BOUNDARY_COLUMNS, *PARAMETERS]
    ]


def _get_neighbour_beliefs(days: pd.DataFrame) -> pd.DataFrame:
    """What each day hears from the days just before and after it in its stretch."""
    matrices = np.stack(days["transfer"]).T
    forwards = (
        _propagate_belief(days["entering"], matrices, _FORWARDS)
        .groupby(days["stretch"])
        .shift(1)
    )
    backwards = (
        _propagate_belief(days["following"], matrices, _BACKWARDS)
        .groupby(days["stretch"])
        .shift(-1)
    )
    return pd.DataFrame(
        {
            "entering": forwards.fillna(_stationary_probability(days)),
            "following": backwards.fillna(0.5),
        }
    )


def _propagate_belief(
    belief: Column | pd.Series, matrix: Column | np.ndarray, direction: Sequence
) -> Column | pd.Series:
    """A chance of turbulence at one edge of a day, taken through its transfer matrix to the other."""
    calm, turbulent = (
        (1 - belief) * matrix[from_calm] + belief * matrix[other]
        for from_calm, other in direction
    )
    return turbulent / (calm + turbulent)


def _stationary_probability(model: DataFrame | pd.DataFrame) -> Column | pd.Series:
    """The share of bars that are turbulent in the long run."""
    return model["enter_probability"] / (
        model["enter_probability"] + model["leave_probability"]
    )


def _with_boundary_beliefs(symbols: DataFrame) -> DataFrame:
    """Carry beliefs forwards and backwards along each symbol's ``chain`` of transfer matrices, stored row by row."""

    def along(first: Column, matrices: Column, direction: Sequence) -> Column:
        def extended(beliefs: Column, matrix: Column) -> Column:
            return F.array_append(
                beliefs, _propagate_belief(F.element_at(beliefs, -1), matrix, direction)
            )

        return F.slice(
            F.aggregate(matrices, F.array(first), extended), 1, F.size(matrices)
        )

    entering = along(
        _stationary_probability(symbols), F.col("chain.transfer"), _FORWARDS
    )
    following = F.reverse(along(F.lit(0.5), F.reverse("chain.transfer"), _BACKWARDS))
    shifts = (
        F.array_max(
            F.zip_with(name, f"chain.{name}", lambda now, was: F.abs(now - was))
        )
        for name in _BOUNDARY_COLUMNS
    )
    return symbols.withColumns(
        {"day": F.col("chain.day"), "entering": entering, "following": following}
    ).select(
        "symbol",
        *PARAMETERS,
        F.arrays_zip("day", *_BOUNDARY_COLUMNS).alias("edges"),
        F.greatest("moved", *shifts).alias("moved"),
    )


def _estimate_parameters(sums: Sequence, previous: Sequence, functions) -> list:
    """Parameters from the expected sums, and how far they moved: columns or arrays, with ``functions`` to match.

    A level is drawn towards its last value as if by one bar, to stay defined.
    """
    (
        seen,
        total,
        squares,
        turbulent,
        turbulent_total,
        steps,
        from_turbulent,
        enters,
        leaves,
    ) = sums
    was_calm, was_turbulent = previous[:2]
    calm_level = (total - turbulent_total + was_calm) / (seen - turbulent + 1)
    turbulent_level = (turbulent_total + was_turbulent) / (turbulent + 1)
    residue = (
        squares
        - calm_level * (2 * (total - turbulent_total) - calm_level * (seen - turbulent))
        - turbulent_level * (2 * turbulent_total - turbulent_level * turbulent)
    )
    improved = (
        functions.least(calm_level, turbulent_level),
        turbulent_level,
        residue / functions.greatest(seen, functions.lit(1.0)) + _MIN_VARIANCE,
        (enters + 1) / (steps - from_turbulent + _PRIOR_BARS),
        (leaves + 1) / (from_turbulent + _PRIOR_BARS),
    )
    # Levels are logarithms already, so all five changes are relative.
    pairs = list(zip(improved, previous, strict=True))
    changes = [now - was for now, was in pairs[:2]] + [
        functions.log(now / was) for now, was in pairs[2:]
    ]
    return [*improved, functions.greatest(*map(functions.abs, changes))]


def _build_observation_matrices(
    days: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices with a row per bar and a column per day, padded by at least one row.

    They say whether there is a bar, its level, and the factor by which that favours turbulence. The row after a day's
    last bar stands for the next day's first, and has the evidence of all later days.
    """
    calm_level, turbulent_level, variance = (
        days[name].to_numpy() for name in PARAMETERS[:3]
    )
    lengths = days["level"].map(len).to_numpy()
    is_bar = np.arange(lengths.max() + 1)[:, None] < lengths
    levels = np.full(is_bar.shape, np.nan)
    levels.T[is_bar.T] = np.concatenate(days["level"].to_numpy())
    log_ratio = (
        (turbulent_level - calm_level)
        * (levels - (turbulent_level + calm_level) / 2)
        / variance
    )
    evidence = np.exp(np.clip(np.nan_to_num(log_ratio), -30, 30))
    following = days["following"].to_numpy().clip(1e-13, 1 - 1e-13)
    evidence[lengths, np.arange(len(days))] = following / (1 - following)
    return is_bar, levels, evidence


def _build_transfer_matrices(
    days: pd.DataFrame, is_bar: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Per day, the relative chances of its bars and of each regime after them, given each regime at its first bar."""
    enter, leave = (days[name].to_numpy() for name in PARAMETERS[3:])
    steps = np.stack(
        np.broadcast_arrays(1 - enter, enter, evidence * leave, evidence * (1 - leave)),
        axis=-1,
    )
    steps = np.where(
        is_bar[..., None, None], steps.reshape(*is_bar.shape, 2, 2), np.eye(2)
    )
    while len(steps) > 1:
        paired = len(steps) // 2 * 2
        steps = np.concatenate([steps[:paired:2] @ steps[1:paired:2], steps[paired:]])
        steps /= steps.sum(axis=(2, 3), keepdims=True)
    return steps.reshape(len(days), 4)


def _forward_backward(
    days: pd.DataFrame, evidence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities that each bar is turbulent, and that both it and the next are."""
    enter, leave = (days[name].to_numpy() for name in PARAMETERS[3:])
    predicted, filtered = np.empty((2, *evidence.shape))
    belief = days["entering"].to_numpy()
    for bar, ratio in enumerate(evidence):
        predicted[bar] = belief
        filtered[bar] = belief * ratio / (belief * ratio + 1 - belief)
        belief = enter + filtered[bar] * (1 - leave - enter)

    turbulent = filtered.copy()
    twice = np.zeros_like(filtered)
    for bar in range(len(evidence) - 2, -1, -1):
        twice[bar] = (
            filtered[bar] * (1 - leave) * turbulent[bar + 1] / predicted[bar + 1]
        )
        turbulent[bar] = twice[bar] + filtered[bar] * leave * (
            1 - turbulent[bar + 1]
        ) / (1 - predicted[bar + 1])
    return np.clip(turbulent, 0, 1), twice


def _iter_slices(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for first in range(0, len(frame), _DAYS_PER_MATRIX):
            yield frame.iloc[first : first + _DAYS_PER_MATRIX]


def _compute_sufficient_stats(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for days in _iter_slices(frames):
        is_bar, levels, evidence = _build_observation_matrices(days)
        turbulent, twice = _forward_backward(days, evidence)
        seen = ~np.isnan(levels)
        levels = np.nan_to_num(levels)
        has_next = is_bar[:-1]
        terms = (
            seen,
            levels,
            levels**2,
            turbulent * seen,
            turbulent * levels,
            has_next,
            turbulent[:-1] * has_next,
            (turbulent[1:] - twice[:-1]) * has_next,
            (turbulent[:-1] - twice[:-1]) * has_next,
        )
        sums = {
            name: term.sum(axis=0, dtype=float)
            for name, term in zip(_SUFFICIENT_STATS, terms, strict=True)
        }
        transfer = pd.Series(
            list(_build_transfer_matrices(days, is_bar, evidence)), index=days.index
        )
        yield days[["symbol", "day", *PARAMETERS, *_BOUNDARY_COLUMNS]].assign(
            **sums, transfer=transfer
        )


def _label_regimes(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for days in _iter_slices(frames):
        is_bar, _, evidence = _build_observation_matrices(days)
        turbulent, _ = _forward_backward(days, evidence)
        per_day = [
            probabilities[exists]
            for probabilities, exists in zip(turbulent.T, is_bar.T, strict=True)
        ]
        kept = days[["symbol", "enter_probability", "leave_probability", "start"]]
        yield kept.assign(turbulent=pd.Series(per_day, index=days.index, dtype=object))
