"""Regressions not available in MLlib, solved on the driver from a few aggregates per coefficient."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.statistics import LineFit, has_variance

_COLLINEARITY_TOLERANCE = 1e-11
_HUBER_TOLERANCE = 1e-11
_HUBER_MAX_PASSES = 500


def fit_within_group_slopes(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], label_col: str
) -> tuple[int, list[float] | None]:
    """Fit least squares with one intercept per group and return the row count and slopes.

    Centring within groups eliminates the intercepts, so one aggregation handles any number of
    groups. The slopes are None if there is no unique solution.
    """
    column_pairs = list(product(feature_cols, [*feature_cols, label_col]))
    group_moments_df = df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        *(
            F.when(
                has_variance(F.col(a)) & has_variance(F.col(b)),
                F.covar_pop(a, b) * F.count("*"),
            )
            .otherwise(0.0)
            .alias(f"moment_{i}")
            for i, (a, b) in enumerate(column_pairs)
        ),
    )
    n_rows, *sums = group_moments_df.agg(
        *map(F.sum, group_moments_df.columns[1:])
    ).first()
    if not n_rows:
        return 0, None
    moments = np.array(sums).reshape(len(feature_cols), -1)
    scale = np.sqrt(np.diag(moments))
    if not scale.all():
        return n_rows, None
    correlations = moments[:, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return n_rows, None
    return (
        n_rows,
        (np.linalg.solve(correlations, moments[:, -1] / scale) / scale).tolist(),
    )


def fit_period_effects(
    observations_df: DataFrame,
    unit_col: str,
    period_col: str,
    value_col: str,
    base: int,
) -> dict[int, tuple[int, float | None]]:
    """Fit ``value = unit effect + period effect`` by least squares, with a zero effect at ``base``.

    Each (unit, period) pair must be unique. The result maps each period to its unit count and its
    effect, which is None if the period is not connected to the base period through shared units.
    Subtracting each unit's mean eliminates the unit fixed effects, leaving one equation per period.
    """
    unit_window = Window.partitionBy(unit_col)
    pattern_stats_df = (
        observations_df.select(
            period_col,
            F.sort_array(F.collect_list(period_col).over(unit_window)).alias("periods"),
            (F.col(value_col) - F.avg(value_col).over(unit_window)).alias("centred"),
        )
        .groupBy(period_col, "periods")
        .agg(F.count("*").alias("units"), F.sum("centred").alias("centred"))
    )
    pair_stats = (
        pattern_stats_df.withColumn("other", F.explode("periods"))
        .groupBy(period_col, "other")
        .agg(
            F.sum("units"), F.sum(F.col("units") / F.size("periods")), F.sum("centred")
        )
        .collect()
    )
    period_index = {
        period: i for i, period in enumerate(sorted({row[0] for row in pair_stats}))
    }
    counts = np.zeros(len(period_index), dtype=np.int64)
    totals = np.zeros(len(period_index))
    adjacency = np.zeros((len(period_index), len(period_index)))
    for period_a, period_b, n_units, weight, centred_sum in pair_stats:
        adjacency[period_index[period_a], period_index[period_b]] = weight
        if period_a == period_b:
            counts[period_index[period_a]], totals[period_index[period_a]] = (
                n_units,
                centred_sum,
            )

    effects: dict[int, float] = {}
    if base in period_index:
        free_indices = sorted(
            _find_reachable_nodes(adjacency, period_index[base]) - {period_index[base]}
        )
        solution = np.linalg.solve(
            (np.diag(counts) - adjacency)[np.ix_(free_indices, free_indices)],
            totals[free_indices],
        )
        effects = {
            period_index[base]: 0.0,
            **dict(zip(free_indices, solution.tolist())),
        }
    return {
        period: (int(counts[i]), effects.get(i)) for period, i in period_index.items()
    }


def _find_reachable_nodes(adjacency: np.ndarray, start: int) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = (
            set(np.flatnonzero(adjacency[sorted(frontier)].any(axis=0)).tolist())
            - visited
        )
    return visited


@dataclass(frozen=True)
class HuberLine:
    """A Huber regression result. Only ``n_points`` is set with fewer than two distinct x values."""

    n_points: int
    slope: float | None = None
    intercept: float | None = None
    mean_loss: float | None = None


def fit_huber_line(
    points_df: DataFrame, x_col: str, y_col: str, threshold: float
) -> HuberLine:
    """Fit the line that minimises the Huber loss at a fixed threshold.

    MLlib's Huber regression also fits a scale, which shifts the threshold. With a fixed threshold
    the loss is piecewise quadratic, so Newton's method converges in a few passes. If a Newton step
    overshoots, the solver falls back to a reweighted least-squares step, which always reduces the
    loss. ``points_df`` is scanned once per pass, so it should be cheap to read.
    """
    ols_fit = LineFit(F.col(x_col), F.col(y_col))
    n_points, slope, x_mean, x_stddev, centred_intercept = points_df.agg(
        F.count("*"), ols_fit.slope, F.avg(x_col), F.stddev_pop(x_col), F.avg(y_col)
    ).first()
    if slope is None:
        return HuberLine(n_points)

    scaled_df = points_df.select(
        ((F.col(x_col) - x_mean) / x_stddev).alias("x"), F.col(y_col).alias("y")
    )
    state = _compute_huber_state(
        scaled_df, np.array([centred_intercept, slope * x_stddev]), threshold
    )
    for _ in range(_HUBER_MAX_PASSES):
        if np.abs(state.descent).max() < _HUBER_TOLERANCE:
            centred_intercept = float(state.line[0])
            slope = float(state.line[1] / x_stddev)
            return HuberLine(
                n_points, slope, centred_intercept - slope * x_mean, state.loss
            )
        state = _take_huber_step(scaled_df, state, threshold)
    raise ArithmeticError(
        f"the robust fit did not settle in {_HUBER_MAX_PASSES} passes"
    )


@dataclass(frozen=True)
class _HuberState:
    line: np.ndarray
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    reweighted: np.ndarray


def _take_huber_step(
    points_df: DataFrame, state: _HuberState, threshold: float
) -> _HuberState:
    """Take a Newton step, damping it towards reweighted least squares if the loss increases."""
    for damping in (1e-9, 1e-3, 3e-2, 1.0):
        damped_hessian = (1 - damping) * state.curvature + damping * state.reweighted
        trial = _compute_huber_state(
            points_df,
            state.line + np.linalg.solve(damped_hessian, state.descent),
            threshold,
        )
        if trial.loss <= state.loss + _HUBER_TOLERANCE * state.loss:
            break
    return trial


def _compute_huber_state(
    points_df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _HuberState:
    x = F.col("x")
    residual = F.col("y") - float(coefficients[0]) - float(coefficients[1]) * x
    is_inlier = F.abs(residual) <= threshold
    huber_weight = F.when(is_inlier, 1.0).otherwise(threshold / F.abs(residual))
    clipped_residual = huber_weight * residual

    def weighted_moments(weight: Column) -> Column:
        return F.array(
            F.avg(weight), F.avg(weight * x), F.avg(weight * x), F.avg(weight * x * x)
        )

    loss, negative_gradient, hessian, reweighted_hessian = points_df.agg(
        F.avg(clipped_residual * (residual - clipped_residual / 2)),
        F.array(F.avg(clipped_residual), F.avg(clipped_residual * x)),
        weighted_moments(is_inlier.cast("double")),
        weighted_moments(huber_weight),
    ).first()
    return _HuberState(
        coefficients,
        loss,
        np.array(negative_gradient),
        np.reshape(hessian, (2, 2)),
        np.reshape(reweighted_hessian, (2, 2)),
    )
