"""Logistic growth curve fitting, vectorized over batches of series within each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epitally.session import register_pickle_by_value
from epitally.sources.feeds import read_series

register_pickle_by_value(__name__)

# Eligibility thresholds for a series, and bounds on the fitted parameters.
MIN_POINTS = 28
MIN_TOTAL = 100
MAX_SIZE_MULTIPLE = 10
GROWTH_RATE_BOUNDS = (0.01, 1.0)
MAX_MIDPOINT_MULTIPLE = 2

FIT_SCHEMA = (
    "line_id bigint, points_used int, max_total double, "
    "final_size double, growth_rate double, midpoint_day double, fit_error double"
)

_GRID_RATES, _GRID_MIDPOINTS = 16, 61
_REFINEMENT_ITERATIONS = 12
_SERIES_PER_BATCH = 256


def growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's final size, growth rate and midpoint from a logistic fit."""
    return fit_growth_curves(read_series(spark, data_dir, "confirmed"))


def fit_growth_curves(series: DataFrame) -> DataFrame:
    """Fit ``final_size / (1 + exp(-growth_rate * (t - midpoint_day)))`` by least squares."""
    return series.select("line_id", "totals").mapInArrow(_fit_batches, FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_ids = batch["line_id"].to_numpy()
        totals = (
            batch["totals"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        is_observed = ~np.isnan(totals)
        totals = np.nan_to_num(totals)
        num_points = is_observed.sum(axis=1, dtype=np.int32)
        max_totals = totals.max(axis=1)
        eligible = np.flatnonzero(
            (num_points >= MIN_POINTS) & (max_totals >= MIN_TOTAL)
        )
        for start in range(0, len(eligible), _SERIES_PER_BATCH):
            rows = eligible[start : start + _SERIES_PER_BATCH]
            scaled = totals[rows] / max_totals[rows, None]
            weights = is_observed[rows].astype(float)
            params, sse = _refine_fit(_grid_search(scaled, weights), scaled, weights)
            yield pa.record_batch(
                {
                    "line_id": line_ids[rows],
                    "points_used": num_points[rows],
                    "max_total": max_totals[rows],
                    "final_size": params[:, 0] * max_totals[rows],
                    "growth_rate": params[:, 1],
                    "midpoint_day": params[:, 2],
                    "fit_error": np.sqrt(sse / num_points[rows]) * max_totals[rows],
                }
            )


def _sigmoid(rates: np.ndarray, midpoints: np.ndarray, num_days: int) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        0.5 * rates[:, None] * (np.arange(num_days) - midpoints[:, None])
    )


def _grid_search(scaled_totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Grid-search the rate and midpoint, solving for the size in closed form at each point."""
    num_days = scaled_totals.shape[1]
    grid = np.meshgrid(
        np.geomspace(*GROWTH_RATE_BOUNDS, _GRID_RATES),
        np.linspace(0, MAX_MIDPOINT_MULTIPLE * num_days, _GRID_MIDPOINTS),
    )
    rates, midpoints = (axis.ravel() for axis in grid)
    curves = _sigmoid(rates, midpoints, num_days)
    dot_products = scaled_totals @ curves.T
    squared_norms = weights @ (curves**2).T
    sizes = np.clip(
        dot_products / np.maximum(squared_norms, 1e-30), 0, MAX_SIZE_MULTIPLE
    )
    best = (sizes * (sizes * squared_norms - 2 * dot_products)).argmin(axis=1)
    return np.column_stack(
        [sizes[np.arange(len(best)), best], rates[best], midpoints[best]]
    )


def _refine_fit(
    params: np.ndarray, scaled_totals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run bounded Levenberg-Marquardt and return the parameters and sums of squared errors."""
    num_days = scaled_totals.shape[1]
    lower = np.array([0, GROWTH_RATE_BOUNDS[0], 0])
    upper = np.array(
        [MAX_SIZE_MULTIPLE, GROWTH_RATE_BOUNDS[1], MAX_MIDPOINT_MULTIPLE * num_days]
    )

    def evaluate_fit(candidate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        curve = _sigmoid(candidate[:, 1], candidate[:, 2], num_days) * weights
        return curve, scaled_totals - candidate[:, :1] * curve

    damping = np.full(len(params), 1e-3)
    curve, residuals = evaluate_fit(params)
    for _ in range(_REFINEMENT_ITERATIONS):
        size, rate, midpoint = params.T[:, :, None]
        slope = size * curve * (1 - curve)
        jacobian = np.stack(
            [curve, slope * (np.arange(num_days) - midpoint), -slope * rate], axis=1
        )
        neg_gradient = (jacobian @ residuals[:, :, None])[:, :, 0]
        is_free = np.where(neg_gradient > 0, params < upper, params > lower)
        hessian = (
            jacobian
            @ jacobian.transpose(0, 2, 1)
            * is_free[:, None]
            * is_free[:, :, None]
        )
        hessian += np.eye(3) * (hessian * damping[:, None, None] + 1e-20)
        step = np.linalg.solve(hessian, (neg_gradient * is_free)[:, :, None])[:, :, 0]
        trial = np.clip(params + step, lower, upper)
        trial_curve, trial_residuals = evaluate_fit(trial)
        improved = (trial_residuals**2).sum(axis=1) < (residuals**2).sum(axis=1)
        for current, new in (
            (params, trial),
            (curve, trial_curve),
            (residuals, trial_residuals),
        ):
            current[improved] = new[improved]
        damping *= np.where(improved, 0.3, 8)
    return params, (residuals**2).sum(axis=1)
