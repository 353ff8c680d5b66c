"""The growth model: a weighted regression over every origin and horizon of every series.

It predicts the log ratio of the case rate over the horizon to the rate in the last week. Each
feature is crossed with a few basis functions of the horizon. An origin's contribution to the normal
equations can therefore be computed from a single row, without exploding by horizon for training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from epitally.plans.forecast.baselines import HORIZON_DAYS
from epitally.plans.forecast.features import FEATURES, PRIOR_CASES
from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)

MODEL_SCHEMA = "held_out_days int, feature string, horizon_term string, weight double"

_INPUTS = ("1D", *FEATURES)
_HORIZON_TERMS = ("1", "horizon / 7", "1 / horizon")
_HORIZONS = np.arange(1, HORIZON_DAYS + 1)
_TERM_VALUES = np.array([np.ones(HORIZON_DAYS), _HORIZONS / 7, 1 / _HORIZONS])
_LOG_GROWTH_LIMIT = 2
_REGULARIZATION = 1e-5


@dataclass(frozen=True)
class GrowthModel:
    """Regression weights per horizon term and input, fitted without the last ``held_out_days``."""

    held_out_days: int
    weights: np.ndarray

    def rows(self) -> list[tuple]:
        """Serialize the model to rows matching :data:`MODEL_SCHEMA`."""
        return [
            (
                self.held_out_days,
                _INPUTS[input_index],
                _HORIZON_TERMS[term_index],
                float(weight),
            )
            for (term_index, input_index), weight in np.ndenumerate(self.weights)
        ]

    def predict(self, origins: DataFrame) -> DataFrame:
        """Predict ``gain``, the increase over ``level``, with one row per origin and horizon."""
        effects = {
            f"effect_{term_index}": expr(
                " + ".join(
                    f"{weight}D * ({feature})"
                    for weight, feature in zip(term_weights, _INPUTS, strict=True)
                )
            )
            for term_index, term_weights in enumerate(self.weights)
        }
        log_growth_sql = " + ".join(
            f"effect_{i} * ({term})" for i, term in enumerate(_HORIZON_TERMS)
        )
        weekly_rate_sql = f"(week + {PRIOR_CASES}) * exp(least({log_growth_sql}, {_LOG_GROWTH_LIMIT})) - {PRIOR_CASES}"
        return (
            origins.withColumns(effects)
            .selectExpr("*", f"explode(sequence(1, {HORIZON_DAYS})) AS horizon")
            .selectExpr(
                "*",
                f"greatest({weekly_rate_sql}, 0) * horizon / 7 AS gain",
                "get(future, horizon - 1) AS actual_total",
                "origin_total + horizon / 7 * IF(week_cases < 0, 0, week_cases) AS baseline_total",
            )
        )


def fit_growth_models(
    origins: DataFrame, held_out_days: Sequence[int]
) -> list[GrowthModel]:
    """Fit one model per holdout length in ``held_out_days``, in a single pass over the data."""
    num_coefficients = len(_HORIZON_TERMS) * len(_INPUTS)
    shape = (len(held_out_days), num_coefficients, num_coefficients + 1)

    def sum_partition_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            sums += [_build_normal_equations(batch, days) for days in held_out_days]
        yield pa.record_batch(
            {"entry": np.arange(sums.size), "value": sums.reshape(-1)}
        )

    examples = origins.filter("has_history").selectExpr(
        f"array({', '.join(_INPUTS)}) AS inputs", "future", "level", "week", "age"
    )
    partial_sums = examples.mapInArrow(
        sum_partition_equations, "entry bigint, value double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("value")).toArrow()
    systems = np.zeros(shape)
    systems.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return list(map(GrowthModel, held_out_days, map(_solve_ridge, systems)))


def _build_normal_equations(batch: pa.RecordBatch, held_out_days: int) -> np.ndarray:
    inputs = batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
    level, week, age = (
        batch[name].to_numpy()[:, None] for name in ("level", "week", "age")
    )
    future_totals = np.full((len(batch), HORIZON_DAYS), np.nan)
    future_totals[_HORIZONS <= age] = (
        batch["future"].flatten().to_numpy(zero_copy_only=False)
    )
    training_mask = ~np.isnan(future_totals) & (age - _HORIZONS >= held_out_days)

    weekly_rate = (
        np.maximum(np.where(training_mask, future_totals - level, 0), 0) * 7 / _HORIZONS
    )
    labels = np.clip(
        np.log((weekly_rate + PRIOR_CASES) / (week + PRIOR_CASES)),
        -_LOG_GROWTH_LIMIT,
        _LOG_GROWTH_LIMIT,
    )
    # Downweight low case counts and short horizons, where the rate is mostly noise.
    sample_weights = training_mask * np.sqrt(week + 1) * _HORIZONS / 7

    def compute_gram_block(term_products: np.ndarray) -> np.ndarray:
        return (inputs * (sample_weights @ term_products)[:, None]).T @ inputs

    gram = np.block(
        [
            [compute_gram_block(row_term * col_term) for col_term in _TERM_VALUES]
            for row_term in _TERM_VALUES
        ]
    )
    moments = _TERM_VALUES @ (sample_weights * labels).T @ inputs
    return np.column_stack([gram, moments.reshape(-1)])


def _solve_ridge(system: np.ndarray) -> np.ndarray:
    """Solve the normal equations with ridge regularization.

    With no training data, all weights are 0 and the model predicts an unchanged case rate.
    """
    penalty = _REGULARIZATION * (system[0, 0] + 1) * np.eye(len(system))
    return np.linalg.solve(system[:, :-1] + penalty, system[:, -1]).reshape(
        len(_HORIZON_TERMS), -1
    )
