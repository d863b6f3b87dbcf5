"""Least-squares and logistic regression for a small number of features.

With so few features, a Newton step needs only about a dozen sums, computed in a single aggregation. Least squares
takes one step and a logistic fit about three, whereas a general solver scans the data about a dozen times. The
fitted model is a SQL expression, so scoring is a plain projection.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from candlemill.sources.scratch import staged, staging_scope

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 25
# Newton's method stops once a step's expected decrease in mean log loss is below this value.
CONVERGENCE_TOLERANCE = 1e-6


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> str | None:
    """Fit a linear model of ``target`` with an intercept and return its SQL expression, or None for empty input."""
    step, loss_decrease = _newton_step(
        _select_features_and_target(df, features, target),
        len(features),
        residual="y",
        weight="1D",
    )
    return None if loss_decrease is None else _linear_predictor_expr(step, features)


def fit_logistic_regression(df: DataFrame, features: Sequence[str], target: str) -> str:
    """Fit an unpenalised logistic regression and return a SQL expression for the probability that ``target`` is true.

    The probability is 0.5 if there is no training data.
    """
    feature_columns = [f"x{i + 1}" for i in range(len(features))]
    weights = np.zeros(len(features) + 1)
    with staging_scope(df.sparkSession):
        examples = staged(_select_features_and_target(df, features, target))
        for _ in range(MAX_ITERATIONS):
            scored = examples.selectExpr(
                "*", f"{_probability_expr(weights, feature_columns)} AS p"
            )
            step, loss_decrease = _newton_step(
                scored, len(features), residual="y - p", weight="p * (1 - p)"
            )
            weights += step
            if loss_decrease is None or loss_decrease < CONVERGENCE_TOLERANCE:
                break
        else:
            logger.warning(
                "The logistic fit had not settled after %d steps.", MAX_ITERATIONS
            )
    return _probability_expr(weights, features)


def _select_features_and_target(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    columns = (f"{feature} AS x{i}" for i, feature in enumerate(["1D", *features]))
    return df.selectExpr(*columns, f"double({target}) AS y")


def _newton_step(
    examples: DataFrame, num_features: int, residual: str, weight: str
) -> tuple[np.ndarray, float | None]:
    """Return the step and its expected decrease in mean loss. Collinear features get the minimum-norm solution."""
    size = num_features + 1
    upper = np.triu_indices(size)
    means = examples.selectExpr(
        *(f"avg(({residual}) * x{i})" for i in range(size)),
        *(f"avg({weight} * x{i} * x{j})" for i, j in zip(*upper)),
    ).first()
    if means[0] is None:
        return np.zeros(size), None
    gradient = np.array(means[:size])
    hessian = np.zeros((size, size))
    hessian[upper] = hessian.T[upper] = means[size:]
    step = np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
    return step, float(step @ gradient) / 2


def _linear_predictor_expr(weights: np.ndarray, features: Sequence[str]) -> str:
    return f"({' + '.join(f'{weight}D * ({feature})' for weight, feature in zip(weights, ['1', *features]))})"


def _probability_expr(weights: np.ndarray, features: Sequence[str]) -> str:
    return f"1 / (1 + exp(-{_linear_predictor_expr(weights, features)}))"
