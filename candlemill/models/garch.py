"""A GARCH(1,1) model per ticker, fitted by maximum likelihood.

Spark builds each ticker's daily return series, whose length is bounded by the calendar, and distributes the tickers
across tasks. Each task runs a vectorised fit on matrices with one row per day and one column per ticker. Squared
returns are normalised by their mean, so every variance starts at 1. The three rows of ``params`` are omega (on that
scale), alpha and beta.
"""

import logging
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.arrays import to_padded_matrix, iter_chunks
from candlemill.operators.daily import build_return_series

logger = logging.getLogger(__name__)

# The optimiser starts from the best stationary combination of these values.
START_ALPHAS = (0, 0.05, 0.1, 0.2)
START_BETAS = (0, 0.5, 0.7, 0.85)

MIN_OMEGA = 1e-6
MAX_PERSISTENCE = 0.9999
MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 1e-3

_SCHEMA = (
    "ticker string, return_count bigint, omega double, alpha double, beta double, "
    "log_likelihood double, next_volatility double"
)


def fit_garch(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each ticker's fitted parameters, log-likelihood and next-day volatility.

    Tickers with fewer than ``min_returns`` daily returns, or only zero returns, are skipped.
    """
    series = build_return_series(bars, min_returns).filter(
        "array_min(returns) != 0 OR array_max(returns) != 0"
    )
    return series.drop("days").mapInArrow(_fit_tickers, _SCHEMA)


def _fit_tickers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        returns, mask = (
            np.ascontiguousarray(matrix.T)
            for matrix in to_padded_matrix(chunk["returns"])
        )
        counts = mask.sum(axis=0)
        mean_square = (returns**2).sum(axis=0) / counts
        sq_returns = returns**2 / mean_square
        params, log_likelihood = _maximise_likelihood(sq_returns, mask)
        next_variance = _conditional_variances(params, sq_returns)[
            counts, np.arange(len(counts))
        ]
        yield pa.record_batch(
            {
                "ticker": chunk["ticker"],
                "return_count": counts,
                "omega": params[0] * mean_square,
                "alpha": params[1],
                "beta": params[2],
                "log_likelihood": log_likelihood
                - counts * np.log(2 * np.pi * mean_square) / 2,
                "next_volatility": np.sqrt(next_variance * mean_square),
            }
        )


def _maximise_likelihood(
    sq_returns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run damped Fisher scoring from the best starting point, accepting only steps that increase the likelihood."""
    starts = np.array(
        [(1 - a - b, a, b) for a, b in product(START_ALPHAS, START_BETAS) if a + b < 1]
    )
    scores = np.array([_log_likelihood(start, sq_returns, mask) for start in starts])
    params = starts[scores.argmax(axis=0)].T.copy()
    log_likelihood = scores.max(axis=0)
    damping = np.full(len(log_likelihood), 1e-3)
    active = np.arange(len(log_likelihood))
    for _ in range(MAX_ITERATIONS):
        active_data = sq_returns.take(active, axis=1), mask.take(active, axis=1)
        candidate = _fisher_scoring_step(
            params[:, active], *active_data, damping[active]
        )
        gain = _log_likelihood(candidate, *active_data) - log_likelihood[active]
        improved = gain > 0
        params[:, active[improved]] = candidate[:, improved]
        log_likelihood[active[improved]] += gain[improved]
        damping[active] *= np.where(improved, 0.3, 10)
        if not len(active := active[np.abs(gain) > CONVERGENCE_TOLERANCE]):
            break
    else:
        logger.warning(
            "The fits of %d tickers had not settled after %d steps.",
            len(active),
            MAX_ITERATIONS,
        )
    return params, log_likelihood


def _fisher_scoring_step(
    params: np.ndarray, sq_returns: np.ndarray, mask: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Return the next candidate parameters. Parameters with an active lower-bound constraint are held fixed."""
    variances = _conditional_variances(params, sq_returns)[:-1]
    jacobian = _accumulate_with_decay(
        np.stack([np.ones_like(sq_returns), sq_returns, variances], axis=1),
        params[2],
        0.0,
    )[:-1]
    jacobian *= (mask / variances)[:, None]
    score = np.einsum("tpn,tn->np", jacobian, sq_returns / variances - 1)
    lower_bounds = np.array([[MIN_OMEGA], [0], [0]])
    free = (params > lower_bounds).T | (score > 0)
    information = (
        np.einsum("tpn,tqn->npq", jacobian, jacobian)
        * free[:, :, None]
        * free[:, None, :]
    )
    information += np.eye(3) * (information * (damping[:, None, None] + 1e-9) + 1e-9)
    candidate = np.maximum(
        params + np.linalg.solve(information, (score * free)[..., None])[..., 0].T,
        lower_bounds,
    )
    candidate[1:] /= np.maximum((candidate[1] + candidate[2]) / MAX_PERSISTENCE, 1)
    return candidate


def _log_likelihood(
    params: np.ndarray, sq_returns: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    variances = _conditional_variances(params, sq_returns)[:-1]
    return -((np.log(variances) + sq_returns / variances) * mask).sum(axis=0) / 2


def _conditional_variances(params: np.ndarray, sq_returns: np.ndarray) -> np.ndarray:
    return _accumulate_with_decay(params[0] + params[1] * sq_returns, params[2], 1.0)


def _accumulate_with_decay(
    inputs: np.ndarray, decay: np.ndarray, initial: float
) -> np.ndarray:
    """Evaluate the recurrence ``values[t + 1] = inputs[t] + decay * values[t]``, with ``values[0] = initial``."""
    values = np.concatenate([np.full_like(inputs[:1], initial), inputs])
    for previous, current in zip(values, values[1:]):
        current += decay * previous
    return values
