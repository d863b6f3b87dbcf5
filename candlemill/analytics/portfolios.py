"""Portfolio construction across all tickers: a weekly momentum backtest and risk parity weights."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.correlation import build_return_vectors
from candlemill.functions.arrays import unpack_vectors
from candlemill.functions.relational import aggregate
from candlemill.operators.calendar import TradingCalendar
from candlemill.operators.daily import DAILY_WINDOW, get_daily_closes
from candlemill.operators.numbering import with_row_index
from candlemill.operators.similarity import sum_over_batches
from candlemill.sources.scratch import staged

MAX_ITERATIONS = 100
# Stop once the squared Newton decrement falls below this value; the weights are then accurate to about nine digits.
CONVERGENCE_TOLERANCE = 1e-10


def build_momentum_portfolios(
    bars: DataFrame,
    calendar: TradingCalendar,
    lookback: int = 10,
    num_portfolios: int = 5,
) -> DataFrame:
    """Backtest ``num_portfolios`` quantile portfolios, ranking tickers by their return over ``lookback`` daily closes.

    Portfolio 1 has the lowest momentum. Portfolios are equal-weighted and rebalanced on each week's last trading day;
    a ticker that stops trading is valued at its last close. ``turnover`` is the fraction of new constituents, and
    ``growth`` is the compounded return.
    """
    week_ends = calendar.week_ends(
        bars.selectExpr("CAST(max(date) AS date)").first()[0] or date.min
    )
    closes = get_daily_closes(bars).selectExpr(
        "*",
        f"{week_ends.count_before('bar_day')} AS week",
        f"close / lag(close, {lookback}) OVER ({DAILY_WINDOW}) AS momentum",
    )
    weekly_closes = closes.selectExpr(
        "*", f"lead(week) OVER ({DAILY_WINDOW}) <=> week AS is_followed"
    ).filter("NOT is_followed")
    exit_price = f"IF(lead(week) OVER ({DAILY_WINDOW}) = week + 1, lead(close) OVER ({DAILY_WINDOW}), close)"
    forward_returns = weekly_closes.selectExpr(
        "ticker", "bar_day", "week", "momentum", f"{exit_price} / close - 1 AS gain"
    )
    constituents = forward_returns.filter(
        f"momentum IS NOT NULL AND week < {len(week_ends.days) - 1} AND {week_ends.is_open('bar_day')}"
    )

    # Rank with a global row index to avoid shuffling an entire week to a single task.
    ranked = with_row_index(constituents, ["week", "momentum", "ticker"], "place")
    week_sizes = aggregate(
        ranked, ["week"], "min(place) AS first_place", "count(*) AS size"
    )
    assignments = ranked.join(F.broadcast(week_sizes), "week").selectExpr(
        "*", f"int({num_portfolios} * (place - first_place) DIV size) + 1 AS portfolio"
    )
    retained_expr = f"lag(week) OVER ({DAILY_WINDOW}) <=> week - 1 AND lag(portfolio) OVER ({DAILY_WINDOW}) = portfolio AS stays"
    portfolio_stats = aggregate(
        assignments.selectExpr("*", retained_expr),
        ["bar_day AS rebalance_day", "portfolio"],
        "count(*) AS ticker_count",
        "avg(gain) AS period_return",
        "count_if(NOT stays) / count(*) AS turnover",
    )
    growth_expr = "exp(sum(log1p(period_return)) OVER (PARTITION BY portfolio ORDER BY rebalance_day)) AS growth"
    return portfolio_stats.selectExpr("*", growth_expr)


def compute_risk_parity_weights(bars: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """Compute long-only weights that give every eligible ticker an equal risk contribution.

    Off-diagonal covariances are scaled by ``1 - shrinkage``, which makes the solution unique. With the unit return
    vectors as the rows of Z, and y as weight times volatility, tickers are coupled only through the exposure Z'y, which
    has one entry per day. For a fixed exposure, each y solves an independent quadratic. Newton's method therefore solves
    for the exposure with one pass over the tickers per iteration, without materialising the full covariance matrix.
    """
    if not 0 < shrinkage < 1:
        raise ValueError("The shrinkage lies strictly between 0 and 1.")
    vectors = staged(build_return_vectors(bars)[0])
    exposure = _solve_exposure(vectors, shrinkage)

    @F.arrow_udf("double")
    def compute_scaled_weights(packed_vectors: pa.Array) -> pa.Array:
        return pa.array(
            _solve_raw_weights(
                (1 - shrinkage) * unpack_vectors(packed_vectors) @ exposure, shrinkage
            )
        )

    unnormalised = staged(
        vectors.select(
            "id",
            "deviation",
            (compute_scaled_weights("vector") / F.col("deviation")).alias("weight"),
        )
    )
    ticker_count, total_weight = unnormalised.selectExpr(
        "count(*)", "coalesce(sum(weight), 1)"
    ).first()
    return unnormalised.selectExpr(
        "id AS ticker",
        f"weight / {total_weight}D AS weight",
        "deviation AS volatility",
        f"{math.sqrt(ticker_count) / total_weight}D AS portfolio_volatility",
    )


def _solve_raw_weights(projections: np.ndarray, shrinkage: float) -> np.ndarray:
    """Solve ``y * (projection + shrinkage * y) = 1`` for positive y, avoiding catastrophic cancellation."""
    stable_term = np.abs(projections) + np.sqrt(projections**2 + 4 * shrinkage)
    return np.where(projections > 0, 2 / stable_term, stable_term / (2 * shrinkage))


def _solve_exposure(vectors: DataFrame, shrinkage: float) -> np.ndarray:
    """Minimise the convex objective with gradient ``exposure - Z'y`` using Newton's method with step halving."""
    scale = 1 - shrinkage
    *vector_sum, count = sum_over_batches(
        vectors,
        lambda chunk: np.append(
            unpack_vectors(chunk["vector"]).sum(axis=0), len(chunk)
        ),
    )
    if not count:
        return np.zeros(0)
    num_days = len(vector_sum)

    def evaluate_objective(
        exposure: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        def compute_partial_sums(chunk: pa.RecordBatch) -> np.ndarray:
            matrix = unpack_vectors(chunk["vector"])
            y = _solve_raw_weights(scale * matrix @ exposure, shrinkage)
            hessian_term = (matrix.T * (scale * y**2 / (1 + shrinkage * y**2))) @ matrix
            return np.concatenate(
                [
                    [(shrinkage * y**2 / 2 + np.log(y)).sum() / scale],
                    y @ matrix,
                    hessian_term.ravel(),
                ]
            )

        objective_sum, implied_exposure, hessian_sum = np.split(
            sum_over_batches(vectors, compute_partial_sums), [1, 1 + num_days]
        )
        return (
            objective_sum[0] + exposure @ exposure / 2,
            exposure - implied_exposure,
            np.eye(num_days) + hessian_sum.reshape(num_days, num_days),
        )

    exposure = np.array(vector_sum) * math.sqrt(
        count / (scale * np.dot(vector_sum, vector_sum) + shrinkage * count)
    )
    step = np.zeros(num_days)
    best_objective = math.inf
    for _ in range(MAX_ITERATIONS):
        objective, gradient, hessian = evaluate_objective(exposure + step)
        if objective > best_objective + 1e-12 * count:
            step /= 2
            continue
        exposure, best_objective, step = (
            exposure + step,
            objective,
            -np.linalg.solve(hessian, gradient),
        )
        if -gradient @ step < CONVERGENCE_TOLERANCE:
            return exposure + step
    raise RuntimeError(f"The weights had not settled after {MAX_ITERATIONS} passes.")
