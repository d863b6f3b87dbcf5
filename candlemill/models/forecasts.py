"""Forecasts for bars at or after a cutoff. Training features and labels use only bars before the cutoff."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.analytics.quality import MIN_VOLATILITY
from candlemill.functions.bars import is_finite, time_literal
from candlemill.functions.frames import count_of, frame_columns, pooled_stddev_of
from candlemill.functions.relational import select_with_pushdown_barrier
from candlemill.models.linear import fit_least_squares, fit_logistic_regression
from candlemill.operators.metrics import (
    LONG_FRAME,
    LOOKBACK_BARS,
    split_bars_since,
    plan_ticker_series,
    with_measures,
)
from candlemill.operators.series import SegmentedSeries

# Number of 10-bar window frames pooled into the slow volatility.
SLOW_FRAMES = 6
FEATURE_CLIP = 3
MIN_PROBABILITY = 1e-6

_VOLATILITIES = ("return_volatility_7d", "return_volatility_10d", "slow_volatility")
_SIGNALS = ("daily_return", "avg_return_7d", "avg_return_10d")


def forecast_volatility(bars: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the volatility ``forecast`` for the next ten bars' returns, with the ``actual`` value if known.

    The model is linear in the log volatilities over the last 7, 10 and 60 bars. Without training data, the forecast
    falls back to the 60-bar volatility.
    """
    train, test = _split_examples(
        bars, cutoff, _build_volatility_examples, SLOW_FRAMES * LONG_FRAME, LONG_FRAME
    )
    fitted = fit_least_squares(
        train.filter("actual IS NOT NULL"),
        [f"ln({name})" for name in _VOLATILITIES],
        "ln(actual)",
    )
    forecast = f"exp({fitted})" if fitted else "slow_volatility"
    return test.selectExpr(
        "ticker", "date AS bar_time", "actual", f"{forecast} AS forecast"
    )


def forecast_direction(bars: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the ``up_probability`` of the next return, with the ``went_up`` label if known.

    The model is a logistic regression on the last return and the two mean returns, scaled by the volatility.
    """
    train, test = _split_examples(
        bars, cutoff, _build_direction_examples, LOOKBACK_BARS, 1
    )
    features = [
        _clip(f"{name} / return_volatility_10d", -FEATURE_CLIP, FEATURE_CLIP)
        for name in _SIGNALS
    ]
    fitted = fit_logistic_regression(
        train.filter("went_up IS NOT NULL"), features, "went_up"
    )
    probability = _clip(fitted, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return test.selectExpr(
        "ticker", "date AS bar_time", "went_up", f"{probability} AS up_probability"
    )


def _split_examples(
    bars: DataFrame,
    cutoff: datetime,
    build: Callable[[DataFrame, SegmentedSeries], DataFrame],
    lookback: int,
    lookahead: int,
) -> tuple[DataFrame, DataFrame]:
    """Build the training and test examples, split at ``cutoff``."""
    train_bars = bars.filter(f"date < {time_literal(cutoff)}")
    series = plan_ticker_series(train_bars, lookback=lookback, lookahead=lookahead)
    test_inputs = split_bars_since(
        bars, time_literal(cutoff), lookback=lookback, lookahead=lookahead
    )
    return build(series.split(train_bars), series), build(*test_inputs)


def _build_volatility_examples(rows: DataFrame, series: SegmentedSeries) -> DataFrame:
    stat_columns = ("return_count", "avg_return_10d", "return_volatility_10d")
    windowed = (
        with_measures(rows, series)
        .selectExpr(
            "*",
            f"{count_of(frame_columns('daily_return', LONG_FRAME))} AS return_count",
        )
        .selectExpr(
            "*",
            *(
                column
                for name in stat_columns
                for column in series.lagged(name, SLOW_FRAMES, stride=LONG_FRAME)
            ),
            f"{series.after('return_volatility_10d', LONG_FRAME)} AS outcome",
        )
    )
    examples = select_with_pushdown_barrier(
        series.own(windowed),
        "ticker",
        "date",
        "return_volatility_7d",
        "return_volatility_10d",
        f"{pooled_stddev_of(*(frame_columns(name, SLOW_FRAMES) for name in stat_columns))} AS slow_volatility",
        f"IF({_is_measurable('outcome')}, outcome, NULL) AS actual",
    )
    return examples.filter(" AND ".join(map(_is_measurable, _VOLATILITIES)))


def _build_direction_examples(rows: DataFrame, series: SegmentedSeries) -> DataFrame:
    label_expr = f"nanvl({series.after('daily_return')}, NULL) > 0 AS went_up"
    labelled = series.own(with_measures(rows, series).selectExpr("*", label_expr))
    examples = select_with_pushdown_barrier(
        labelled, "ticker", "date", *_SIGNALS, "return_volatility_10d", "went_up"
    )
    return examples.filter(
        f"{is_finite('daily_return')} AND {_is_measurable('return_volatility_10d')}"
    )


def _is_measurable(volatility: str) -> str:
    return f"({volatility} > {MIN_VOLATILITY}D AND {is_finite(volatility)})"


def _clip(value: str, low: float, high: float) -> str:
    return f"greatest({low}D, least({high}D, {value}))"
