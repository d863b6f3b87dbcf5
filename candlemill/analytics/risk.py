"""Volatility and downside risk metrics per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.bars import is_finite
from candlemill.functions.frames import stddev_of, frame_columns, mean_of
from candlemill.functions.relational import aggregate
from candlemill.operators.daily import (
    DAILY_WINDOW,
    get_daily_closes,
    get_daily_returns,
    with_daily_returns,
)
from candlemill.operators.metrics import SHORT_FRAME, plan_ticker_series, with_returns
from candlemill.operators.numbering import with_row_index
from candlemill.operators.recurrence import with_exponential_averages
from candlemill.operators.series import SegmentedSeries

ALERT_VOLATILITY = 0.05
# Number of preceding bars an alert needs to compare the current and previous window frames.
ALERT_LOOKBACK_BARS = SHORT_FRAME + 1
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_calendar_metrics(
    bars: DataFrame, window_sizes: tuple[int, ...] = (7, 10)
) -> DataFrame:
    """Compute the rolling mean and volatility of daily returns for each window size, in calendar days.

    With one row per day, an n-day window fits within the last n rows; rows outside the window are masked as null.
    """
    series = SegmentedSeries(("ticker",), "bar_day")
    max_window_size = max(window_sizes)
    rows = with_daily_returns(get_daily_closes(bars)).selectExpr(
        "*",
        *series.lagged("day_return", max_window_size),
        *series.lagged("bar_day", max_window_size),
    )
    frames = {
        size: [
            f"IF(date_diff(bar_day, {day}) < {size}, {value}, NULL)"
            for day, value in zip(
                frame_columns("bar_day", size), frame_columns("day_return", size)
            )
        ]
        for size in window_sizes
    }
    return rows.selectExpr(
        "ticker",
        "bar_day",
        "day_return",
        *(
            f"{mean_of(values)} AS avg_return_{size}d"
            for size, values in frames.items()
        ),
        *(
            f"{stddev_of(values)} AS return_volatility_{size}d"
            for size, values in frames.items()
        ),
    )


def compute_ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted volatility over each ticker's full history, for every bar with a return."""
    series = plan_ticker_series(bars, lookback=1)
    returns = series.own(with_returns(series.split(bars), series)).filter(
        "daily_return IS NOT NULL"
    )
    squared_returns = returns.selectExpr(
        *series.partition,
        "date",
        "daily_return",
        "daily_return * daily_return AS square",
    )
    variances = with_exponential_averages(
        squared_returns, series, "square", {"variance": decay}
    )
    return variances.selectExpr(
        "ticker",
        "date AS bar_time",
        "daily_return",
        "sqrt(variance) AS ewma_volatility",
    )


def volatility_alerts(
    bars: DataFrame, threshold: float = ALERT_VOLATILITY
) -> DataFrame:
    """Return the bars where a ticker's 7-bar return volatility crosses above ``threshold``."""
    series = plan_ticker_series(bars, lookback=ALERT_LOOKBACK_BARS)
    rows = (
        with_returns(series.split(bars), series)
        .selectExpr("*", *series.lagged("daily_return", SHORT_FRAME))
        .selectExpr(
            "*",
            f"{stddev_of(frame_columns('daily_return', SHORT_FRAME))} AS return_volatility_7d",
        )
        .selectExpr(
            "*", f"{series.before('return_volatility_7d')} AS previous_volatility"
        )
    )
    crosses_threshold = f"return_volatility_7d > {threshold}D AND coalesce(previous_volatility <= {threshold}D, true)"
    alerts = series.own(rows).filter(crosses_threshold)
    return alerts.selectExpr(
        "ticker", "date AS bar_time", "return_volatility_7d", "previous_volatility"
    )


def compute_return_quantiles(bars: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate the tail quantiles and median of each ticker's finite returns, within a rank error of ``1 / accuracy``."""
    series = plan_ticker_series(bars, lookback=1)
    returns = series.own(with_returns(series.split(bars), series)).filter(
        is_finite("daily_return")
    )
    quantiles_expr = f"percentile_approx(daily_return, array{tuple(QUANTILES.values())}, {accuracy}) AS quantiles"
    return aggregate(
        returns, ["ticker"], "count(*) AS return_count", quantiles_expr
    ).selectExpr(
        "ticker",
        "return_count",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def rank_monthly_volatility(bars: DataFrame) -> DataFrame:
    """Compute each ticker's monthly return and volatility, with its volatility rank (``place``) and ``decile``.

    Each month contains all tickers, so ranks come from a distributed row index instead of a window partitioned by month.
    """
    monthly_stats = (
        get_daily_returns(bars)
        .groupBy("ticker", F.expr("trunc(bar_day, 'MONTH') AS month_start"))
        .agg(
            F.expr("count(*) AS return_count"),
            (F.product(F.expr("1 + day_return")) - 1).alias("month_return"),
            F.expr("stddev_samp(day_return) AS volatility"),
        )
        .filter("return_count >= 2")
    )
    rounded = monthly_stats.selectExpr("*", "round(volatility, 9) AS level")
    indexed = with_row_index(rounded, ["month_start", "level", "ticker"], "number")
    month_sizes = aggregate(
        indexed, ["month_start"], "min(number) AS first_number", "count(*) AS size"
    )
    return indexed.join(F.broadcast(month_sizes), "month_start").selectExpr(
        *monthly_stats.columns,
        "number - first_number + 1 AS place",
        "int(1 + 10 * (number - first_number) DIV size) AS decile",
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    expanding_window = f"{DAILY_WINDOW} ROWS UNBOUNDED PRECEDING"
    full_window = (
        f"{DAILY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    prior_peak_expr = f"max(close) OVER ({DAILY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_peak"
    drawdowns = (
        get_daily_closes(bars)
        .selectExpr("*", prior_peak_expr)
        .selectExpr("*", "close / greatest(close, earlier_peak) - 1 AS drawdown")
        .selectExpr(
            "*",
            f"max(IF(close <= earlier_peak, NULL, bar_day)) OVER ({expanding_window}) AS peak_day",
            f"min(drawdown) OVER ({full_window}) AS deepest",
        )
        .selectExpr(
            "*",
            f"min(IF(drawdown = deepest AND deepest < 0, bar_day, NULL)) OVER ({expanding_window}) AS trough_day",
        )
    )
    return aggregate(
        drawdowns,
        ["ticker"],
        "min(drawdown) AS max_drawdown",
        "min(IF(bar_day = trough_day, peak_day, NULL)) AS peak_day",
        "min(trough_day) AS trough_day",
        "min(IF(bar_day > trough_day AND close >= earlier_peak, bar_day, NULL)) AS recovery_day",
        "max_by(close, bar_day) / min_by(close, bar_day) - 1 AS total_return",
    )
