"""Daily cross-sectional analytics across all tickers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate, top_n_per_group
from candlemill.operators.daily import get_daily_returns
from candlemill.sources.scratch import staged


def find_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each day."""
    movers = (
        get_daily_returns(bars)
        .filter("day_return != 0")
        .selectExpr("*", "IF(day_return > 0, 'gainer', 'loser') AS side")
    )
    ranked = top_n_per_group(
        movers, ["bar_day", "side"], "abs(day_return) DESC, ticker", top_n
    )
    return ranked.selectExpr(
        "bar_day", "side", "place", "ticker", "close", "day_return"
    )


def compute_equal_weighted_index(bars: DataFrame, base_level: float = 100) -> DataFrame:
    """Compute daily market breadth and an equal-weighted index.

    The cumulative product uses an unpartitioned window, which holds only one row per calendar day.
    """
    daily_stats = aggregate(
        get_daily_returns(bars),
        ["bar_day"],
        "count(*) AS ticker_count",
        "count_if(day_return > 0) AS advancers",
        "count_if(day_return < 0) AS decliners",
        "avg(day_return) AS mean_return",
    )
    return daily_stats.withColumn(
        "index_level",
        base_level
        * F.product(F.expr("1 + mean_return")).over(Window.orderBy("bar_day")),
    )


def compute_betas(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each ticker's OLS beta, alpha and correlation against the equal-weighted market return."""
    returns = staged(get_daily_returns(bars).drop("close"))
    market_returns = aggregate(returns, ["bar_day"], "avg(day_return) AS market_return")
    # Market returns have one row per calendar day, so they are small enough to broadcast.
    moments = aggregate(
        returns.join(F.broadcast(market_returns), "bar_day"),
        ["ticker"],
        "count(*) AS return_count",
        "avg(day_return) AS own_mean",
        "avg(market_return) AS market_mean",
        "covar_pop(day_return, market_return) AS covariance",
        "IF(min(day_return) < max(day_return), var_pop(day_return), NULL) AS own_variance",
        "IF(min(market_return) < max(market_return), var_pop(market_return), NULL) AS market_variance",
    )
    return moments.filter(f"return_count >= {min_returns}").selectExpr(
        "ticker",
        "return_count",
        "try_divide(covariance, market_variance) AS beta",
        "own_mean - try_divide(covariance, market_variance) * market_mean AS alpha",
        "try_divide(covariance, sqrt(own_variance * market_variance)) AS correlation",
    )
