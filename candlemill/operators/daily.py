"""Downsamples bars to one close and one return per ticker and calendar day.

Partial aggregation reduces intraday data before the shuffle. The result has at most 366 rows per ticker per year,
so downstream windows and arrays can safely span a ticker's full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.bars import is_finite, simple_return
from candlemill.functions.relational import aggregate

DAILY_WINDOW = "PARTITION BY ticker ORDER BY bar_day"
BAR_DAY = "CAST(date AS date) AS bar_day"
TICKER_DAY = ("ticker", BAR_DAY)
AT_MIDNIGHT = "date = CAST(CAST(date AS date) AS timestamp_ntz)"


def filter_valid_closes(bars: DataFrame) -> DataFrame:
    """Return the bars with a finite, positive close."""
    return bars.filter(f"close > 0 AND {is_finite('close')}")


def get_last_bar_per_day(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``date`` and ``columns`` of the last bar for each ticker and ``bar_day``.

    A ticker has at most one midnight bar per day, so daily bars skip the aggregation and are shuffled only once.
    """
    df = bars.selectExpr(*TICKER_DAY, "date", *columns)
    last_values = (f"max_by({name}, date) AS {name}" for name in columns)
    intraday = aggregate(
        df.filter(f"NOT {AT_MIDNIGHT}"),
        ["ticker", "bar_day"],
        "max(date) AS date",
        *last_values,
    )
    candidates = df.filter(AT_MIDNIGHT).unionByName(intraday)
    flagged = candidates.selectExpr(
        "*", f"lead(bar_day) OVER ({DAILY_WINDOW}, date) <=> bar_day AS is_followed"
    )
    return flagged.filter("NOT is_followed").drop("is_followed")


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last finite, positive ``close`` for each ticker and ``bar_day`` that has one."""
    return get_last_bar_per_day(filter_valid_closes(bars), ["close"]).drop("date")


def with_daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``day_return`` relative to the previous daily close, ignoring gaps. It is null on a ticker's first day."""
    lagged = closes.selectExpr("*", f"lag(close) OVER ({DAILY_WINDOW}) AS previous")
    return lagged.selectExpr(
        "* EXCEPT (previous)", f"{simple_return('close', 'previous')} AS day_return"
    )


def get_daily_returns(bars: DataFrame) -> DataFrame:
    """Return the daily closes with a non-null ``day_return``."""
    return with_daily_returns(get_daily_closes(bars)).filter("day_return IS NOT NULL")


def build_return_series(bars: DataFrame, min_returns: int) -> DataFrame:
    """Build one row per ticker with date-ordered arrays of ``returns`` and their ``days`` since the Unix epoch."""
    points_expr = "sort_array(collect_list(struct(unix_date(bar_day) AS day, day_return))) AS points"
    series = aggregate(get_daily_returns(bars), ["ticker"], points_expr).filter(
        f"size(points) >= {min_returns}"
    )
    return series.selectExpr(
        "ticker", "points.day AS days", "points.day_return AS returns"
    )
