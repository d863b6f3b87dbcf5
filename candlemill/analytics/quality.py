"""Data quality checks on the stored history, plus gap filling and split adjustment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.feed import (
    COMPACT_BARS,
    DAILY_REQUEST_LIMIT,
    with_configured_flag,
)
from candlemill.functions.bars import has_missing
from candlemill.functions.frames import stddev_of, frame_columns, mean_of
from candlemill.functions.relational import (
    aggregate,
    any_of,
    select_with_pushdown_barrier,
)
from candlemill.operators.calendar import TradingCalendar
from candlemill.operators.daily import (
    DAILY_WINDOW,
    get_daily_closes,
    get_last_bar_per_day,
)
from candlemill.operators.metrics import plan_ticker_series, with_returns
from candlemill.operators.numbering import with_row_index
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS, VALUE_COLUMNS

# Common stock split and reverse split ratios, and the relative tolerance for matching a price jump to one.
SPLIT_RATIOS = (2, 3, 4, 5, 10)
SPLIT_TOLERANCE = 0.05

# Volatility at or below this value is treated as zero.
MIN_VOLATILITY = 1e-6


def compute_freshness(
    bars: DataFrame, universe: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Report each configured or stored ticker's date range and its lag in trading days behind the latest bar overall."""
    date_ranges = aggregate(
        bars,
        ["ticker"],
        "count(*) AS bar_count",
        "min(date) AS first_bar_time",
        "max(date) AS last_bar_time",
        "max(curr_timestamp) AS last_stamp",
    )
    latest_day_no, ticker_day_no = (
        calendar.count_through(f"CAST({column} AS date)")
        for column in ("newest", "last_bar_time")
    )
    freshness = date_ranges.withColumn(
        "newest", bars.selectExpr("max(date)").scalar()
    ).selectExpr(
        "* EXCEPT (newest)", f"bigint({latest_day_no} - {ticker_day_no}) AS days_behind"
    )
    tickers = with_configured_flag(freshness, universe, "full").fillna(0, "bar_count")
    return tickers.selectExpr("ticker", "configured", "* EXCEPT (ticker, configured)")


def find_trading_day_gaps(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find runs of missing trading days between each ticker's first and last bar."""
    days = get_last_bar_per_day(bars, []).selectExpr(
        "*", f"lead(bar_day) OVER ({DAILY_WINDOW}) AS next_day"
    )
    gaps = (
        days.filter("next_day > date_add(bar_day, 1)")
        .selectExpr(
            "ticker",
            f"{calendar.count_through('bar_day')} + 1 AS first_no",
            f"{calendar.count_before('next_day')} AS last_no",
        )
        .filter("first_no <= last_no")
    )
    # A bar on a non-trading day splits a gap in two. Both parts follow the same number of non-missing days, so group on that.
    gap_key_expr = "last_no - sum(last_no - first_no + 1) OVER (PARTITION BY ticker ORDER BY first_no) AS filled"
    return aggregate(
        gaps.selectExpr("*", gap_key_expr),
        ["ticker", "filled"],
        f"{calendar.nth_day('min(first_no)')} AS gap_start",
        f"{calendar.nth_day('max(last_no)')} AS gap_end",
        "sum(last_no - first_no + 1) AS missing_days",
    ).drop("filled")


def plan_backfill_requests(
    bars: DataFrame, universe: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Plan the API requests needed to backfill configured tickers through the latest stored day.

    Tickers without bars are scheduled first, then those with the most missing days. Requests are spread over the days
    after the latest stored day to respect the daily API limit. Each of those days can add a bar, so a ``compact``
    request is used only if every missing trading day is still among the last 100 on the day of the request.
    """
    gaps = aggregate(
        find_trading_day_gaps(bars, calendar),
        ["ticker"],
        "sum(missing_days) AS gap_days",
        "min(gap_start) AS first_gap",
    )
    days_since_gap = f"{calendar.count_through('CAST(last_bar_time AS date)')} - {calendar.count_before('first_gap')}"
    tickers = (
        compute_freshness(bars, universe, calendar)
        .filter("configured")
        .join(gaps, "ticker", "left")
    )
    candidates = tickers.selectExpr(
        "ticker",
        "days_behind + coalesce(gap_days, 0) AS missing_days",
        f"days_behind + IF(first_gap IS NULL, 0, {days_since_gap}) AS oldest_age",
    )
    queue = with_row_index(
        candidates.filter("NOT missing_days <=> 0"),
        [F.desc_nulls_first("missing_days"), "ticker"],
        "ahead",
    )
    return queue.selectExpr(
        "*", f"ahead DIV {DAILY_REQUEST_LIMIT} + 1 AS day_no"
    ).selectExpr(
        "ticker",
        "missing_days",
        f"IF(oldest_age + day_no <= {COMPACT_BARS}, 'compact', 'full') AS output_size",
        "ahead + 1 AS place",
        "day_no",
    )


def find_consistency_violations(
    bars: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return one row per bar and violated ``rule``."""
    rules = {
        "missing_value": has_missing(VALUE_COLUMNS),
        "non_positive_price": any_of(f"{name} <= 0" for name in PRICE_COLUMNS),
        "non_positive_volume": "volume <= 0",
        "high_below_low": "high < low",
        "open_outside_range": "open > high OR open < low",
        "close_outside_range": "close > high OR close < low",
        "closed_day": f"NOT {calendar.is_open('CAST(date AS date)')}",
    }
    # Spark orders NaN above every number, so replace it with null to keep it from matching any comparison.
    cleaned_bars = bars.selectExpr(
        *BAR_KEY,
        "volume",
        *(f"nanvl({name}, NULL) AS {name}" for name in PRICE_COLUMNS),
    )
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    invalid_bars = cleaned_bars.filter(any_of(rules.values()))
    return invalid_bars.selectExpr(
        *BAR_KEY, f"explode(array({violation_exprs})) AS rule"
    ).filter("rule IS NOT NULL")


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` (two or more) consecutive bars with an identical close."""
    series = plan_ticker_series(bars, lookback=1, lookahead=1)
    rows = series.split(
        bars.selectExpr("ticker", "date", "nanvl(close, NULL) AS close", "volume")
    ).selectExpr(
        "*",
        f"close = {series.before('close')} AS continues",
        f"close = {series.after('close')} AS is_continued",
    )
    stale_bars = series.own(rows).filter("continues OR is_continued")
    runs = aggregate(
        series.with_last_seen(stale_bars, "last_start", "IF(continues, NULL, date)"),
        ["ticker", "IF(continues, last_start, date) AS run_start"],
        "max(date) AS run_end",
        "count(*) AS bar_count",
        "min(close) AS close",
        "sum(volume) AS total_volume",
    )
    return runs.filter(f"bar_count >= {min_bars}")


def find_return_outliers(
    bars: DataFrame, window_size: int = 10, z_threshold: float = 4
) -> DataFrame:
    """Find returns with an absolute z-score above ``z_threshold``, relative to the preceding ``window_size`` bars."""
    series = plan_ticker_series(bars, lookback=window_size + 1)
    rows = with_returns(series.split(bars), series).selectExpr(
        "*", *series.lagged("daily_return", window_size + 1)
    )
    prior_returns = frame_columns("daily_return", window_size + 1)[1:]
    rolling_stats = select_with_pushdown_barrier(
        series.own(rows),
        "ticker",
        "date AS bar_time",
        "daily_return",
        f"{mean_of(prior_returns)} AS prior_mean",
        f"{stddev_of(prior_returns)} AS prior_volatility",
    )
    scored = rolling_stats.selectExpr(
        "*", "try_divide(daily_return - prior_mean, prior_volatility) AS score"
    )
    return scored.filter(
        f"prior_volatility > {MIN_VOLATILITY}D AND abs(score) > {z_threshold}D"
    )


def forward_fill_closes(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Forward-fill daily closes to cover every trading day in each ticker's date range."""
    fill_end_expr = f"coalesce(date_sub(lead(bar_day) OVER ({DAILY_WINDOW}), 1), bar_day) AS last_covered_day"
    fill_ranges = (
        get_daily_closes(bars)
        .selectExpr("*", fill_end_expr)
        .selectExpr(
            "*",
            f"{calendar.count_before('bar_day')} + 1 AS first_no",
            f"{calendar.count_through('last_covered_day')} AS last_no",
        )
        .filter("first_no <= last_no")
    )
    filled_closes = fill_ranges.selectExpr(
        "*", "explode(sequence(first_no, last_no)) AS day_no"
    ).selectExpr(
        "ticker",
        f"{calendar.nth_day('day_no')} AS trading_day",
        "close",
        "bar_day AS source_day",
    )
    return filled_closes.selectExpr("*", "source_day < trading_day AS is_filled")


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Infer a ``split_factor`` from each daily price jump and back-adjust closes for all subsequent splits."""
    factors = [*(1 / ratio for ratio in SPLIT_RATIOS), *SPLIT_RATIOS]
    when_clauses = " ".join(
        f"WHEN jump / {factor}D > {1 - SPLIT_TOLERANCE}D AND jump / {factor}D < {1 + SPLIT_TOLERANCE}D THEN {factor}D"
        for factor in factors
    )
    descending_window = f"{DAILY_WINDOW} DESC"
    jumps = get_daily_closes(bars).selectExpr(
        "*", f"close / lead(close) OVER ({descending_window}) AS jump"
    )
    splits = jumps.selectExpr(
        "* EXCEPT (jump)", f"CASE {when_clauses} ELSE 1D END AS split_factor"
    )
    later_days_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("bar_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.withColumn(
        "later_splits", F.product("split_factor").over(later_days_window)
    ).selectExpr(
        "* EXCEPT (later_splits)", "close * coalesce(later_splits, 1) AS adjusted_close"
    )
