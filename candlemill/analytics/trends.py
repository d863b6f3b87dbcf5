"""Price and trend indicators per ticker."""

from pyspark.sql import DataFrame

from candlemill.functions.bars import AVERAGE_PRICE
from candlemill.functions.frames import count_of, frame_columns, sum_of
from candlemill.functions.relational import aggregate
from candlemill.operators.daily import get_daily_closes, filter_valid_closes
from candlemill.operators.metrics import (
    LOOKBACK_BARS,
    plan_ticker_series,
    with_measures,
)
from candlemill.operators.recurrence import with_exponential_averages

# Mean returns within this tolerance are treated as equal, so floating-point noise cannot trigger a crossover.
CROSSOVER_TOLERANCE = 1e-9


def resample(bars_df: DataFrame) -> DataFrame:
    """Resample to daily, weekly and monthly bars, labelled by ``grain``, using a single partial aggregation."""
    day_expr = "CAST(date AS date)"
    periods_expr = f"stack(3, 'day', {day_expr}, 'week', trunc({day_expr}, 'WEEK'), 'month', trunc({day_expr}, 'MONTH'))"
    return aggregate(
        bars_df.selectExpr("*", f"{periods_expr} AS (grain, period_start)"),
        ["ticker", "grain", "period_start"],
        "min_by(open, IF(open IS NULL, NULL, date)) AS open",
        "max(high) AS high",
        "min(low) AS low",
        "max_by(close, IF(close IS NULL, NULL, date)) AS close",
        "sum(volume) AS volume",
        "count(*) AS bar_count",
    )


def compute_rolling_vwap(bars_df: DataFrame, window_size: int = 10) -> DataFrame:
    """Compute the volume-weighted average price over the last ``window_size`` bars, ignoring incomplete bars."""
    series = plan_ticker_series(bars_df, lookback=window_size - 1)
    turnover_df = bars_df.selectExpr("*", f"{AVERAGE_PRICE} AS price").selectExpr(
        "ticker",
        "date",
        "price * volume AS turnover",
        "IF(price IS NULL, NULL, volume) AS shares",
    )
    lagged_df = series.split(turnover_df).selectExpr(
        "*",
        *series.lagged("turnover", window_size),
        *series.lagged("shares", window_size),
    )
    share_cols = frame_columns("shares", window_size)
    return series.own(lagged_df).selectExpr(
        "ticker",
        "date AS bar_time",
        f"{sum_of(share_cols)} AS frame_volume",
        f"try_divide({sum_of(frame_columns('turnover', window_size))}, {sum_of(share_cols)}) AS vwap",
        f"try_divide(shares * {count_of(share_cols)}, {sum_of(share_cols)}) AS relative_volume",
    )


def find_crossovers(bars_df: DataFrame) -> DataFrame:
    """Return the bars where the 7-bar mean return crosses the 10-bar mean return, with the direction in ``side``."""
    series = plan_ticker_series(bars_df, lookback=LOOKBACK_BARS)
    is_up_expr = f"""CASE WHEN avg_return_7d - avg_return_10d > {CROSSOVER_TOLERANCE}D THEN true
                    WHEN avg_return_10d - avg_return_7d > {CROSSOVER_TOLERANCE}D THEN false END"""
    metrics_df = series.own(with_measures(series.split(bars_df), series))
    direction_df = metrics_df.selectExpr("*", f"{is_up_expr} AS is_up").filter(
        "is_up IS NOT NULL"
    )
    crossovers_df = series.with_last_seen(direction_df, "was_up", "is_up").filter(
        "is_up != was_up"
    )
    return crossovers_df.selectExpr(
        "ticker",
        "date AS bar_time",
        "IF(is_up, 'up', 'down') AS side",
        "avg_return_7d",
        "avg_return_10d",
    )


def compute_macd(
    bars_df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow exponential moving averages (EMAs) of the close, the MACD and its signal line.

    The signal line is an EMA of the difference of two EMAs. By partial fractions, an EMA with decay ``c`` of an EMA
    with decay ``a`` equals ``E_c + a(1 - c) / (a - c) * (E_a - E_c)``, so three EMAs in a single pass are enough.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("The three spans must differ.")
    decay = {span: 1 - 2 / (span + 1) for span in (fast, slow, signal)}
    closes_df = filter_valid_closes(bars_df).selectExpr("ticker", "date", "close")
    series = plan_ticker_series(closes_df)
    ema_df = with_exponential_averages(
        series.split(closes_df),
        series,
        "close",
        {f"ema_{n}": a for n, a in decay.items()},
    )
    signal_terms = {
        span: f"{decay[span] * (1 - decay[signal]) / (decay[span] - decay[signal])}D * (ema_{span} - ema_{signal})"
        for span in (fast, slow)
    }
    return ema_df.selectExpr(
        "ticker",
        "date AS bar_time",
        f"ema_{fast}",
        f"ema_{slow}",
        f"ema_{fast} - ema_{slow} AS macd",
        f"{signal_terms[fast]} - ({signal_terms[slow]}) AS signal",
    )


def detect_market_phases(
    bars_df: DataFrame, bear_ratio: float = 0.8, bull_ratio: float = 1.2
) -> DataFrame:
    """Split each ticker's history into bull and bear phases.

    A bull phase ends at ``bear_ratio`` times its highest daily close, and a bear phase at ``bull_ratio`` times its
    lowest. Each reversal depends on the previous one, so a ticker's daily closes are processed sequentially.
    """
    phase_template = "struct({day}.bar_day AS start_day, {day}.bar_day AS end_day, 1L AS day_count, {day}.close AS extreme)"
    is_bull = "size(state.ended) % 2 = 0"
    is_reversal = f"IF({is_bull}, day.close <= {bear_ratio}D * state.now.extreme, day.close >= {bull_ratio}D * state.now.extreme)"
    extreme_expr = f"IF({is_bull}, greatest(state.now.extreme, day.close), least(state.now.extreme, day.close))"
    initial_phase = phase_template.format(day="days[0]")
    phases_expr = f"""aggregate(
        slice(days, 2, size(days)),
        struct(array_repeat({initial_phase}, 0) AS ended, {initial_phase} AS now),
        (state, day) -> IF(
            {is_reversal},
            struct(array_append(state.ended, state.now) AS ended, {phase_template.format(day='day')} AS now),
            struct(state.ended AS ended, struct(state.now.start_day AS start_day, day.bar_day AS end_day,
                                                state.now.day_count + 1 AS day_count, {extreme_expr} AS extreme) AS now)),
        state -> array_append(state.ended, state.now))"""
    tickers_df = aggregate(
        get_daily_closes(bars_df),
        ["ticker"],
        "sort_array(collect_list(struct(bar_day, close))) AS days",
    )
    return tickers_df.selectExpr(
        "ticker", f"posexplode({phases_expr}) AS (earlier, phase)"
    ).selectExpr(
        "ticker",
        "earlier + 1 AS phase_no",
        "IF(earlier % 2 = 0, 'bull', 'bear') AS kind",
        "phase.start_day",
        "phase.end_day",
        "phase.day_count",
        "phase.extreme AS extreme_close",
    )
