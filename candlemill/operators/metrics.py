"""Returns, rolling mean returns and rolling volatility per ticker."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.bars import AVERAGE_PRICE, simple_return, time_literal
from candlemill.functions.frames import stddev_of, frame_columns, mean_of
from candlemill.functions.relational import top_n_per_group
from candlemill.operators.series import SegmentedSeries
from candlemill.operators.spans import TickerSpans
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS
from candlemill.sources.scratch import staged

SHORT_FRAME, LONG_FRAME = 7, 10

# The oldest return in the long frame needs the previous close, so a metric row depends on this many earlier bars.
LOOKBACK_BARS = LONG_FRAME

_SHORT_RETURNS = frame_columns("daily_return", SHORT_FRAME)
_LONG_RETURNS = frame_columns("daily_return", LONG_FRAME)

# The five rolling measures, computed from the lag columns on each row.
ROLLING_MEASURES = (
    f"{mean_of(_SHORT_RETURNS)} AS avg_return_7d",
    f"{mean_of(_LONG_RETURNS)} AS avg_return_10d",
    f"{stddev_of(frame_columns('avg_daily_price', SHORT_FRAME))} AS price_volatility_7d",
    f"{stddev_of(_SHORT_RETURNS)} AS return_volatility_7d",
    f"{stddev_of(_LONG_RETURNS)} AS return_volatility_10d",
)

_OUTPUT_COLUMNS = (
    "curr_timestamp",
    "CAST(date AS date) AS date",
    "ticker",
    *MEASURE_COLUMNS,
    "date AS bar_time",
)


def plan_ticker_series(bars_df: DataFrame, **options: int) -> SegmentedSeries:
    """Plan windows over each ticker's bars in time order. See ``SegmentedSeries.plan`` for the options."""
    return SegmentedSeries.plan(bars_df, ["ticker"], "date", **options)


def split_bars_since(
    bars_df: DataFrame, start_expr: str, *, lookback: int, lookahead: int = 0
) -> tuple[DataFrame, SegmentedSeries]:
    """Segment the bars at or after ``start_expr`` and return them with the segmentation plan.

    Each ticker's last ``lookback`` earlier bars are included as overlap rows, regardless of their age.
    """
    recent_df = bars_df.filter(f"date >= {start_expr}")
    lookback_df = top_n_per_group(
        bars_df.filter(f"date < {start_expr}"), ["ticker"], "date DESC", lookback
    ).drop("place")
    series = plan_ticker_series(recent_df, lookback=lookback, lookahead=lookahead)
    segmented_df = series.split(recent_df.unionByName(lookback_df))
    return (
        segmented_df.withColumn("borrowed", F.expr(f"borrowed OR date < {start_expr}")),
        series,
    )


def with_returns(df: DataFrame, series: SegmentedSeries) -> DataFrame:
    """Add ``daily_return`` relative to the previous bar: null on the first bar and after a null or zero close."""
    lagged_df = df.selectExpr("*", f"{series.before('close')} AS previous_close")
    return lagged_df.selectExpr(
        "*", f"{simple_return('close', 'previous_close')} AS daily_return"
    )


def with_measures(df: DataFrame, series: SegmentedSeries) -> DataFrame:
    """Add the seven measures and their underlying lag columns to segmented rows.

    Window frames are row-based. Nulls count toward the frame size but are excluded from the calculation.
    """
    base_df = _with_average_price(with_returns(df, series))
    lagged_df = base_df.selectExpr(
        "*",
        *series.lagged("daily_return", LONG_FRAME),
        *series.lagged("avg_daily_price", SHORT_FRAME),
    )
    return lagged_df.selectExpr("*", *ROLLING_MEASURES)


def bar_metrics(bars_df: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Compute one metric row per bar.

    With ``ordered``, rows are sorted by ticker, newest first. This needs no extra shuffle or sort because the
    segments are range-partitioned and their windows use descending time order.
    """
    series = plan_ticker_series(bars_df, lookback=LOOKBACK_BARS, newest_first=ordered)
    # Compute the average first so that one column is shuffled instead of three price columns.
    segmented_df = series.split(_with_average_price(bars_df))
    if ordered:
        segmented_df = segmented_df.repartitionByRange(*series.partition)
    metrics_df = series.own(with_measures(segmented_df, series))
    if ordered:
        metrics_df = metrics_df.sortWithinPartitions(*series.partition, F.desc("date"))
    return metrics_df.selectExpr(*_OUTPUT_COLUMNS)


def join_measures(bars_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Join each bar to its seven measures in ``metrics_df``."""
    return bars_df.join(
        metrics_df.selectExpr("bar_time AS date", "ticker", *MEASURE_COLUMNS),
        list(BAR_KEY),
    )


def find_bars_after_zero_close(bars_df: DataFrame) -> DataFrame:
    """Find bars whose return would divide by a previous close of zero."""
    series = plan_ticker_series(bars_df, lookback=1)
    lagged_df = series.split(bars_df).selectExpr(
        "*", f"{series.before('IF(close = 0, date, NULL)')} AS zero_bar_time"
    )
    after_zero_df = series.own(lagged_df).filter(
        "close IS NOT NULL AND zero_bar_time IS NOT NULL"
    )
    return after_zero_df.selectExpr(
        "ticker", "date AS bar_time", "close", "zero_bar_time"
    )


def compute_latest_metrics(bars_df: DataFrame) -> DataFrame:
    """Compute metrics for each ticker's latest bar, shuffling only that bar and its lookback."""
    recent_df = top_n_per_group(bars_df, ["ticker"], "date DESC", LOOKBACK_BARS + 1)
    return (
        with_measures(
            recent_df, SegmentedSeries(("ticker",), "date", newest_first=True)
        )
        .filter("place = 1")
        .selectExpr(*_OUTPUT_COLUMNS)
    )


def compute_period_metrics(
    bars_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute metrics for bars in ``[start, end)``. Window frames include bars from before the period."""
    segmented_df, series = split_bars_since(
        bars_df.filter(f"date < {time_literal(end)}"),
        time_literal(start),
        lookback=LOOKBACK_BARS,
    )
    return series.own(with_measures(segmented_df, series)).selectExpr(*_OUTPUT_COLUMNS)


def stage_refresh_context(
    bars_df: DataFrame, changed_df: DataFrame, spans: TickerSpans, num_context_bars: int
) -> DataFrame:
    """Upsert ``changed_df`` into ``bars_df``, keeping each ticker's span plus ``num_context_bars`` on either side.

    The result is staged and includes the span columns and a ``bar_changed`` flag. Other bars are not shuffled.
    """
    stored_df = spans.attach(bars_df)
    is_in_span = "date BETWEEN since AND until"
    outside_span_df = stored_df.filter(f"NOT ({is_in_span})").selectExpr(
        "*", "date < since AS is_before"
    )
    context_df = top_n_per_group(
        outside_span_df, ["ticker", "is_before"], "abs(date - since)", num_context_bars
    ).drop("is_before", "place")
    unchanged_df = (
        stored_df.filter(is_in_span)
        .join(changed_df, list(BAR_KEY), "left_anti")
        .unionByName(context_df)
    )
    upserts_df = spans.attach(changed_df).selectExpr("*", "true AS bar_changed")
    return staged(
        unchanged_df.selectExpr("*", "false AS bar_changed").unionByName(upserts_df)
    )


def recompute_affected_metrics(
    bars_df: DataFrame, changed_df: DataFrame, spans: TickerSpans
) -> DataFrame:
    """Recompute the metrics affected by upserting ``changed_df``, whose ``spans`` are given, into ``bars_df``.

    This covers the changed bars, flagged ``bar_changed``, and the ten bars after each.
    """
    context_df = stage_refresh_context(bars_df, changed_df, spans, LOOKBACK_BARS)
    series = plan_ticker_series(context_df, lookback=LOOKBACK_BARS)
    affected_expr = f"bool_or(bar_changed) OVER ({series.over} ROWS {LOOKBACK_BARS} PRECEDING) AS reached"
    metrics_df = with_measures(
        series.split(context_df).selectExpr("*", affected_expr), series
    )
    return (
        series.own(metrics_df)
        .filter("reached")
        .selectExpr(*_OUTPUT_COLUMNS, "bar_changed")
    )


def _with_average_price(bars_df: DataFrame) -> DataFrame:
    return (
        bars_df
        if "avg_daily_price" in bars_df.columns
        else bars_df.selectExpr("*", f"{AVERAGE_PRICE} AS avg_daily_price")
    )
