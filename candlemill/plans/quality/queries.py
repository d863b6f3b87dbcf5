"""Data quality issues in the stored history that load-time validation does not catch."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import quality
from candlemill.operators.calendar import TradingCalendar
from candlemill.plans.common import read


def ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report configured tickers with missing or stale data, and stored tickers that are not configured."""
    bars = read(spark, data_dir, "stored_bars")
    universe = read(spark, data_dir, "ticker_universe")
    return quality.compute_freshness(
        bars, universe, _load_trading_calendar(spark, data_dir)
    )


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's runs of missing trading days, which silently widen the time span of row-based windows."""
    return quality.find_trading_day_gaps(
        read(spark, data_dir, "stored_bars"), _load_trading_calendar(spark, data_dir)
    )


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the compact and full requests needed to backfill the configured tickers within the daily quota."""
    bars = read(spark, data_dir, "stored_bars")
    universe = read(spark, data_dir, "ticker_universe")
    return quality.plan_backfill_requests(
        bars, universe, _load_trading_calendar(spark, data_dir)
    )


def bar_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored bars that have missing or invalid values or fall on non-trading days."""
    return quality.find_consistency_violations(
        read(spark, data_dir, "stored_bars"), _load_trading_calendar(spark, data_dir)
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more bars with an unchanged close, which produce a spurious zero volatility."""
    return quality.find_stale_price_runs(read(spark, data_dir, "stored_bars"))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returns more than four standard deviations from the mean of the preceding ten bars."""
    return quality.find_return_outliers(read(spark, data_dir, "stored_bars"))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes over the trading calendar to build a panel without gaps."""
    return quality.forward_fill_closes(
        read(spark, data_dir, "stored_bars"), _load_trading_calendar(spark, data_dir)
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock splits and back-adjust the earlier closes."""
    return quality.adjust_for_splits(read(spark, data_dir, "stored_bars"))


def _load_trading_calendar(spark: SparkSession, data_dir: str) -> TradingCalendar:
    return TradingCalendar.of(read(spark, data_dir, "trading_days"))
