"""Volatility estimates beyond the fixed row-based windows, and downside risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import risk
from candlemill.plans.common import read


def calendar_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return and volatility over windows of 7 and 10 calendar days."""
    return risk.compute_calendar_metrics(read(spark, data_dir, "stored_bars"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility from exponentially weighted squared returns over each ticker's full history."""
    return risk.compute_ewma_volatility(read(spark, data_dir, "stored_bars"))


def value_at_risk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and the median of each ticker's returns."""
    return risk.compute_return_quantiles(read(spark, data_dir, "stored_bars"))


def monthly_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics per ticker and assign volatility deciles within each month."""
    return risk.rank_monthly_volatility(read(spark, data_dir, "stored_bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.compute_max_drawdowns(read(spark, data_dir, "stored_bars"))
