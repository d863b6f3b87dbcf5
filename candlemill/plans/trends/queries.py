"""Resampled bars, volume-weighted prices and trend signals."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import trends
from candlemill.plans.common import read


def resampled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the bars to daily, weekly and monthly intervals."""
    return trends.resample(read(spark, data_dir, "stored_bars"))


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) and relative volume over a rolling 10-bar window."""
    return trends.compute_rolling_vwap(read(spark, data_dir, "stored_bars"))


def return_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the 7-bar mean return crosses the 10-bar mean return."""
    return trends.find_crossovers(read(spark, data_dir, "stored_bars"))


def macd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of the close, the MACD line and its signal line."""
    return trends.compute_macd(read(spark, data_dir, "stored_bars"))


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each ticker's history into bull and bear phases using the 20 percent rule."""
    return trends.detect_market_phases(read(spark, data_dir, "stored_bars"))
