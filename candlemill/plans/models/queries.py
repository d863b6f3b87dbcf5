"""Forecasts, risk clusters, regimes and anomaly scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.anomalies import score_bars
from candlemill.models.clusters import cluster_by_risk
from candlemill.models.forecasts import forecast_direction, forecast_volatility
from candlemill.models.garch import fit_garch
from candlemill.models.regimes import label_regimes
from candlemill.plans.common import read

TRAINING_CUTOFF = datetime(2024, 10, 1)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast volatility over the next ten bars for every bar at or after ``cutoff``."""
    return forecast_volatility(read(spark, data_dir, "stored_bars"), cutoff)


def return_direction_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that the next return is positive for every bar at or after ``cutoff``."""
    return forecast_direction(read(spark, data_dir, "stored_bars"), cutoff)


def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tickers to four clusters by typical price move and liquidity."""
    return cluster_by_risk(read(spark, data_dir, "stored_bars"))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return fit_garch(read(spark, data_dir, "stored_bars"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit low- and high-volatility regimes to all return series and label every bar."""
    return label_regimes(read(spark, data_dir, "stored_bars"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly model on stored bars and score incoming bars to catch errors that validation misses."""
    return score_bars(
        read(spark, data_dir, "stored_bars"), read(spark, data_dir, "batch_bars")
    )
