"""Rankings, the market index, correlations and portfolios."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import correlation, market, portfolios
from candlemill.operators.calendar import TradingCalendar
from candlemill.plans.common import read_configured_bars, read


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten biggest gainers and losers."""
    return market.find_top_movers(read(spark, data_dir, "stored_bars"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index and daily market breadth over the configured tickers."""
    return market.compute_equal_weighted_index(read_configured_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the whole market."""
    return market.compute_betas(read(spark, data_dir, "stored_bars"))


def liquid_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation between the 500 most traded tickers."""
    return correlation.compute_correlation_matrix(read(spark, data_dir, "stored_bars"))


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with a correlation of at least 0.9. The search is approximate and may miss a few."""
    return correlation.find_correlated_pairs(read(spark, data_dir, "stored_bars"))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components, linking pairs with a correlation of at least 0.9."""
    return correlation.find_correlated_groups(read(spark, data_dir, "stored_bars"))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dominant common factor of all returns and each ticker's exposure to it."""
    return correlation.compute_factor_loadings(read(spark, data_dir, "stored_bars"))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum quintile portfolios, rebalanced weekly, tracking return, turnover and growth."""
    calendar = TradingCalendar.of(read(spark, data_dir, "trading_days"))
    return portfolios.build_momentum_portfolios(
        read(spark, data_dir, "stored_bars"), calendar
    )


def risk_parity_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight all tickers so that each contributes equally to portfolio risk."""
    return portfolios.compute_risk_parity_weights(read(spark, data_dir, "stored_bars"))
