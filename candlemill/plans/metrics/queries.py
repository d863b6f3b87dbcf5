"""Full, partial and incremental computation of returns and rolling volatility."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.vintages import compute_metrics_per_batch
from candlemill.operators.merge import compute_net_changes
from candlemill.operators.metrics import (
    bar_metrics,
    compute_latest_metrics,
    compute_period_metrics,
)
from candlemill.operators.validation import filter_valid_batches
from candlemill.plans.common import read_configured_bars, read, create_seeded_store
from candlemill.sources.scratch import staged


def stock_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven metrics for every stored bar, sorted by ticker and latest first, without writing anything."""
    return bar_metrics(read(spark, data_dir, "stored_bars"), ordered=True)


def metrics_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table from all stored bars and return it."""
    return create_seeded_store(spark, data_dir).rebuild_metrics()


def metrics_rebuild_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table unless a return would divide by a zero close, and report any offending bars."""
    return create_seeded_store(spark, data_dir).rebuild_metrics_strictly()


def metrics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return only the metric rows affected by the batches' new and restated bars."""
    store = create_seeded_store(spark, data_dir)
    store.rebuild_metrics()
    return store.patch_metrics(
        staged(
            compute_net_changes(
                store.history(),
                filter_valid_batches(read(spark, data_dir, "batch_bars")),
            )
        )
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metric row for each configured ticker."""
    return compute_latest_metrics(read_configured_bars(spark, data_dir))


def metrics_date_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 10, 1),
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Compute the configured tickers' metrics for one reporting period."""
    return compute_period_metrics(read_configured_bars(spark, data_dir), start, end)


def point_in_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each ticker's latest metrics as of every batch that changed it."""
    return compute_metrics_per_batch(
        read(spark, data_dir, "stored_bars"),
        filter_valid_batches(read(spark, data_dir, "batch_bars")),
    )
