"""Each query reads an input table's files in place as a stream and returns the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.common import create_empty_store, create_seeded_store
from candlemill.sources.inputs import Inputs
from candlemill.sources.scratch import new_scratch_path
from candlemill.streaming import loads, monitors


def scheduled_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bar and metrics tables as deliveries arrive, and return the metrics."""
    store = create_seeded_store(spark, data_dir)
    loads.stream_responses(store, Inputs(spark, data_dir)).awaitTermination()
    return store.metrics.read()


def late_corrections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redelivered, late and restated bars of any age, and return the bars with their metrics."""
    store = create_seeded_store(spark, data_dir)
    loads.stream_batches(
        store, Inputs(spark, data_dir).stream("batch_bars")
    ).awaitTermination()
    return store.bars_with_measures()


def csv_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bar table from CSV files as they arrive, skipping invalid files."""
    store = create_empty_store(spark)
    loads.stream_csv_files(
        store, Inputs(spark, data_dir).stream("csv_files")
    ).awaitTermination()
    return store.history()


def response_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming responses by hour and status."""
    responses = Inputs(spark, data_dir).stream("api_responses")
    return monitors.monitor_health(
        responses, new_scratch_path(spark, "monitor")
    ).result()


def outage_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's failed fetches into outages as responses arrive."""
    responses = Inputs(spark, data_dir).stream("api_responses")
    return monitors.monitor_outages(
        responses, new_scratch_path(spark, "monitor")
    ).result()


def latest_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest valid bar for each ticker."""
    batches = Inputs(spark, data_dir).stream("batch_bars")
    return monitors.monitor_latest_bars(
        batches, new_scratch_path(spark, "monitor")
    ).result()


def distinct_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting each distinct version of a bar exactly once."""
    batches = Inputs(spark, data_dir).stream("batch_bars")
    return monitors.monitor_distinct_bars(
        batches, new_scratch_path(spark, "monitor")
    ).result()


def volatility_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a ticker's 7-bar volatility rises above 0.05, and revise the alerts when late bars arrive."""
    bars = Inputs(spark, data_dir).stream("stored_bars")
    return monitors.monitor_volatility(
        bars, new_scratch_path(spark, "monitor")
    ).result()
