"""Bars, metrics and feed reports derived from raw API responses."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.feed import (
    compute_fetch_counts,
    compute_quota_usage,
    reconcile_sources,
    build_run_log,
    with_configured_flag,
)
from candlemill.operators.validation import select_loadable_bars
from candlemill.plans.common import create_empty_store, read, create_seeded_store
from candlemill.sources.csv_files import parse_csv_rows
from candlemill.sources.inputs import Inputs
from candlemill.sources.responses import parse_response_bars, get_response_statuses
from candlemill.sources.scratch import staged


def fetch_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingestion: count each delivery's responses and records without storing anything."""
    return compute_fetch_counts(*Inputs(spark, data_dir).feed())


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response is usable, any failure reason, and whether its ticker is configured."""
    statuses = get_response_statuses(read(spark, data_dir, "api_responses")).drop(
        "requested_at"
    )
    return with_configured_flag(statuses, read(spark, data_dir, "ticker_universe"))


def payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the configured tickers' responses into typed, timestamped bars."""
    return parse_response_bars(*Inputs(spark, data_dir).feed())


def delivery_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's outcome and its counts of inserted, updated and unchanged bars."""
    responses, deliveries, universe = Inputs(spark, data_dir).feed()
    fetched_bars = parse_response_bars(responses, deliveries, universe)
    return build_run_log(
        read(spark, data_dir, "stored_bars"), fetched_bars, responses, deliveries
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest bars from the API with those from CSV files."""
    file_bars = select_loadable_bars(
        staged(parse_csv_rows(read(spark, data_dir, "csv_files")))
    )
    return reconcile_sources(payload_bars(spark, data_dir), file_bars)


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's daily requests against the API quota of 25."""
    return compute_quota_usage(
        read(spark, data_dir, "api_responses"), read(spark, data_dir, "deliveries")
    )
