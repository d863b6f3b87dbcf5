"""Validation and profiling of incoming batches before they are merged."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.batches import (
    profile_columns,
    find_frequent_keys,
    estimate_daily_overlap,
    preview_batches,
)
from candlemill.operators.validation import (
    find_batch_errors,
    count_duplicate_keys,
    repeated_keys,
)
from candlemill.plans.common import create_empty_store, read
from candlemill.sources.inputs import Inputs


def batch_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's errors. The table is read with its on-disk schema so columns and types can be validated."""
    return find_batch_errors(Inputs(spark, data_dir).read_as_found("batch_bars"))


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each batch and report whether their values conflict."""
    return repeated_keys(read(spark, data_dir, "batch_bars"))


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each batch."""
    return preview_batches(read(spark, data_dir, "batch_bars"))


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch's numeric columns to show how much data a validation error affects."""
    return profile_columns(read(spark, data_dir, "batch_bars"))


def feed_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct ticker and bar counts, per day and overall."""
    return estimate_daily_overlap(read(spark, data_dir, "batch_bars"))


def redelivered_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars that make up at least 0.05 percent of the feed, with a bounded error."""
    return find_frequent_keys(read(spark, data_dir, "batch_bars"))
