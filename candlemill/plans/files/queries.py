"""Manual loads from CSV files, and exports in the same format."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.batches import build_file_run_log
from candlemill.operators.validation import (
    find_file_errors,
    summarize_files,
    select_loadable_bars,
)
from candlemill.plans.common import read, create_seeded_store
from candlemill.sources.csv_export import read_bars_csv, write_bars_csv
from candlemill.sources.csv_files import parse_csv_rows
from candlemill.sources.scratch import new_scratch_path, staged


def csv_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be loaded, with the reason if it cannot."""
    summary = summarize_files(parse_csv_rows(read(spark, data_dir, "csv_files")))
    return summary.select("file_id", "status", "row_count", "column_count")


def csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loadable files into typed bars, matching columns by header name."""
    return select_loadable_bars(
        staged(parse_csv_rows(read(spark, data_dir, "csv_files")))
    )


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each loadable file's violations of the four data quality rules."""
    return find_file_errors(parse_csv_rows(read(spark, data_dir, "csv_files")))


def csv_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the manual load: report each file's first error, or its inserted, updated and unchanged counts."""
    return build_file_run_log(
        read(spark, data_dir, "stored_bars"), read(spark, data_dir, "csv_files")
    )


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV files and read it back losslessly."""
    export_dir = new_scratch_path(spark, "export")
    write_bars_csv(read(spark, data_dir, "stored_bars"), export_dir)
    return read_bars_csv(spark, export_dir)
