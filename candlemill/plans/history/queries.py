"""Bar table upserts, change tracking, versioning and database export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.batches import count_changes_by_age
from candlemill.operators.merge import get_bars_as_of
from candlemill.operators.validation import filter_valid_batches
from candlemill.plans.common import create_empty_store, read, create_seeded_store
from candlemill.sources.database import (
    DEFAULT_METRICS_TABLE,
    METRICS_TABLE_SETTING,
    DatabaseTable,
)


def bars_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Return a point-in-time snapshot of the history at ``as_of``, alongside the current closes."""
    return get_bars_as_of(
        read(spark, data_dir, "stored_bars"),
        filter_valid_batches(read(spark, data_dir, "batch_bars")),
        as_of,
    )


def restatement_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the age of bars when they are inserted or updated, to help size the fetch lookback window."""
    return count_changes_by_age(
        read(spark, data_dir, "stored_bars"),
        filter_valid_batches(read(spark, data_dir, "batch_bars")),
    )


def database_roundtrip(
    spark: SparkSession, data_dir: str, table: DatabaseTable | None = None
) -> DataFrame:
    """Write the history to a database table and read it back. Defaults to the table in the session config."""
    table = table or DatabaseTable.from_session(spark)
    table.replace(read(spark, data_dir, "stored_bars"))
    return table.read(spark)
