"""Trigger scheduling, checkpointing and idempotent micro-batch writes for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.sources.scratch import staging_scope

INTERVAL_UNITS = ("seconds", "minutes", "hours", "days")

# These streams never evict state, so store it on disk with RocksDB unless the session overrides these settings.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MicroBatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Schedule:
    """A processing-time trigger that fires at startup and then at a fixed interval. ``unit`` is case-insensitive."""

    every: int = 24
    unit: str = "hours"

    def __post_init__(self) -> None:
        if self.unit.lower() not in INTERVAL_UNITS:
            raise ValueError(
                f"Unknown interval unit {self.unit!r}: use one of {', '.join(INTERVAL_UNITS)}."
            )
        if self.every < 1:
            raise ValueError("The interval must be at least 1.")

    @property
    def interval(self) -> str:
        """The interval as a Spark ``processingTime`` string."""
        return f"{self.every} {self.unit.lower()}"


def start_stream(
    writer: DataStreamWriter,
    spark: SparkSession,
    checkpoint_path: str,
    schedule: Schedule | None,
) -> StreamingQuery:
    """Start a checkpointed stream. Without a ``schedule``, it processes all available data and then stops."""
    trigger = (
        {"processingTime": schedule.interval} if schedule else {"availableNow": True}
    )
    # A query copies the session config at startup, so the original config can be restored afterwards.
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_DEFAULTS[key])
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    df: DataFrame,
    handler: MicroBatchHandler,
    checkpoint_path: str,
    schedule: Schedule | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with each micro-batch and a label that makes its writes idempotent.

    On restart, Spark replays an uncommitted micro-batch with the same rows. It gets the same label, so tables that
    already committed it skip the write. A stream started from a new checkpoint gets new labels.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with staging_scope(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_stream(writer, df.sparkSession, checkpoint_path, schedule)
