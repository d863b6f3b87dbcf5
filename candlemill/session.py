"""Spark session setup for the CLI. The library also works with any other session."""

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark would render a full plan description for every query and after each stage.
    "spark.sql.ui.explainMode": "simple",
    # A load overflows the default 100-entry codegen cache, so every trigger would recompile all generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Bars compress so well that the default 1 MB minimum partition size would leave most cores idle on small loads.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings`` overriding the cluster config. The Spark UI is off by default."""
    return SparkSession.builder.config(
        map=SESSION_DEFAULTS | (settings or {})
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    Each task holds several off-heap copies of a batch, and the operators do not benefit from larger batches.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")
