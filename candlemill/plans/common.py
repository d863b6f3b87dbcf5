"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.store import BarStore
from candlemill.operators.lookup import skew_safe_join
from candlemill.sources.inputs import Inputs
from candlemill.sources.scratch import new_scratch_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return Inputs(spark, data_dir).read(table_name)


def read_configured_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars, filtered to the ticker universe."""
    inputs = Inputs(spark, data_dir)
    return skew_safe_join(
        inputs.read("stored_bars"),
        inputs.read("ticker_universe"),
        "ticker",
        "left_semi",
    )


def create_empty_store(spark: SparkSession) -> BarStore:
    """Create a store with no history."""
    return BarStore(spark, new_scratch_path(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> BarStore:
    """Create a store seeded with the stored bars."""
    return BarStore(
        spark,
        new_scratch_path(spark, "store"),
        seed=read(spark, data_dir, "stored_bars"),
    )
