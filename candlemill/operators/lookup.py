"""Skew-resistant joins to a lookup table with about one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import estimate_size_bytes
from candlemill.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
NUM_SALTS = 32


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "date, ticker",
) -> DataFrame:
    """Inner or left join on ``key`` without sending all rows of a hot key to one task.

    ``table`` is broadcast if its estimated size is tiny or, failing that, an eager count shows few rows. Otherwise
    the join is salted with a hash of the ``spread_by`` expressions. Salting also lets adaptive query execution split
    the join further, which it would not do for a plain join that feeds a window on ``key``.
    """
    if (
        estimate_size_bytes(table) <= MAX_BROADCAST_ROWS
        or table.count() <= MAX_BROADCAST_ROWS
    ):
        return df.join(F.broadcast(table), key, how)
    salted_df = df.selectExpr("*", f"pmod(hash({spread_by}), {NUM_SALTS}) AS salt")
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS salt"
    )
    # Force a sort-merge join: Spark estimates the replicated table's size from its source files and would broadcast it.
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on a salted ``key``, for a ``table`` about as large as ``df``.

    Each key's rows are distributed across all partitions by a hash of the ``spread_by`` expressions. The matching
    ``table`` row is replicated only for the salts in use, so rare keys add no copies. ``df`` is evaluated twice.
    """
    salted_df = df.selectExpr(
        "*",
        f"pmod(xxhash64({spread_by}), {get_shuffle_partitions(df.sparkSession)}) AS salt",
    )
    # Force sort-merge joins: when tasks read files themselves, Spark's size estimate covers only the file list.
    replicated_df = (
        salted_df.select(key, "salt").distinct().join(table.hint("merge"), key)
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")
