"""Helpers for DataFrame transformations that take columns as SQL strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``, or return ``false`` if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the ``keys`` expressions and compute ``agg_exprs``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def select_with_pushdown_barrier(
    df: DataFrame, *columns: str, passing: Sequence[str] = ()
) -> DataFrame:
    """Select expensive ``columns`` and block predicate pushdown so downstream filters do not recompute them.

    Spark pushes a filter below a plain projection by inlining the expressions it references, which would parse
    the same text repeatedly. A generator blocks this, except for filters on the plain columns listed in ``passing``.
    """
    projected_df = df.selectExpr(*columns)
    if not passing:
        return projected_df.selectExpr("inline(array(struct(*)))")
    barrier_df = projected_df.selectExpr(
        *passing, f"inline(array(struct(* EXCEPT ({', '.join(passing)}))))"
    )
    return barrier_df.selectExpr(*projected_df.columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job. Plain scans use their file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_by``, with their 1-based rank in ``place``.

    Spark also applies a small rank limit before the shuffle, so even a huge group shuffles only ``n`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {n}")
