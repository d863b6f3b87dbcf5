"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.sources.scratch import staged


def with_row_index(
    df: DataFrame, sort_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row index ordered by ``sort_cols``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row counts of earlier
    partitions. Rows that tie on ``sort_cols`` land in the same partition, so the sort key should be unique.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Every job resamples the range boundaries, so materialize the sorted rows before counting them.
    numbered_df = staged(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial_no",
        )
    )
    offsets_df = aggregate(
        numbered_df,
        ["range_no"],
        "count(*) AS size",
        "min(serial_no) AS first_serial_no",
    ).selectExpr(
        "range_no",
        "sum(size) OVER (ORDER BY range_no) - size - first_serial_no AS shift",
    )
    return numbered_df.join(F.broadcast(offsets_df), "range_no").selectExpr(
        f"serial_no + shift AS {output_col}", "* EXCEPT (range_no, serial_no, shift)"
    )


def with_cumulative_offsets(
    df: DataFrame, position_col: str, size_col: str, output_col: str, block: int = 4096
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``size_col`` ordered by the unique integer ``position_col``.

    Sums are computed within blocks of ``block`` positions, so the single-partition step sees only one row per block.
    """
    blocked_df = df.selectExpr("*", f"{position_col} div {block} AS block_no")
    block_offsets_df = aggregate(
        blocked_df, ["block_no"], f"sum({size_col}) AS total"
    ).selectExpr(
        "block_no", "sum(total) OVER (ORDER BY block_no) - total AS before_block"
    )
    local_offset_expr = f"sum({size_col}) OVER (PARTITION BY block_no ORDER BY {position_col}) - {size_col}"
    return blocked_df.join(block_offsets_df, "block_no").selectExpr(
        "* EXCEPT (block_no, before_block)",
        f"before_block + {local_offset_expr} AS {output_col}",
    )
