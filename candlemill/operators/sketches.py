"""Heavy-hitter detection with mergeable sketches (Misra and Gries, 1982; Agarwal et al., 2012)."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.relational import aggregate


def approximate_counts(df: DataFrame, keys: Sequence[str], error: float) -> DataFrame:
    """Return an ``estimated_count`` per key using a Misra-Gries sketch.

    Estimates never overcount, and undercount by at most ``error`` times the total row count. Keys rarer than that
    may be omitted. Each task keeps and shuffles ``1 / error`` counters, regardless of key cardinality.
    """
    keys, capacity = list(keys), math.ceil(1 / error)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.append(pa.table(batch))
            if sum(map(len, buffer)) > 8 * capacity:
                buffer = [_merge_and_prune_counters(buffer, keys, capacity)]
        if buffer:
            yield from _merge_and_prune_counters(buffer, keys, capacity).to_batches()

    counters_df = df.selectExpr(*keys, "1L AS seen")
    return aggregate(
        counters_df.mapInArrow(sketch_partition, counters_df.schema),
        keys,
        "sum(seen) AS estimated_count",
    )


def _merge_and_prune_counters(
    counter_tables: list[pa.Table], keys: list[str], capacity: int
) -> pa.Table:
    """Sum the counters by key, then decrement them all equally so that at most ``capacity`` remain."""
    table = pa.concat_tables(counter_tables, promote_options="default")
    totals = table.group_by(keys, use_threads=False).aggregate([("seen", "sum")])
    counts = totals["seen_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return (
        totals.select(keys).append_column("seen", pa.array(counts)).filter(counts > 0)
    )
