"""Exponential moving averages (EMAs) over series of any length.

Each average depends on the previous one, which no window function can express. Spark partitions and sorts the
rows, and a small NumPy helper solves the recurrence over each sorted partition, one Arrow batch at a time.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.operators.series import SegmentedSeries


def with_exponential_averages(
    df: DataFrame, series: SegmentedSeries, value_col: str, decays: Mapping[str, float]
) -> DataFrame:
    """Add one EMA of ``value_col`` per entry in ``decays``. ``df`` must be segmented, with overlap rows removed.

    Each EMA starts at the first value and is updated as ``decay * previous + (1 - decay) * value``.
    Segments are first averaged independently, then corrected by adding ``offset * decay ** position``, where
    ``offset`` is the true EMA just before the segment minus the segment's first value.
    """
    averages_df = _compute_segment_averages(df, series, value_col, decays)
    if not series.is_cut:
        return averages_df.drop("position")
    offsets_df = _compute_segment_offsets(
        _compute_segment_averages(df.filter("segment != 0"), series, value_col, decays),
        series,
        value_col,
        decays,
    )
    return averages_df.join(
        F.broadcast(offsets_df), series.partition, "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{name} + coalesce({name}_offset * pow({decay}D, position), 0) AS {name}"
            for name, decay in decays.items()
        ),
    )


def _compute_segment_averages(
    df: DataFrame, series: SegmentedSeries, value_col: str, decays: Mapping[str, float]
) -> DataFrame:
    numbered_df = df.selectExpr("*", f"row_number() OVER ({series.over}) AS position")
    recurrences = {
        name: (f"{decay}D", f"{1 - decay}D * {value_col}", value_col)
        for name, decay in decays.items()
    }
    return _apply_recurrences(numbered_df, series, recurrences)


def _compute_segment_offsets(
    averages_df: DataFrame,
    series: SegmentedSeries,
    value_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Compute one row of EMA corrections per segment by solving a recurrence for the true end-of-segment EMAs."""
    segment_series = SegmentedSeries(series.keys, "segment")
    summaries_df = aggregate(
        averages_df,
        series.partition,
        "count(*) AS size",
        f"min_by({value_col}, position) AS opening",
        *(f"max_by({name}, position) AS {name}_alone" for name in decays),
    ).selectExpr("*", f"row_number() OVER ({segment_series.over}) AS position")
    recurrences = {
        name: (
            f"pow({decay}D, size)",
            f"{name}_alone - pow({decay}D, size) * opening",
            f"{name}_alone",
        )
        for name, decay in decays.items()
    }
    offset_exprs = (
        f"{segment_series.before(name)} - opening AS {name}_offset" for name in decays
    )
    return _apply_recurrences(summaries_df, segment_series, recurrences).selectExpr(
        *series.partition, *offset_exprs
    )


def _apply_recurrences(
    df: DataFrame,
    series: SegmentedSeries,
    recurrences: Mapping[str, tuple[str, str, str]],
) -> DataFrame:
    """Add a column for each ``name: (coefficient, addend, initial)`` in ``recurrences``.

    The column equals ``initial`` at position 1, then follows ``y[i] = coefficient * y[i - 1] + addend``.
    """
    output_cols = list(recurrences)
    terms_df = df.sortWithinPartitions(*series.partition, series.order).selectExpr(
        "*",
        *(
            f"IF(position = 1, {initial}, {addend}) AS {name}"
            for name, (_, addend, initial) in recurrences.items()
        ),
        *(
            f"IF(position = 1, 0D, {coefficient}) AS {name}_keep"
            for name, (coefficient, _, _) in recurrences.items()
        ),
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_values = dict.fromkeys(output_cols, 0.0)
        for batch in batches:
            for name in output_cols:
                solution = solve_linear_recurrence(
                    batch[f"{name}_keep"].to_numpy(),
                    batch[name].to_numpy(),
                    last_values[name],
                )
                last_values[name] = solution[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(solution)
                )
            yield batch.drop_columns([f"{name}_keep" for name in output_cols])

    return terms_df.mapInArrow(solve_partition, terms_df.schema[: -len(output_cols)])


def solve_linear_recurrence(
    coefficients: np.ndarray, addends: np.ndarray, before: float
) -> np.ndarray:
    """Solve ``y[i] = coefficients[i] * y[i - 1] + addends[i]`` by recursive doubling, seeded with ``before``.

    A zero coefficient resets the recurrence, even after an infinite or NaN value.
    """
    coefficients = np.append(0.0, coefficients)
    solution = np.append(before, addends)
    stride = 1
    while coefficients.any():
        solution[stride:] += coefficients[stride:] * np.where(
            coefficients[stride:] == 0, 0.0, solution[:-stride]
        )
        coefficients[stride:] = coefficients[stride:] * coefficients[:-stride]
        stride *= 2
    return solution[1:]
