"""Row-wise statistics over a short window frame stored as lagged columns. Nulls are ignored.

A sliding window aggregate recomputes its entire frame for every row, outside whole-stage codegen. Fetching the
frame with ``lag`` and doing the arithmetic in a projection gives the same results in a fraction of the time.
"""

from collections.abc import Iterable, Sequence


def frame_columns(column: str, window_size: int) -> list[str]:
    """Return the names of ``column`` and the lagged columns added by ``Series.lagged``, newest first."""
    return [column, *(f"{column}_{lag}" for lag in range(1, window_size))]


def count_of(values: Iterable[str]) -> str:
    """Count the non-null values."""
    return f"({' + '.join(f'IF({value} IS NULL, 0D, 1D)' for value in values)})"


def sum_of(values: Iterable[str]) -> str:
    """Compute the sum, or 0 if all values are null."""
    return f"({' + '.join(f'coalesce({value}, 0)' for value in values)})"


def mean_of(values: Sequence[str]) -> str:
    """Compute the mean, or null if all values are null."""
    return f"try_divide({sum_of(values)}, {count_of(values)})"


def stddev_of(values: Sequence[str]) -> str:
    """Compute the sample standard deviation, or null for fewer than two non-null values.

    Values are shifted by the first non-null value, so large prices lose no precision and equal ones give exactly 0.
    """
    deltas = [f"({value} - coalesce({', '.join(values)}))" for value in values[1:]]
    return _stddev_from_sums(
        count_of(values),
        sum_of(deltas),
        sum_of(f"{delta} * {delta}" for delta in deltas),
    )


def pooled_stddev_of(
    counts: Sequence[str], means: Sequence[str], stddevs: Sequence[str]
) -> str:
    """Compute the combined sample standard deviation of several frames from each frame's count, mean and stddev."""
    deltas = [f"({mean} - coalesce({', '.join(means)}))" for mean in means]
    count = sum_of(counts)
    total = sum_of(f"{n} * {delta}" for n, delta in zip(counts, deltas))
    sum_squares = sum_of(
        f"coalesce(({n} - 1) * {stddev} * {stddev}, 0) + {n} * {delta} * {delta}"
        for n, stddev, delta in zip(counts, stddevs, deltas)
    )
    return _stddev_from_sums(count, total, sum_squares)


def _stddev_from_sums(count: str, total: str, sum_squares: str) -> str:
    return f"sqrt(try_divide({sum_squares} - try_divide({total} * {total}, {count}), {count} - 1))"
