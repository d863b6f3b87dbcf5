"""Correlation analysis across tickers: pairwise correlations, correlated groups and factor loadings.

Each ticker's daily returns form one vector, whose length is bounded by the number of calendar days. Spark partitions
and shuffles the vectors, and tasks process them with block matrix multiplication.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import (
    align_to_axis,
    pack_vectors,
    iter_chunks,
    unpack_vectors,
)
from candlemill.functions.relational import aggregate
from candlemill.operators.components import connected_components
from candlemill.operators.daily import build_return_series
from candlemill.operators.lookup import salted_join
from candlemill.operators.similarity import (
    BLOCK_ROWS,
    SearchPlan,
    assign_blocks_by_hash,
    map_tiles,
    find_similar_pairs,
    build_similarity_edges,
    sum_over_batches,
)
from candlemill.session import limit_arrow_batch_size
from candlemill.sources.scratch import staged

MIN_RETURNS = 60
HIGH_CORRELATION_THRESHOLD = 0.9
MATRIX_BLOCK_ROWS = 128


def filter_most_traded(bars: DataFrame, top_n: int) -> DataFrame:
    """Filter bars to the ``top_n`` tickers by total volume."""
    volumes = aggregate(
        bars, ["ticker"], "coalesce(sum(CAST(volume AS decimal(19, 0))), 0) AS traded"
    )
    return bars.join(
        F.broadcast(volumes.orderBy(F.desc("traded"), "ticker").limit(top_n)),
        "ticker",
        "left_semi",
    )


def compute_correlation_matrix(
    bars: DataFrame, top_n: int = 500, min_days: int = 20
) -> DataFrame:
    """Compute covariance and correlation for each pair of the ``top_n`` most traded tickers over their common days."""

    def correlate_blocks(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        sides = [
            (side["days"].combine_chunks(), side["returns"].combine_chunks())
            for side in (left, right)
        ]
        axis = np.union1d(*(days.flatten() for days, _ in sides))
        common_days, covariance, correlation = _compute_pairwise_stats(
            *(align_to_axis(days, values, axis, np.nan) for days, values in sides)
        )
        rows, columns = np.nonzero(
            np.triu(common_days >= min_days, 1)
            if left is right
            else common_days >= min_days
        )
        yield pa.table(
            {
                "a": left["id"].take(rows),
                "b": right["id"].take(columns),
                "common_days": common_days[rows, columns].astype(np.int64),
                "covariance": covariance[rows, columns],
                "correlation": pa.array(correlation[rows, columns], from_pandas=True),
            }
        )

    series = build_return_series(filter_most_traded(bars, top_n), min_days).selectExpr(
        "ticker AS id",
        "days",
        "returns",
        "0L AS bucket",
        f"{math.ceil(top_n / MATRIX_BLOCK_ROWS)} AS blocks",
    )
    schema = (
        "a string, b string, common_days bigint, covariance double, correlation double"
    )
    pairs = map_tiles(assign_blocks_by_hash(series), correlate_blocks, schema)
    return pairs.selectExpr(
        "least(a, b) AS ticker_a", "greatest(a, b) AS ticker_b", "* EXCEPT (a, b)"
    )


def build_return_vectors(
    bars: DataFrame, min_returns: int = MIN_RETURNS
) -> tuple[DataFrame, int]:
    """Return mean-centred unit vectors of daily returns and an upper bound on the vector count.

    The dot product of two vectors is their Pearson correlation. Each vector has one entry per day on which any ticker
    has a return, with missing returns filled with 0. Tickers with fewer than ``min_returns`` returns or a constant
    vector are excluded. ``deviation`` is the sample standard deviation of the entries before normalisation.
    The rows are wide, so this calls ``limit_arrow_batch_size`` on the session.
    """
    limit_arrow_batch_size(bars.sparkSession)
    series = staged(build_return_series(bars, 1))
    days, eligible_count = (
        series.selectExpr("posexplode(days) AS (place, day)")
        .selectExpr(
            "sort_array(collect_set(day))", f"count_if(place = {min_returns - 1})"
        )
        .first()
    )
    axis = np.array(days)

    def standardise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            matrix = align_to_axis(chunk["days"], chunk["returns"], axis, 0.0)
            has_variance = np.ptp(matrix, axis=1) > 0
            centred = (matrix - matrix.mean(axis=1, keepdims=True))[has_variance]
            norms = np.linalg.norm(centred, axis=1)
            unit_vectors = pack_vectors(centred / norms[:, None])
            stddevs = norms / math.sqrt(max(len(axis) - 1, 1))
            yield pa.record_batch(
                {
                    "id": chunk["ticker"].filter(has_variance),
                    "vector": unit_vectors,
                    "deviation": stddevs,
                }
            )

    eligible_series = series.where(f"size(days) >= {min_returns}")
    return (
        eligible_series.mapInArrow(
            standardise, "id string, vector binary, deviation double"
        ),
        eligible_count,
    )


def find_correlated_pairs(
    bars: DataFrame,
    threshold: float = HIGH_CORRELATION_THRESHOLD,
    false_negative_rate: float = 0.005,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ticker pairs with a correlation of at least ``threshold``.

    Each qualifying pair is missed with probability at most ``false_negative_rate``.
    """
    vectors, max_vector_count = build_return_vectors(bars)
    pairs = find_similar_pairs(
        vectors,
        SearchPlan.choose(max_vector_count, threshold, false_negative_rate, block_rows),
    )
    return pairs.toDF("ticker_a", "ticker_b", "correlation")


def find_correlated_groups(
    bars: DataFrame,
    threshold: float = HIGH_CORRELATION_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group tickers into connected components, linking pairs with a correlation of at least ``threshold``.

    The search is exact: no connection is missed, regardless of input size.
    """
    vectors, _ = build_return_vectors(bars)
    edges = build_similarity_edges(vectors, threshold, block_rows)
    labelled_nodes = vectors.selectExpr("id AS node").join(
        connected_components(edges), "node", "left"
    )
    members = staged(
        labelled_nodes.selectExpr(
            "node AS ticker", "coalesce(component, node) AS component"
        )
    )
    groups = aggregate(
        members, ["component"], "min(ticker) AS group_ticker", "count(*) AS group_size"
    )
    return salted_join(members, groups, "component", "ticker").drop("component")


def compute_factor_loadings(bars: DataFrame) -> DataFrame:
    """Compute each ticker's entry in the correlation matrix's leading eigenvector, and the explained variance ratio.

    With the unit vectors as the rows of Z, the correlation matrix is Z Z'. It has the same leading eigenvalue as the
    Gram matrix Z' Z, which is days by days regardless of the ticker count. Spark aggregates the Gram matrix, and only
    its eigendecomposition runs on the driver.
    """
    vectors, _ = build_return_vectors(bars)
    packed_gram = sum_over_batches(vectors, _compute_gram_matrix)
    weights, explained_ratio = (
        _compute_leading_factor(packed_gram) if packed_gram.any() else (None, 0.0)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "ticker": chunk["id"],
                    "loading": unpack_vectors(chunk["vector"]) @ weights,
                }
            )

    return vectors.mapInArrow(project, "ticker string, loading double").withColumn(
        "explained_share", F.lit(explained_ratio)
    )


def _compute_gram_matrix(slab: pa.RecordBatch) -> np.ndarray:
    """Return the packed lower triangle of [Z 1]' [Z 1], whose last row holds the vector sum and count."""
    matrix = np.column_stack([unpack_vectors(slab["vector"]), np.ones(len(slab))])
    return (matrix.T @ matrix)[np.tril_indices(matrix.shape[1])]


def _compute_leading_factor(packed_gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the projection weights that map a unit vector to its loading, and the explained variance ratio."""
    size = math.isqrt(2 * len(packed_gram))
    gram = np.zeros((size, size))
    gram[np.tril_indices(size)] = packed_gram
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1], UPLO="L")
    weights = eigenvectors[:, -1] / math.sqrt(eigenvalues[-1])
    return (weights if gram[-1, :-1] @ weights >= 0 else -weights), float(
        eigenvalues[-1] / gram[-1, -1]
    )


def _compute_pairwise_stats(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute common day count, covariance and correlation for each left/right row pair. NaN marks a missing day."""
    has_x, has_y = (1.0 - np.isnan(side) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    common_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        xx = sum_sq_x - sum_x**2 / common_days
        yy = sum_sq_y - sum_y**2 / common_days
        xy = x @ y.T - sum_x * sum_y / common_days
        # Recompute pairs where either series is nearly constant on the common days to avoid catastrophic cancellation.
        for i, j in np.argwhere(
            (common_days > 1) & ((xx <= 1e-4 * sum_sq_x) | (yy <= 1e-4 * sum_sq_y))
        ):
            pair = np.stack([left[i], right[j]])[:, has_x[i] * has_y[j] > 0]
            (xx[i, j], xy[i, j]), (_, yy[i, j]) = np.cov(pair - pair[:, :1]) * (
                common_days[i, j] - 1
            )
        return (
            common_days,
            xy / (common_days - 1),
            np.clip(xy / np.sqrt(xx * yy), -1, 1),
        )
