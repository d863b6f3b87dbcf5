"""K-means clustering of tickers into risk classes by median absolute return and liquidity."""

import logging

import numpy as np
from pyspark.sql import DataFrame

from candlemill.functions.relational import aggregate
from candlemill.operators.daily import get_daily_returns
from candlemill.sources.scratch import staged

logger = logging.getLogger(__name__)

FEATURES = ("typical_move", "log_volume")

# Grid cells per unit of asinh(z). A z-score is bounded by the square root of the row count, so the grid
# stays within about 750 by 750 cells for any number of tickers, and is sparsely populated.
GRID_DENSITY = 32
RESTARTS = 40
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.01


def compute_risk_features(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each ticker's median absolute daily return and the log of its mean positive volume."""
    abs_returns = aggregate(
        get_daily_returns(bars),
        ["ticker"],
        "sort_array(collect_list(abs(day_return))) AS moves",
    )
    medians = abs_returns.filter(f"size(moves) >= {min_returns}").selectExpr(
        "ticker",
        "(moves[(size(moves) - 1) DIV 2] + moves[size(moves) DIV 2]) / 2 AS typical_move",
    )
    volumes = aggregate(
        bars.filter("volume > 0"), ["ticker"], "ln(avg(volume)) AS log_volume"
    )
    return medians.join(volumes, "ticker", "left").fillna(0.0, "log_volume")


def cluster_by_risk(bars: DataFrame, k: int = 4) -> DataFrame:
    """Return the output of ``compute_risk_features`` with a ``cluster_id`` in ``[0, k)``."""
    return assign_clusters(staged(compute_risk_features(bars)), k)


def assign_clusters(features: DataFrame, k: int) -> DataFrame:
    """Add ``cluster_id`` by k-means on the standardised features. IDs increase with the centroid's ``typical_move``.

    A single k-means run often ends in a poor local optimum, and restarts over all rows are expensive. The restarts
    therefore run on a grid summary of bounded size, and Spark refines the best result over all rows.
    """
    moments = features.selectExpr(
        *(
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in FEATURES
        )
    ).first()
    z_scores = (
        f"({name} - ({mean}D)) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in zip(FEATURES, moments)
    )
    points = features.selectExpr(
        "*", *(f"{expr} AS {axis}" for expr, axis in zip(z_scores, "xy"))
    )
    cell_keys = [f"floor(asinh({axis}) * {GRID_DENSITY})" for axis in "xy"]
    grid = np.array(
        [
            row[2:]
            for row in aggregate(
                points, cell_keys, "avg(x)", "avg(y)", "count(*)"
            ).collect()
        ]
    )
    if not len(grid):
        return features.selectExpr("*", "0 AS cluster_id")
    centroids = _refine_centroids(
        points, _select_initial_centroids(grid[:, :2], grid[:, 2], k), k
    )
    return points.selectExpr(
        *features.columns, f"{_nearest_centroid_expr(centroids)}.id AS cluster_id"
    )


def _refine_centroids(
    points: DataFrame, centroids: list[tuple[float, float]], k: int
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm in Spark.

    While there are fewer than ``k`` clusters, seed a new one with the point farthest from its centroid, ignoring
    clusters whose points are all identical.
    """
    for _ in range(MAX_ITERATIONS):
        clusters = aggregate(
            points.selectExpr(
                "x", "y", f"{_nearest_centroid_expr(centroids)} AS nearest"
            ),
            ["nearest.id"],
            "struct(avg(x), avg(y)) AS centre",
            "min(x) < max(x) OR min(y) < max(y) AS is_mixed",
            "max(struct(nearest.distance, x, y)) AS farthest",
        ).collect()
        updated = sorted(tuple(cluster.centre) for cluster in clusters)
        farthest_points = [cluster.farthest for cluster in clusters if cluster.is_mixed]
        if len(updated) < k and farthest_points:
            updated = sorted([*updated, max(farthest_points)[1:]])
        elif len(updated) == len(centroids) and np.allclose(
            updated, centroids, atol=CONVERGENCE_TOLERANCE
        ):
            break
        centroids = updated
    else:
        logger.warning("The clusters had not settled after %d passes.", MAX_ITERATIONS)
    return centroids


def _nearest_centroid_expr(centroids: list[tuple[float, float]]) -> str:
    candidates = (
        f"struct(pow(x - ({x}D), 2) + pow(y - ({y}D), 2) AS distance, {cluster_id} AS id)"
        for cluster_id, (x, y) in enumerate(centroids)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _select_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int
) -> list[tuple[float, float]]:
    rng = np.random.default_rng(0)
    return min(
        _weighted_kmeans(cells, weights, min(k, len(cells)), rng)
        for _ in range(RESTARTS)
    )[1]


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[tuple[float, float]]]:
    """Run weighted k-means once with k-means++ initialisation, and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, 0] - centroids[:, :1]) ** 2 + (
            cells[:, 1] - centroids[:, 1:]
        ) ** 2

    centroids = rng.choice(cells, 1, p=weights / weights.sum())
    while len(centroids) < k:
        sampling_weights = weights * squared_distances(centroids).min(axis=0)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(cells, 1, p=sampling_weights / sampling_weights.sum()),
            ]
        )
    for _ in range(MAX_ITERATIONS):
        membership = (
            squared_distances(centroids).argmin(axis=0)
            == np.arange(len(centroids))[:, None]
        ) * weights
        membership = membership[membership.any(axis=1)]
        previous, centroids = centroids, membership @ cells / membership.sum(
            axis=1, keepdims=True
        )
        if (
            previous.shape == centroids.shape
            and np.abs(previous - centroids).max() < CONVERGENCE_TOLERANCE / 2
        ):
            break
    return float(weights @ squared_distances(centroids).min(axis=0)), sorted(
        map(tuple, centroids.tolist())
    )
