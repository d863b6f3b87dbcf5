import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from candlemill.analytics.correlation import (
    find_correlated_groups,
    find_correlated_pairs,
    compute_correlation_matrix,
    compute_factor_loadings,
    build_return_vectors,
)
from candlemill.analytics.portfolios import compute_risk_parity_weights
from candlemill.functions.arrays import pack_vectors
from candlemill.operators import similarity
from candlemill.operators.components import connected_components
from candlemill.operators.similarity import (
    SearchPlan,
    assign_blocks_by_angle,
    map_tiles,
    find_similar_pairs,
    build_similarity_edges,
)
from candlemill.session import BATCH_BYTES_SETTING
from tests.support import bar, make_df, collect_sorted_rows, make_bar_series, setting


@pytest.fixture(scope="module")
def market(spark):
    """Return synthetic bars and their exact correlation matrix.

    Includes pairs above and below the threshold, a long chain of correlated tickers, and edge-case tickers.
    """
    rng = np.random.default_rng(3)
    pct_returns = rng.normal(size=(400, 90)) + 0.5 * rng.normal(size=90)
    pct_returns[1:200:2] = pct_returns[0:200:2] + 0.5 * rng.normal(size=(100, 90))
    for i in range(201, 230):
        pct_returns[i] = 0.96 * pct_returns[i - 1] + 0.28 * rng.normal(size=90)
    closes = pd.DataFrame(np.cumprod(1 + pct_returns.T / 100, axis=0)).add_prefix("T")
    closes = closes.assign(
        FLAT=5.0,
        MIRROR=1 / closes.T0,
        YOUNG=closes.T0[40:],
        HOLES=closes.T0.drop([7, 8, 50]),
    )
    rows = [
        bar(offset, ticker, close)
        for ticker in closes
        for offset, close in closes[ticker].items()
    ]
    returns = closes.apply(lambda column: column.dropna().pct_change()).iloc[1:]
    return (
        make_df(spark, "stored_bars", rows),
        returns.drop(columns=["FLAT", "YOUNG"]).fillna(0).corr(),
    )


@pytest.fixture(scope="module")
def twins(spark):
    """Return about one block of unit vectors, each with one exact duplicate and low similarity to all others."""
    matrix = np.random.default_rng(1).normal(size=(2000, 64)).repeat(2, axis=0)
    vectors = pack_vectors(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).to_pylist()
    return make_df(
        spark,
        "id string, vector binary",
        [(f"{i:04d}", v) for i, v in enumerate(vectors)],
    )


@pytest.fixture
def tile_peaks(monkeypatch, tmp_path):
    """Return a function that lists the peak memory usage, in bytes, of the tiles processed so far."""

    def traced_map_tiles(df, func, schema):
        def traced_func(left, right):
            tracemalloc.start()
            result = func(left, right)
            result = result if hasattr(result, "__len__") else list(result)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()
            return result

        return map_tiles(df, traced_func, schema)

    monkeypatch.setattr(similarity, "map_tiles", traced_map_tiles)
    return lambda: [int(path.name) for path in tmp_path.iterdir()]


def get_correlated_pairs(corr_matrix: pd.DataFrame) -> dict:
    return {
        pair: value
        for pair, value in corr_matrix.stack().items()
        if pair[0] < pair[1] and value >= 0.9
    }


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        component_by_node |= dict.fromkeys(
            merged := component_by_node[a] | component_by_node[b], merged
        )
    return set(component_by_node.values())


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_pairs_match_brute_force(market, block_rows):
    bars, corr_matrix = market
    assert SearchPlan.choose(len(corr_matrix), 0.9, 0.005, block_rows).bits > 0
    expected = get_correlated_pairs(corr_matrix)
    actual = find_correlated_pairs(bars, block_rows=block_rows).collect()
    assert len({row[:2] for row in actual}) == len(actual) >= len(expected) * 0.95 > 50
    assert [row.correlation for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual], abs=1e-12
    )


def test_groups_match_brute_force(market):
    bars, corr_matrix = market
    groups = reference_components(corr_matrix.index, get_correlated_pairs(corr_matrix))
    assert max(map(len, groups)) > 20
    expected = sorted(
        (ticker, min(group), len(group)) for group in groups for ticker in group
    )
    assert collect_sorted_rows(find_correlated_groups(bars, block_rows=60)) == expected


def test_loadings_match_full_eigendecomposition(market):
    bars, corr_matrix = market
    eigvals, eigvecs = np.linalg.eigh(corr_matrix)
    actual = compute_factor_loadings(bars).toArrow().to_pandas().set_index("ticker")
    assert len(actual) == len(corr_matrix)
    np.testing.assert_allclose(
        actual.loading[corr_matrix.index],
        eigvecs[:, -1] * np.sign(eigvecs[:, -1].sum()),
        atol=1e-9,
    )
    np.testing.assert_allclose(actual.explained_share, eigvals[-1] / len(corr_matrix))


def test_correlation_is_null_when_returns_are_constant_on_overlapping_days(spark):
    rows = make_bar_series(
        [2.0**i for i in range(25)] + [3.0, 900.0], "A"
    ) + make_bar_series([1.0, 3.0] * 12, "B")
    assert collect_sorted_rows(
        compute_correlation_matrix(make_df(spark, "stored_bars", rows))
    ) == [("A", "B", 23, 0.0, None)]


def test_duplicate_vectors_produce_sparse_connected_graph(spark):
    vector = pack_vectors(np.full((1, 4), 0.5))[0].as_py()
    vectors = make_df(
        spark, "id string, vector binary", [(f"T{i}", vector) for i in range(600)]
    )
    edges = collect_sorted_rows(build_similarity_edges(vectors, 0.9, block_rows=200))
    assert len(edges) < 600 * 6
    assert len(reference_components([f"T{i}" for i in range(600)], edges)) == 1


def test_pair_search_bounds_peak_memory_per_tile(twins, tile_peaks):
    two_bucket_plan = SearchPlan(
        threshold=0.9, bits=1, tables=1, distance=40, block_rows=4096
    )
    pairs = collect_sorted_rows(
        find_similar_pairs(twins, two_bucket_plan).drop("cosine")
    )
    assert pairs == [(f"{i:04d}", f"{i + 1:04d}") for i in range(0, 4000, 2)]
    assert max(tile_peaks()) < 10 << 20


def test_edge_search_bounds_peak_memory_per_tile(twins, tile_peaks):
    edges = sorted(map(sorted, collect_sorted_rows(build_similarity_edges(twins, 0.9))))
    assert edges == [[f"{i:04d}", f"{i + 1:04d}"] for i in range(0, 4000, 2)]
    assert max(tile_peaks()) < 10 << 20


def test_return_vectors_use_small_batch_size_unless_configured(spark, market):
    with setting(spark, BATCH_BYTES_SETTING, "32m"):
        build_return_vectors(market[0])
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
        spark.conf.unset(BATCH_BYTES_SETTING)
        build_return_vectors(market[0])
        assert spark.conf.get(BATCH_BYTES_SETTING) == "4m"


def test_search_plan_scales_subquadratically():
    small_plan, large_plan = (
        SearchPlan.choose(count, 0.9, 0.005) for count in (10**6, 10**8)
    )
    assert large_plan.tables < 4 * small_plan.tables


def test_tile_pruning_preserves_connected_components(spark):
    angles = np.cumsum(np.random.default_rng(0).exponential(0.01, 300))
    points = pack_vectors(np.column_stack([np.cos(angles), np.sin(angles)])).to_pylist()
    vectors = make_df(spark, "id string, vector binary", zip(map(str, angles), points))
    ids = [*map(str, angles)]
    threshold = float(np.cos(0.03))
    assert (
        assign_blocks_by_angle(vectors, threshold, 10)
        .selectExpr("max(last_partner - first_partner)")
        .first()[0]
        < 8
    )
    expected_edges = [
        (str(a), str(b)) for a, b in zip(angles, angles[1:]) if b - a <= 0.03
    ]
    assert reference_components(
        ids, collect_sorted_rows(build_similarity_edges(vectors, threshold, 10))
    ) == reference_components(ids, expected_edges)


def test_risk_parity_equalizes_risk_contributions(market):
    bars, corr_matrix = market
    closes = (
        bars.toArrow()
        .to_pandas()
        .pivot(index="date", columns="ticker", values="close")[corr_matrix.index]
    )
    sample_cov = (
        closes.apply(lambda column: column.dropna().pct_change())
        .iloc[1:]
        .fillna(0)
        .cov()
        .to_numpy()
    )
    shrunk_cov = 0.9 * sample_cov + 0.1 * np.diag(sample_cov.diagonal())
    actual = compute_risk_parity_weights(bars).toArrow().to_pandas().set_index("ticker")
    weights = actual.weight[corr_matrix.index].to_numpy()
    risk_contributions = weights * (shrunk_cov @ weights)
    assert (
        len(actual) == len(corr_matrix)
        and weights.min() > 0
        and weights.sum() == pytest.approx(1)
    )
    np.testing.assert_allclose(risk_contributions, risk_contributions.mean(), rtol=1e-9)
    np.testing.assert_allclose(
        actual.volatility[corr_matrix.index], np.sqrt(sample_cov.diagonal())
    )
    np.testing.assert_allclose(
        actual.portfolio_volatility, np.sqrt(risk_contributions.sum())
    )


def test_single_ticker_gets_full_weight(spark):
    (row,) = compute_risk_parity_weights(
        make_df(spark, "stored_bars", make_bar_series([1.0, 2.0] * 31))
    ).collect()
    assert (row.weight, row.portfolio_volatility) == pytest.approx((1, row.volatility))


@pytest.mark.parametrize("finishing_edges", [0, 40, 10_000])
def test_connected_components_match_reference(spark, finishing_edges):
    rng = random.Random(5)
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(60)]
    edges += [("hub", f"spoke{i}") for i in range(50)]
    edges += [tuple(map(str, rng.sample(range(120), 2))) for _ in range(60)] * 2
    labels = (
        connected_components(
            make_df(spark, "a string, b string", edges), finishing_edges
        )
        .toArrow()
        .to_pandas()
    )
    assert labels.node.is_unique
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {
        frozenset(nodes) for _, nodes in labels.groupby("component").node
    } == expected
