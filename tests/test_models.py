"""Test the models against brute-force reference fits and on synthetic data with known ground truth."""

import math
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from candlemill.models import regimes
from candlemill.models.anomalies import score_bars
from candlemill.models.clusters import FEATURES, assign_clusters, cluster_by_risk
from candlemill.models.forecasts import forecast_direction, forecast_volatility
from candlemill.models.garch import START_ALPHAS, START_BETAS, fit_garch
from candlemill.operators.daily import get_daily_returns
from candlemill.operators.series import SEGMENT_ROWS_SETTING
from candlemill.sources.inputs import Inputs
from tests.support import bar, day, make_df, run_sql, make_bar_series, setting

CUTOFF = datetime(2024, 10, 1)
FEATURE_SCHEMA = "typical_move double, log_volume double"

EXAMPLES_SQL = """
    WITH returns AS (
        SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS r
        FROM stored_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
    ), frames AS (
        SELECT *, list(r) OVER (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING) AS f FROM returns
    ), measures AS (
        SELECT ticker, date AS bar_time, r, list_avg(f[-7:]) AS m7, list_avg(f[-10:]) AS m10,
               list_stddev_samp(f[-7:]) AS v7, list_stddev_samp(f[-10:]) AS v10, list_stddev_samp(f) AS v60
        FROM frames
    )
    SELECT *, lead(if(v10 > 1e-6, v10, NULL), 10) OVER w AS actual, lead(bar_time, 10) OVER w AS actual_time,
           (lead(r) OVER w > 0)::DOUBLE AS went_up, lead(bar_time) OVER w AS next_time
    FROM measures WINDOW w AS (PARTITION BY ticker ORDER BY bar_time)
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_folder):
    if request.param == "sample":
        return data_root / "sf0.01"
    request.getfixturevalue("short_segments")
    return awkward_folder


def read_stored_bars(spark, folder):
    return Inputs(spark, str(folder)).read("stored_bars")


def index_by_bar(table) -> pd.DataFrame:
    return table.to_pandas().set_index(["ticker", "bar_time"], drop=False).sort_index()


def make_bars_from_returns(spark, returns_by_ticker: dict[str, np.ndarray]):
    closes = {
        ticker: 50 * np.cumprod(np.append(1, 1 + returns))
        for ticker, returns in returns_by_ticker.items()
    }
    return make_df(
        spark,
        "stored_bars",
        [row for ticker in closes for row in make_bar_series(closes[ticker], ticker)],
    )


def test_volatility_forecast_matches_least_squares_fit(spark, folder):
    examples = index_by_bar(run_sql(EXAMPLES_SQL, folder)).query(
        "v7 > 1e-6 and v10 > 1e-6 and v60 > 1e-6"
    )
    design_matrix = np.log(examples[["v7", "v10", "v60"]]).assign(one=1.0)
    train_mask = examples.actual.notna() & (examples.actual_time < CUTOFF)
    test_mask = examples.bar_time >= CUTOFF
    weights = np.linalg.lstsq(
        design_matrix[train_mask], np.log(examples.actual[train_mask])
    )[0]
    predictions = index_by_bar(
        forecast_volatility(read_stored_bars(spark, folder), CUTOFF).toArrow()
    )
    assert predictions.index.equals(examples.index[test_mask])
    np.testing.assert_allclose(
        predictions.actual, examples.actual[test_mask], rtol=1e-9
    )
    np.testing.assert_allclose(
        predictions.forecast, np.exp(design_matrix[test_mask] @ weights), rtol=1e-7
    )


def test_direction_forecast_matches_logistic_regression(spark, folder):
    examples = (
        index_by_bar(run_sql(EXAMPLES_SQL, folder))
        .query("v10 > 1e-6")
        .dropna(subset="r")
    )
    design_matrix = (
        examples[["r", "m7", "m10"]]
        .div(examples.v10, axis=0)
        .clip(-3, 3)
        .assign(one=1.0)
    )
    train_mask = examples.went_up.notna() & (examples.next_time < CUTOFF)
    test_mask = examples.bar_time >= CUTOFF
    x = design_matrix[train_mask].to_numpy()
    y = examples.went_up[train_mask].to_numpy()
    weights = np.zeros(4)
    for _ in range(200):
        weights += 4 * np.linalg.lstsq(x, y - 1 / (1 + np.exp(-x @ weights)))[0]
    predictions = index_by_bar(
        forecast_direction(read_stored_bars(spark, folder), CUTOFF).toArrow()
    )
    assert predictions.index.equals(examples.index[test_mask])
    np.testing.assert_array_equal(
        predictions.went_up.astype(float), examples.went_up[test_mask]
    )
    np.testing.assert_allclose(
        predictions.up_probability,
        1 / (1 + np.exp(-design_matrix[test_mask] @ weights)),
        atol=1e-4,
    )


def test_forecasts_have_a_fallback_without_training_data(spark):
    bars = make_df(spark, "stored_bars", make_bar_series([1.0, 2.0, 1.0]))
    assert forecast_direction(bars, day(0)).first().up_probability == 0.5
    assert forecast_volatility(bars, day(0)).first().forecast == pytest.approx(
        np.std([1, -0.5], ddof=1)
    )


def compute_kmeans_cost(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the within-cluster sum of squares of the standardized points for each row of ``labels``."""
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    membership = np.atleast_2d(labels)[:, None, :] == np.arange(4)[:, None]
    return (points**2).sum() - (
        ((membership @ points) ** 2).sum(axis=2) / membership.sum(axis=2).clip(1)
    ).sum(axis=1)


def test_clustering_matches_brute_force_optimum(spark, awkward_folder):
    bars = read_stored_bars(spark, awkward_folder).where("ticker != 'TWIN'")
    actual = (
        cluster_by_risk(bars).toArrow().to_pandas().set_index("ticker").sort_index()
    )
    returns, volumes = (
        df.toArrow().to_pandas().set_index("ticker")
        for df in (get_daily_returns(bars), bars)
    )
    np.testing.assert_allclose(
        actual.typical_move,
        returns.day_return.abs().groupby("ticker").median()[actual.index],
    )
    mean_volumes = volumes.volume[volumes.volume > 0].groupby("ticker").mean()
    np.testing.assert_allclose(actual.log_volume, np.log(mean_volumes[actual.index]))
    points = actual[list(FEATURES)].to_numpy()
    min_cost = compute_kmeans_cost(
        points, np.array(list(product(range(4), repeat=len(points))))
    ).min()
    assert compute_kmeans_cost(points, actual.cluster_id.to_numpy()) == pytest.approx(
        min_cost
    )


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([(0.1, 3.0)] * 7, 1),
        ([(0.1, 3.0), (0.2, 3.0), (0.7, 3.0)] * 3, 3),
        (
            [(0.1, 3.0), (0.1, 3.000001), (0.1, 3.000002), (0.1, 3.000003), (0.9, 9.0)],
            4,
        ),
    ],
)
def test_assigns_four_clusters_unless_too_few_distinct_points(spark, points, clusters):
    actual = assign_clusters(make_df(spark, FEATURE_SCHEMA, points), 4).collect()
    assert {row.cluster_id for row in actual} == set(range(clusters))


def reference_garch(
    returns: np.ndarray, omega: float, alpha: float, beta: float
) -> tuple[float, float]:
    variance = float(np.mean(returns**2))
    log_likelihood = 0.0
    for daily_return in returns.tolist():
        log_likelihood -= (
            math.log(2 * math.pi * variance) + daily_return**2 / variance
        ) / 2
        variance = omega + alpha * daily_return**2 + beta * variance
    return log_likelihood, math.sqrt(variance)


def test_garch_likelihood_is_no_worse_than_initial_grid(spark, folder):
    bars = read_stored_bars(spark, folder)
    returns_by_ticker = (
        get_daily_returns(bars)
        .toArrow()
        .to_pandas()
        .sort_values("bar_day")
        .groupby("ticker")
        .day_return
    )
    fits = fit_garch(bars).collect()
    assert {fit.ticker for fit in fits} == {
        ticker
        for ticker, values in returns_by_ticker
        if len(values) >= 100 and values.any()
    }
    for fit in fits:
        returns = returns_by_ticker.get_group(fit.ticker).to_numpy()
        assert fit.return_count == len(returns)
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        assert fit[-2:] == pytest.approx(
            reference_garch(returns, fit.omega, fit.alpha, fit.beta), rel=1e-9
        )
        grid = [
            (np.mean(returns**2) * (1 - a - b), a, b)
            for a, b in product(START_ALPHAS, START_BETAS)
            if a + b < 1
        ]
        assert (
            fit.log_likelihood
            >= max(reference_garch(returns, *params)[0] for params in grid) - 1e-6
        )


def test_garch_recovers_known_parameters(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(1).normal(size=8000):
        returns.append(shock * math.sqrt(variance))
        variance = 7e-6 + 0.15 * returns[-1] ** 2 + 0.78 * variance
    fit = fit_garch(make_bars_from_returns(spark, {"AAA": np.array(returns)})).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.15, 0.78), abs=0.03)


def test_regimes_are_recovered_regardless_of_chunk_size(spark, monkeypatch):
    rng = np.random.default_rng(2)
    true_states = {
        f"T{n}": np.cumsum(rng.random(3000 if n == 0 else 400) < 0.02) % 2 == 1
        for n in range(10)
    }
    returns = {
        ticker: rng.normal(0, np.where(is_turbulent, 3, 1)) / rng.uniform(80, 900)
        for ticker, is_turbulent in true_states.items()
    }
    edge_case_bars = make_df(
        spark,
        "stored_bars",
        make_bar_series([5.0] * 9, "FLAT")
        + make_bar_series([1.0, None, 0.0, 2.0], "ODD"),
    )
    bars = make_bars_from_returns(spark, returns).unionByName(edge_case_bars)
    with setting(spark, SEGMENT_ROWS_SETTING, 700):
        chunked = index_by_bar(regimes.label_regimes(bars).toArrow())
    assert len(chunked) == bars.count() and chunked.index.is_unique
    assert chunked.turbulent_probability.between(0, 1).all()
    is_correct = np.concatenate(
        [
            (chunked.regime[ticker][1:] == "turbulent") == is_turbulent
            for ticker, is_turbulent in true_states.items()
        ]
    )
    assert is_correct.mean() > 0.9
    monkeypatch.setattr(regimes, "PIECE_BARS", 10_000)
    unchunked = index_by_bar(regimes.label_regimes(bars).toArrow())
    np.testing.assert_allclose(
        chunked.turbulent_probability,
        unchunked.turbulent_probability,
        rtol=0,
        atol=1e-9,
    )


def test_regimes_match_reference_forward_backward_across_zero_return_periods(
    spark, monkeypatch
):
    model = regimes.RegimeModel(np.array([0.6, 4.0]), np.array([0.002, 0.004]))
    monkeypatch.setattr(regimes, "fit_regimes", lambda _: model)
    monkeypatch.setattr(regimes, "PIECE_BARS", 37)
    simulated_returns = np.random.default_rng(6).normal(
        0, np.repeat([0.03, 0, 0.01, 0, 0.03], [60, 400, 5, 300, 30])
    )
    bars = make_bars_from_returns(spark, {"LONG": simulated_returns})
    with setting(spark, SEGMENT_ROWS_SETTING, 150), setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3
    ):
        actual = index_by_bar(regimes.label_regimes(bars).toArrow())

    returns = actual.daily_return.fillna(0).to_numpy()
    scaled = np.minimum(
        np.abs(returns) / regimes.build_return_pieces(bars).first().scale,
        regimes.MOVE_CLIP,
    )[:, None]
    emissions = np.where(
        scaled > 0,
        np.exp(-(scaled**2) / model.variances / 2) / np.sqrt(model.variances),
        1,
    )
    transition_matrix = np.array([[0.998, 0.002], [0.004, 0.996]])
    forward = [emissions[0] * [2, 1]]
    backward = [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
        forward.append(
            forward[-1] @ transition_matrix * forward_emission / forward[-1].sum()
        )
        backward.append(
            transition_matrix @ (backward_emission * backward[-1]) / backward[-1].sum()
        )
    weights = np.array(forward) * backward[::-1]
    np.testing.assert_allclose(
        actual.turbulent_probability,
        weights[:, 1] / weights.sum(axis=1),
        rtol=0,
        atol=1e-9,
    )


def test_flags_injected_anomalies_but_not_holdout_bars(spark):
    rng = np.random.default_rng(4)
    history, holdout = [], []
    for ticker, volatility in {"CALM": 0.002, "USUAL": 0.015, "WILD": 0.04}.items():
        closes = 40 * np.exp(np.cumsum(rng.normal(0, volatility, 206)))
        for i, (open_price, close) in enumerate(zip(closes, closes[1:])):
            high = max(open_price, close) * (1 + volatility * rng.random())
            low = min(open_price, close) * (1 - volatility * rng.random())
            row = bar(
                i,
                ticker,
                close,
                open=open_price,
                high=high,
                low=low,
                volume=int(rng.lognormal(12, 0.3)),
            )
            (history if i < 200 else holdout).append(row)
    history += [
        bar(199.5, "CALM", 4000.0),
        bar(198.5, "CALM", None),
        bar(150.5, "WILD", 0.0),
    ]
    bar_time, ticker, *prices, volume, fetch_time = holdout[5]
    holdout.append((bar_time, "UNSEEN", *prices, volume, fetch_time))
    anomalies = {
        "price_jump": (
            bar_time,
            ticker,
            *(10 * price for price in prices),
            volume,
            fetch_time,
        ),
        "volume_change": (bar_time, ticker, *prices, volume * 1000, fetch_time),
        "high_to_low": (
            bar_time,
            ticker,
            prices[0],
            10 * prices[1],
            *prices[2:],
            volume,
            fetch_time,
        ),
        "outside_range": (
            bar_time,
            ticker,
            prices[0],
            prices[2],
            prices[1],
            prices[3],
            volume,
            fetch_time,
        ),
    }
    incoming = [(0, *row) for row in holdout] + [
        (n + 1, *row) for n, row in enumerate(anomalies.values())
    ]
    batches = make_df(spark, "batch_bars", [*incoming, (9, *bar(200, close=None))])
    scores = sorted(
        score_bars(make_df(spark, "stored_bars", history), batches).collect()
    )
    assert [row.is_anomaly for row in scores] == [False] * len(holdout) + [True] * len(
        anomalies
    )
    assert [row.main_feature for row in scores[len(holdout) :]] == list(anomalies)
