"""Check that approximate counts and quantiles stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from candlemill.analytics.batches import find_frequent_keys, estimate_daily_overlap
from candlemill.analytics.risk import QUANTILES, compute_return_quantiles
from candlemill.operators.sketches import approximate_counts
from tests.support import make_df, make_bar_series


@pytest.fixture(scope="module")
def feed(spark):
    """Return a skewed DataFrame with nulls in every column.

    Includes many rare keys, a few frequent keys, and one hot key that accounts for a third of the rows.
    """
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN int(sqrt(id % 40000)) ELSE id END"
    return spark.range(0, 400_000, numPartitions=2).selectExpr(
        f"IF(id % 101 = 0, NULL, TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int({key_expr}))) AS date",
        f"IF(id % 103 = 0, NULL, concat('T', {key_expr} % 9000)) AS ticker",
        "IF(id % 107 = 0, NULL, TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(ln(id + 1)))) AS curr_timestamp",
    )


def test_distinct_counts_are_within_error_bounds(feed):
    pdf = feed.toArrow().to_pandas().dropna()
    fetch_days = pdf.curr_timestamp.dt.normalize()
    estimates = estimate_daily_overlap(feed).collect()
    assert len(estimates) == fetch_days.nunique()
    for row in estimates:
        daily, cumulative = (
            pdf[fetch_days == pd.Timestamp(row.fetch_day)],
            pdf[fetch_days <= pd.Timestamp(row.fetch_day)],
        )
        exact = daily.ticker.nunique(), *(
            len(subset.drop_duplicates(["date", "ticker"]))
            for subset in (daily, cumulative)
        )
        assert row.row_count == len(daily)
        assert row[2:] == pytest.approx(exact, rel=0.05, abs=2)


def test_frequent_key_counts_are_within_error_bounds(feed):
    exact = feed.toArrow().to_pandas().value_counts(["date", "ticker"])
    total = exact.sum()
    estimates = (
        find_frequent_keys(feed).toArrow().to_pandas().set_index(["date", "ticker"])
    )
    assert len(estimates) > 20
    assert (
        set(exact.index[exact >= 0.0005 * total])
        <= set(estimates.index)
        <= set(exact.index[exact >= 0.0004 * total])
    )
    assert (
        estimates.estimated_count - exact[estimates.index]
    ).abs().max() <= 0.0001 * total
    assert set(estimates.total_rows) == {total}


def test_sketch_size_is_bounded(feed):
    assert (
        0
        < approximate_counts(feed.dropna(), ["date", "ticker"], error=0.001).count()
        <= 2 * 1000
    )


def test_quantiles_are_within_rank_error_bounds(spark):
    closes = np.exp(
        np.cumsum(np.random.default_rng(0).standard_t(3, 80_000) / 1000)
    ).round(3)
    series = {
        "HOT": closes,
        "FEW": [1.0, 2.0, 0.0, 5.0, np.nan, 3.0, 4.0],
        "ONE": [1.0, 3.0],
        "NONE": [1.0],
    }
    bars = make_df(
        spark,
        "stored_bars",
        [
            row
            for ticker, prices in series.items()
            for row in make_bar_series(prices, ticker)
        ],
    )
    estimates = compute_return_quantiles(bars).collect()
    assert {row.ticker for row in estimates} == {"HOT", "FEW", "ONE"}
    for row in estimates:
        prices = pd.Series(series[row.ticker])
        returns = (prices.diff() / prices.shift()).loc[np.isfinite].to_numpy()
        assert row.return_count == len(returns)
        for column, probability in QUANTILES.items():
            ranks = np.flatnonzero(np.sort(returns) == row[column]) + 1
            assert (
                np.abs(ranks - probability * len(returns)).min()
                <= 0.001 * len(returns) + 1
            )
