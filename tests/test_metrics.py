import re
import statistics

import pyarrow.parquet as pq
import pytest

from candlemill.jobs.store import BarStore
from candlemill.operators.metrics import (
    bar_metrics,
    compute_latest_metrics,
    find_bars_after_zero_close,
)
from candlemill.schemas import MEASURE_COLUMNS
from candlemill.sources.inputs import Inputs
from tests.support import (
    bar,
    day,
    make_df,
    collect_sorted_rows,
    make_bar_series,
    setting,
)


def collect_measures(spark, rows, ticker="AAA") -> list[tuple]:
    metrics = bar_metrics(make_df(spark, "stored_bars", rows)).filter(
        f"ticker = '{ticker}'"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(metrics.select("bar_time", *MEASURE_COLUMNS))
    ]


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_metrics_match_known_values(spark):
    closes = [
        100.0,
        102.0,
        101.0,
        105.0,
        104.0,
        108.0,
        110.0,
        107.0,
        111.0,
        115.0,
        114.0,
        118.0,
    ]
    rows = [
        bar(i**2, close=c, open=c - 1, high=c + 2, low=c - 3)
        for i, c in enumerate(closes)
    ]
    actual = collect_measures(
        spark, rows[::-1] + make_bar_series([float("nan"), float("inf")] * 9, "AA")
    )
    assert actual[0] == (99.5, *[None] * 6)
    assert actual[1] == pytest.approx(
        (101.5, 0.02, 0.02, 0.02, 1.414214, None, None), abs=1e-6
    )
    assert actual[6] == pytest.approx(
        (109.5, 0.018519, 0.016209, 0.016209, 3.683942, 0.021914, 0.021914), abs=1e-6
    )
    assert actual[11] == pytest.approx(
        (117.5, 0.035088, 0.018503, 0.014979, 3.976119, 0.026371, 0.025992), abs=1e-6
    )


def test_metrics_are_numerically_stable_for_large_prices(spark):
    actual = collect_measures(
        spark, make_bar_series([1.0, 9e11, *[7654321.1] * 7, 7654321.11])
    )
    assert actual[8][4] == 0
    assert actual[9][4] == pytest.approx(
        statistics.stdev(row[0] for row in actual[3:]), rel=1e-12
    )


def test_flags_only_non_null_closes_after_zero_close(spark):
    bars = make_df(
        spark, "stored_bars", make_bar_series([1.0, 0.0, 0.0, 2.0, 0.0, None, 3.0, 0.0])
    )
    assert collect_sorted_rows(find_bars_after_zero_close(bars)) == [
        ("AAA", day(2), 0.0, day(1)),
        ("AAA", day(3), 2.0, day(2)),
    ]


def test_metrics_table_is_sorted_by_ticker_then_time_descending(
    spark, tmp_path, short_segments
):
    rows = [
        bar(i, ticker)
        for ticker, count in {"c": 9, "B": 300, "A": 9}.items()
        for i in range(count)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        BarStore(
            spark, str(tmp_path), make_df(spark, "stored_bars", rows)
        ).rebuild_metrics()
    files = sorted(tmp_path.glob("metrics/*/*.parquet"))
    written_keys = [
        (row["ticker"], row["bar_time"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 2
    assert written_keys == sorted(
        ((row[1], row[0]) for row in reversed(rows)), key=lambda key: key[0]
    )


@pytest.mark.parametrize("ordered", [False, True])
def test_metrics_plan_has_one_shuffle_and_one_sort(
    spark, data_root, capsys, short_segments, ordered
):
    bars = Inputs(spark, str(data_root / "sf0.001")).read("stored_bars")
    plan = capture_plan(bar_metrics(bars, ordered=ordered), capsys)
    assert re.findall(r"- (Exchange|Sort) ", plan) == ["Sort", "Exchange"]
    assert not re.search("Python|Arrow", plan)


def test_latest_metrics_push_down_ticker_filter_and_window_limit(
    spark, data_root, capsys
):
    bars = Inputs(spark, str(data_root / "sf0.001")).read("stored_bars")
    plan = capture_plan(compute_latest_metrics(bars).filter("ticker = 'AAA'"), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .*Partial", plan)
    assert "EqualTo(ticker,AAA)" in plan
    assert "volume" not in plan
