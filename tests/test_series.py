import numpy as np
import pytest

from candlemill.operators.numbering import with_row_index
from candlemill.operators.recurrence import (
    solve_linear_recurrence,
    with_exponential_averages,
)
from candlemill.operators.series import SEGMENT_ROWS_SETTING, SegmentedSeries
from tests.support import make_df, collect_sorted_rows, setting

# One long series with time values skewed towards its start, plus a few short series.
TIMES_BY_SERIES = {
    "long": [index**5 for index in range(900)],
    "short": [1, 2, 3],
    "single": [7],
    "medium": list(range(40)),
}


@pytest.fixture
def rows(spark):
    records = [
        (key, time, index)
        for key, times in TIMES_BY_SERIES.items()
        for index, time in enumerate(times)
    ]
    return make_df(spark, "key string, time bigint, place int", records)


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("length", [1, 150, 10_000])
def test_window_frames_are_independent_of_segment_boundaries(
    spark, rows, length, newest_first
):
    with setting(spark, SEGMENT_ROWS_SETTING, length):
        series = SegmentedSeries.plan(
            rows, ["key"], "time", lookback=3, lookahead=2, newest_first=newest_first
        )
    assert series.is_cut == (length < 10_000)
    windowed_df = series.split(rows).selectExpr(
        "*", f"{series.before('place', 3)} AS a", f"{series.after('place', 2)} AS b"
    )
    assert collect_sorted_rows(
        series.own(windowed_df).select("key", "place", "a", "b")
    ) == [
        (
            key,
            index,
            index - 3 if index >= 3 else None,
            index + 2 if index + 2 < len(times) else None,
        )
        for key, times in sorted(TIMES_BY_SERIES.items())
        for index in range(len(times))
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_running_values_propagate_across_segments(rows, short_segments, newest_first):
    if newest_first:
        rows = rows.selectExpr("key", "-time AS time", "place")
    series = SegmentedSeries.plan(rows, ["key"], "time", newest_first=newest_first)
    marked_df = series.with_last_seen(
        series.split(rows), "mark", "IF(place IN (1, 500, 501), place, NULL)"
    )
    for row in series.with_rows_seen(marked_df, "seen").collect():
        assert row.seen == row.place
        assert row.mark == max(
            (index for index in (1, 500, 501) if index < row.place), default=None
        )


def test_query_plan_stays_small_with_thousands_of_segments(spark, capsys):
    df = spark.range(20_000).selectExpr("id DIV 19000 AS key", "id AS time")
    with setting(spark, SEGMENT_ROWS_SETTING, 2):
        series = SegmentedSeries.plan(df, ["key"], "time", lookahead=1)
    counted_df = series.with_rows_seen(series.own(series.split(df)), "seen")
    counted_df.explain()
    assert series.most_cuts > 8192
    assert len(capsys.readouterr().out) < 20_000
    assert counted_df.where("seen = time % 19000").count() == 20_000


def test_skewed_series_is_split_into_balanced_segments(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 200000, -1, id DIV 100) AS key", "id * id * id AS time"
    )
    series = SegmentedSeries.plan(df, ["key"], "time", lookback=10)
    segment_counts_df = series.split(df).groupBy(*series.partition).count()
    max_segment_rows, total_rows = segment_counts_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_segment_rows < 60_000
    assert total_rows < 330_000


@pytest.mark.parametrize("length", [5, 10_000])
def test_exponential_averages_match_pandas(spark, rows, length):
    values_df = rows.selectExpr("key", "time", "sin(place) * 1000 AS value")
    with setting(spark, SEGMENT_ROWS_SETTING, length):
        series = SegmentedSeries.plan(values_df, ["key"], "time")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        averages_df = with_exponential_averages(
            series.split(values_df), series, "value", {"slow": 0.999, "fast": 0.5}
        )
        actual = averages_df.toArrow().to_pandas().sort_values(["key", "time"])
    for column, alpha in (("slow", 0.001), ("fast", 0.5)):
        expected = actual.groupby("key")["value"].ewm(alpha=alpha, adjust=False).mean()
        np.testing.assert_allclose(actual[column], expected, atol=1e-9)


def test_recurrence_reset_discards_non_finite_state():
    actual = solve_linear_recurrence(
        np.array([0.5, 0, 0.5, 0, 0.5]), np.array([1, np.inf, 1, 4, 1]), before=np.nan
    )
    np.testing.assert_array_equal(actual, [np.nan, np.inf, np.inf, 4, 3])


def test_row_index_is_consecutive_across_partitions_and_duplicates(spark):
    values_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 500, id * 7 % 1000) AS value"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        indexed_rows = collect_sorted_rows(
            with_row_index(values_df, ["value"], "number")
        )
    assert indexed_rows == [
        (index, *row) for index, row in enumerate(collect_sorted_rows(values_df))
    ]
