"""Boundary tests for reports and indicators, with hand-calculated expected results. All data is synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from candlemill.plans.catalog import discover_queries
from candlemill.schemas import INPUT_SCHEMAS
from tests.awkward import HEADER, make_response_body, csv_line, make_entry
from tests.support import (
    DEFAULT_TIMESTAMP,
    bar,
    day,
    append_input_file,
    collect_sorted_rows,
    make_bar_series,
)

QUERIES = discover_queries()
NAN = float("nan")


def date_at_offset(offset: int) -> date:
    """Return the date ``offset`` days after day 0, which is a Monday."""
    return day(offset).date()


WEEKDAYS = [(date_at_offset(offset),) for offset in range(400) if offset % 7 < 5]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables) -> list[tuple]:
        if not any(tmp_path.iterdir()):
            for table, rows in (
                dict.fromkeys(INPUT_SCHEMAS, []) | {"trading_days": WEEKDAYS} | tables
            ).items():
                append_input_file(tmp_path, table, rows)
        return collect_sorted_rows(
            QUERIES[name](spark, str(tmp_path)).select(*columns or "*")
        )

    return run_query


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(c, abs=1e-12, nan_ok=True) if isinstance(c, float) else c
            for c in row
        )
        for row in rows
    ]


def response(
    response_id: int,
    delivery_id: int,
    entries: dict,
    ticker: str = "AAA",
    status: int = 200,
) -> tuple:
    return (
        response_id,
        delivery_id,
        ticker,
        DEFAULT_TIMESTAMP,
        status,
        make_response_body(entries),
    )


def test_freshness_counts_trading_days_only(run):
    bars = [bar(3), bar(4.5, close=None, curr_timestamp=day(0)), bar(8, "aaa")]
    assert run(
        "ticker_freshness",
        stored_bars=bars,
        ticker_universe=[("AAA",), ("AAA",), ("NEW",)],
    ) == [
        ("AAA", True, 2, day(3), day(4.5), DEFAULT_TIMESTAMP, 2),
        ("NEW", True, 0, None, None, None, None),
        ("aaa", False, 1, day(8), day(8), DEFAULT_TIMESTAMP, 0),
    ]


def test_saturday_bar_does_not_split_trading_day_gap(run):
    bars = [bar(0), bar(2.5, close=None), bar(5), bar(9)]
    assert run("trading_day_gaps", stored_bars=bars) == [
        ("AAA", date_at_offset(1), date_at_offset(1), 1),
        ("AAA", date_at_offset(3), date_at_offset(8), 4),
    ]


def test_compact_request_covers_gap_on_scheduled_day(run):
    # Each ticker is missing only the 98th most recent day. The 100-day window covers it two days later, but not three.
    tickers = [f"T{index:02d}" for index in range(60)]
    plan = run(
        "fetch_plan",
        stored_bars=[
            bar(offset, ticker)
            for ticker in tickers
            for offset in range(110)
            if offset != 12
        ],
        ticker_universe=zip([*tickers, "NEW"]),
        trading_days=[(date_at_offset(offset),) for offset in range(130)],
    )
    assert plan[0] == ("NEW", None, "full", 1, 1)
    assert plan[49:51] == [("T48", 1, "compact", 50, 2), ("T49", 1, "full", 51, 3)]
    assert all(
        (size == "compact") == (12 in range(110 + day_no)[-100:])
        for _, _, size, _, day_no in plan[1:]
    )


def test_consistency_audit_uses_inclusive_price_bounds(run):
    bars = [
        bar(0, open=15.0, low=10.0),
        bar(1, open=15.01),
        bar(2, high=NAN),
        bar(3, high=4.0),
    ]
    bars.append(bar(5, low=0.0, volume=0))
    assert run("bar_consistency_audit", "date", "rule", stored_bars=bars) == [
        (day(1), "open_outside_range"),
        (day(2), "missing_value"),
        *(
            (day(3), rule)
            for rule in ("close_outside_range", "high_below_low", "open_outside_range")
        ),
        *(
            (day(5), rule)
            for rule in ("closed_day", "non_positive_price", "non_positive_volume")
        ),
    ]


def test_stale_price_run_requires_five_equal_closes(run):
    bars = make_bar_series(
        [1.0] * 4 + [0.0] * 5 + [2.0] * 3 + [None] + [2.0] * 3 + [NAN] * 5
    )
    columns = ("run_start", "run_end", "bar_count", "close", "total_volume")
    assert run("stale_price_runs", *columns, stored_bars=bars) == [
        (day(4), day(8), 5, 0.0, 500)
    ]


def test_z_score_of_exactly_four_is_not_an_outlier(run):
    # Returns of 0.5, -0.5 and 0 have a mean of 0 and a standard deviation of 0.5.
    bars = make_bar_series([4.0, 6.0, 3.0, 3.0, 9.0], "AT") + make_bar_series(
        [4.0, 6.0, 3.0, 3.0, 9.75], "OVER"
    )
    assert run("return_outliers", stored_bars=bars) == approx_rows(
        ("OVER", day(4), 2.25, 0.0, 0.5, 4.5)
    )


def test_weekend_close_is_forward_filled_to_monday(run):
    bars = [
        bar(3, close=1.0),
        bar(4, close=0.0),
        bar(5, close=2.0),
        bar(5.5, close=3.0),
        bar(8, close=4.0),
    ]
    assert [row[1:] for row in run("filled_daily_closes", stored_bars=bars)] == [
        (date_at_offset(3), 1.0, date_at_offset(3), False),
        (date_at_offset(4), 1.0, date_at_offset(3), True),
        (date_at_offset(7), 3.0, date_at_offset(5), True),
        (date_at_offset(8), 4.0, date_at_offset(8), False),
    ]


def test_price_jump_five_percent_off_split_ratio_is_not_a_split(run):
    bars = make_bar_series([200.0, 100.0, 210.0, 21.0])
    actual = run(
        "split_adjusted_closes",
        "bar_day",
        "split_factor",
        "adjusted_close",
        stored_bars=bars,
    )
    assert actual == approx_rows(
        (date_at_offset(0), 1.0, 10.0),
        (date_at_offset(1), 0.5, 10.0),
        (date_at_offset(2), 1.0, 21.0),
        (date_at_offset(3), 0.1, 21.0),
    )


def test_weekly_bars_span_monday_to_sunday_across_months(run):
    bars = [
        bar(30, close=2.0, open=None),
        bar(34.9, close=4.0),
        bar(35, close=None, volume=None),
    ]
    assert [
        row[1:] for row in run("resampled_bars", stored_bars=bars) if row[1] != "day"
    ] == [
        ("month", date_at_offset(0), None, 3.0, 1.0, 2.0, 100, 1),
        ("month", date_at_offset(31), 4.0, 15.0, 2.0, 4.0, 100, 2),
        ("week", date_at_offset(28), 4.0, 6.0, 1.0, 4.0, 200, 2),
        ("week", date_at_offset(35), 10.0, 15.0, 5.0, None, None, 1),
    ]


def test_rolling_vwap_uses_ten_bar_window(run):
    bars = [
        bar(0, close=30.0, volume=300),
        *(bar(offset, close=None) for offset in range(1, 9)),
        bar(9),
        bar(10),
    ]
    assert [row[2:] for row in run("rolling_vwap", stored_bars=bars)[-3:]] == [
        (300, 30.0, None),
        (400, 25.0, 0.5),
        (200, 10.0, 1.0),
    ]


def test_crossovers_ignore_initial_direction_and_equal_averages(run):
    # A single price jump keeps the short moving average above the long one for seven bars, then below it for three.
    bars = make_bar_series([1.0] * 12 + [2.0] * 15 + [4.0])
    actual = [row[1:] for row in run("return_crossovers", stored_bars=bars)]
    assert actual == approx_rows(
        (day(19), "down", 0.0, 0.1), (day(27), "up", 1 / 7, 0.1)
    )


def test_macd_averages_start_at_first_close_and_skip_unpriced_bars(run):
    actual = [
        row[1:]
        for row in run(
            "macd_trend", stored_bars=make_bar_series([0.0, 100.0, None, 451.0])
        )
    ]
    assert actual == approx_rows(
        (day(1), 100.0, 100.0, 0.0, 0.0), (day(3), 154.0, 126.0, 28.0, 5.6)
    )


def test_move_of_exactly_twenty_percent_starts_new_phase(run):
    bars = make_bar_series([90.0, 100.0, 80.01, 80.0, 50.0, 59.99, 60.0])
    assert [row[1:] for row in run("bull_bear_phases", stored_bars=bars)] == [
        (1, "bull", date_at_offset(0), date_at_offset(2), 3, 100.0),
        (2, "bear", date_at_offset(3), date_at_offset(5), 3, 50.0),
        (3, "bull", date_at_offset(6), date_at_offset(6), 1, 60.0),
    ]


def test_seven_day_window_includes_only_six_preceding_days(run):
    bars = [
        bar(offset, close=close)
        for offset, close in {0: 1.0, 1: 2.0, 7: 8.0, 8: 8.0}.items()
    ]
    assert [
        row[2:] for row in run("calendar_window_metrics", stored_bars=bars)
    ] == approx_rows(
        (None,) * 5,
        (1.0, 1.0, 1.0, None, None),
        (3.0, 2.0, 2.0, math.sqrt(2), math.sqrt(2)),
        (0.0, 1.5, 4 / 3, math.sqrt(4.5), math.sqrt(7 / 3)),
    )


def test_ewma_variance_ignores_null_returns(run):
    actual = [
        row[1:]
        for row in run(
            "ewma_volatility",
            stored_bars=make_bar_series([10.0, 12.0, None, 10.0, 15.0]),
        )
    ]
    assert actual == approx_rows(
        (day(1), 0.2, 0.2), (day(4), 0.5, math.sqrt(0.94 * 0.04 + 0.06 * 0.25))
    )


def test_risk_ranking_breaks_ties_by_ticker_and_requires_two_returns(run):
    closes = {
        "b": [1.0, 2.0, 2.0],
        "C": [3.0, 6.0, 6.0],
        "CALM": [5.0] * 3,
        "YOUNG": [1.0, 2.0],
    }
    bars = [row for ticker in closes for row in make_bar_series(closes[ticker], ticker)]
    assert run("monthly_risk_ranking", stored_bars=bars) == approx_rows(
        ("C", date_at_offset(0), 2, 1.0, math.sqrt(0.5), 2, 4),
        ("CALM", date_at_offset(0), 2, 0.0, 0.0, 1, 1),
        ("b", date_at_offset(0), 2, 1.0, math.sqrt(0.5), 3, 7),
    )


def test_max_drawdown_picks_earliest_tie_and_recovers_at_previous_peak(run):
    bars = make_bar_series([8.0, 8.0, 4.0, 7.9, 8.0, 4.0]) + make_bar_series(
        [1.0, 2.0], "UP"
    )
    actual = run("max_drawdown", stored_bars=bars)
    assert actual == [
        ("AAA", -0.5, date_at_offset(0), date_at_offset(2), date_at_offset(4), -0.5),
        ("UP", 0.0, None, None, None, 1.0),
    ]


def test_top_movers_breaks_tenth_place_tie_by_ticker(run):
    closes = {f"T{n}": 20.0 - n for n in range(9)} | {
        "a": 2.0,
        "Z": 2.0,
        "FLAT": 1.0,
        "DOWN": 0.5,
    }
    bars = [
        row
        for ticker, close in closes.items()
        for row in make_bar_series([1.0, close], ticker)
    ]
    actual = run(
        "top_movers", "side", "place", "ticker", "day_return", stored_bars=bars
    )
    assert actual[8:] == [
        ("gainer", 9, "T8", 11.0),
        ("gainer", 10, "Z", 1.0),
        ("loser", 1, "DOWN", -0.5),
    ]


def test_market_index_counts_each_configured_ticker_once(run):
    bars = (
        make_bar_series([1.0, 2.0, 2.0])
        + make_bar_series([4.0, 2.0, 1.0], "B")
        + make_bar_series([1.0, 9.0], "b")
    )
    actual = run(
        "market_index", stored_bars=bars, ticker_universe=[("AAA",), ("AAA",), ("B",)]
    )
    assert actual == approx_rows(
        (date_at_offset(1), 2, 1, 1, 0.25, 125.0),
        (date_at_offset(2), 2, 0, 1, -0.25, 93.75),
    )


def test_market_beta_requires_twenty_returns(run):
    bars = make_bar_series([1.0, 2.0] * 10 + [1.0]) + make_bar_series(
        [5.0] * 21, "FLAT"
    )
    bars += [bar(50 + offset, "YOUNG") for offset in range(20)]
    assert run("market_beta", stored_bars=bars) == approx_rows(
        ("AAA", 20, 2.0, 0.0, 1.0), ("FLAT", 20, 0.0, 0.0, None)
    )


def test_latest_metrics_returns_latest_bar_even_with_null_close(run):
    bars = [
        *make_bar_series([1.0, 2.0]),
        bar(2, close=None, curr_timestamp=day(0)),
        bar(9, "OTHER"),
    ]
    columns = ("bar_time", "daily_return", "avg_return_7d")
    assert run(
        "latest_metrics", *columns, stored_bars=bars, ticker_universe=[("AAA",)] * 2
    ) == [(day(2), None, 1.0)]


def test_date_range_is_half_open_and_uses_earlier_history(run):
    start = datetime(2024, 10, 1)
    end = datetime(2025, 1, 1)
    microsecond = timedelta(microseconds=1)
    bars = [
        bar(0, close=1.0),
        bar(0, close=2.0, date=start),
        bar(0, close=8.0, date=end - microsecond),
        bar(0, date=end),
    ]
    actual = run(
        "metrics_date_range",
        "bar_time",
        "avg_return_7d",
        stored_bars=bars,
        ticker_universe=[("AAA",)],
    )
    assert actual == [(start, 1.0), (end - microsecond, 2.0)]


FIXED_TIMESTAMP = datetime(2025, 3, 15)
RESTATED_INPUTS = {
    "stored_bars": [bar(0, close=1.0)],
    "batch_bars": [
        (1, *bar(0, close=1.0, curr_timestamp=day(0.9))),
        (2, *bar(0, close=2.0, curr_timestamp=FIXED_TIMESTAMP)),
        (3, *bar(0, close=9.0, volume=-1)),
        (
            4,
            *bar(
                0, close=1.0, curr_timestamp=FIXED_TIMESTAMP + timedelta(microseconds=1)
            ),
        ),
        (5, *bar(1, close=5.0, curr_timestamp=day(0.9))),
    ],
}


def test_as_of_timestamp_is_inclusive(run):
    actual = run(
        "bars_as_of", "date", "close", "superseded", "current_close", **RESTATED_INPUTS
    )
    assert actual == [(day(0), 2.0, True, 1.0), (day(1), 5.0, False, 5.0)]


def test_restatement_ages_count_calendar_days_and_may_be_negative(run):
    assert run("restatement_age_profile", **RESTATED_INPUTS) == [
        (-1, 1, 0, 0),
        (0, 0, 0, 1),
        (439, 0, 2, 0),
    ]


def test_point_in_time_metrics_exclude_later_corrections(run):
    batches = [
        (1, *bar(2, close=4.0)),
        (2, *bar(2, close=4.0)),
        (3, *bar(1, close=1.0)),
        (4, *bar(-50, close=0.5)),
    ]
    columns = ("batch_id", "bar_time", "daily_return", "avg_return_7d")
    actual = run(
        "point_in_time_metrics",
        *columns,
        stored_bars=make_bar_series([1.0, 2.0]),
        batch_bars=batches,
    )
    assert actual == approx_rows(
        (1, day(2), 1.0, 1.0), (3, day(2), 3.0, 1.5), (4, day(2), 3.0, 4 / 3)
    )


FEED_INPUTS = {
    "api_responses": [
        *[response(1, 1, {"2024-01-01": make_entry(), "2024-01-02": make_entry()})] * 2,
        response(2, 1, {"2024-01-01": make_entry()}, ticker="aaa"),
        response(3, 2, {"2024-01-02": make_entry("11.0")}),
        response(4, 2, {"2024-01-02": make_entry()}, status=400),
        response(5, 3, {"2024-01-03": make_entry("-1", "none")}),
        response(
            6, 4, {"2024-01-04": make_entry(), "2024-01-04 00:00": make_entry("12.0")}
        ),
        response(7, 9, {}),
    ],
    "deliveries": [(delivery_id, 1, DEFAULT_TIMESTAMP) for delivery_id in range(1, 6)],
    "ticker_universe": [("AAA",)] * 2,
    "stored_bars": [bar(0)],
}


def test_fetch_counts_deduplicate_responses_and_include_invalid_values(run):
    assert run("fetch_count_job", **FEED_INPUTS) == [
        (1, 1, 0, 2, False),
        (2, 2, 1, 1, False),
        (3, 1, 0, 1, False),
        (4, 1, 0, 2, False),
        (5, 0, 0, 0, True),
        (9, 1, 1, 0, True),
    ]


def test_delivery_changes_are_counted_against_previous_table_state(run):
    assert run("delivery_run_log", **FEED_INPUTS) == [
        (1, "applied", 2, 1, 0, 1),
        (2, "applied", 1, 0, 1, 0),
        (3, "invalid", 1, 0, 0, 0),
        (4, "repeated_key", 2, 0, 0, 0),
        (5, "empty", 0, 0, 0, 0),
        (9, "empty", 0, 0, 0, 0),
    ]


def test_source_reconciliation_compares_latest_valid_bars(run):
    lines = [
        HEADER,
        csv_line(0, close="7.0"),
        csv_line(0),
        csv_line(1, volume="5"),
        csv_line(2),
    ]
    lines.append(csv_line(3, close="-1.0"))
    assert [
        row[2:]
        for row in run(
            "source_reconciliation",
            csv_files=[(1, "a.csv", "\n".join(lines))],
            **FEED_INPUTS,
        )
    ] == [
        ("equal", None, 10.0, 10.0),
        ("different", "close,volume", 11.0, 10.0),
        ("csv_only", None, None, 10.0),
        ("api_only", None, 12.0, None),
    ]


def test_redelivered_file_changes_are_counted_against_previous_table_state(run):
    file_lines = [
        [csv_line(0), csv_line(1)],
        [csv_line(1, close="11.0")],
        [csv_line(2), csv_line(2)],
    ]
    files = [
        (file_id, "a.csv", "\n".join([HEADER, *lines]))
        for file_id, lines in enumerate([*file_lines, file_lines[0]])
    ]
    assert run(
        "csv_run_log", csv_files=[*files, (4, "b.csv", "")], stored_bars=[bar(0)]
    ) == [
        (0, 2, True, None, 1, 0, 1),
        (1, 1, True, None, 0, 1, 0),
        (2, 2, False, "Rows that repeat a (date, ticker): 1", 0, 0, 0),
        (3, 2, True, None, 0, 1, 1),
        (4, 0, False, "The file cannot be loaded: no_content", 0, 0, 0),
    ]


def test_twenty_sixth_request_exceeds_daily_quota(run):
    times = [day(0) + timedelta(minutes=n) for n in range(25)] + [
        day(1) + timedelta(minutes=n) for n in range(26)
    ]
    requests = [(-index, 1, "AAA", time, 500, None) for index, time in enumerate(times)]
    unmatched_request = (99, 2, "AAA", day(0), 200, None)
    assert run(
        "api_quota_usage",
        api_responses=[*requests, requests[0], unmatched_request],
        deliveries=[(1, 7, DEFAULT_TIMESTAMP)],
    ) == [
        (7, date_at_offset(0), 25, 0, False, None),
        (7, date_at_offset(1), 26, 0, True, times[-1]),
    ]


SORTED_BARS = [
    bar(1),
    bar(0, open=-1.0),
    bar(0, open=NAN),
    bar(0, open=NAN),
    bar(0, open=None),
    bar(2, "a", open=0.0),
]
DIRTY_INPUTS = {
    "batch_bars": [(1, *row) for row in reversed(SORTED_BARS)]
    + [(2, *bar(0, None, open=None))] * 2
}


def test_preview_sorts_nan_after_numbers_and_nulls_last(run):
    expected = [(1, index + 1, *row) for index, row in enumerate(SORTED_BARS[:5])]
    expected += [(2, row_number, *bar(0, None, open=None)) for row_number in (1, 2)]
    assert run("batch_preview", **DIRTY_INPUTS) == approx_rows(*expected)


def test_column_profile_does_not_double_count_values(run):
    actual = [
        row for row in run("batch_column_profile", **DIRTY_INPUTS) if row[1] == "open"
    ]
    assert actual == [
        (1, "open", 6, 1, 2, 1, 1, -1.0, 10.0),
        (2, "open", 2, 2, 0, 0, 0, None, None),
    ]


def test_duplicate_detection_treats_nans_as_equal_and_ignores_null_keys(run):
    assert run("duplicate_bar_keys", **DIRTY_INPUTS) == [(1, day(0), "AAA", 4, 3)]


def test_portfolio_uses_last_close_when_ticker_stops_trading(run):
    # Day 11 is the first Friday with ten prior closes. Day 25 is the last Friday and only ends a holding period.
    closes = {"UP": [1.0] * 11 + [2.0, 2.0, 3.0], "FLAT": [4.0] * 25 + [5.0]}
    bars = [row for ticker in closes for row in make_bar_series(closes[ticker], ticker)]
    bars += [bar(offset, "NEW") for offset in range(2, 12)]
    assert run("momentum_backtest", stored_bars=bars) == approx_rows(
        (date_at_offset(11), 1, 1, 0.0, 1.0, 1.0),
        (date_at_offset(11), 3, 1, 0.5, 1.0, 1.5),
        (date_at_offset(18), 1, 1, 0.25, 0.0, 1.25),
    )
