from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators import spans
from candlemill.operators.merge import (
    classify_bar_changes,
    compute_net_changes,
    upsert_bars,
)
from candlemill.operators.series import SEGMENT_ROWS_SETTING
from tests.support import bar, day, make_df, collect_sorted_rows, setting

# Each case is (stored bar, incoming bars in batch order, expected effects, expected net change or None).
# Bars are (close, volume, curr_timestamp day offset) tuples.
CASES = {
    "not sent": ((1.0, 1, 0), [], [], None),
    "sent again": ((1.0, 1, 0), [(1.0, 1, 1)], ["unchanged"], None),
    "price restated": ((1.0, 1, 0), [(2.0, 1, 1)], ["update"], (2.0, 1, 1)),
    "volume restated": (
        (1.0, 1, 0),
        [(1.0, 2, 1), (1.0, 2, 2)],
        ["update", "unchanged"],
        (1.0, 2, 1),
    ),
    "new": (None, [(1.0, 1, 1), (1.0, 1, 2)], ["insert", "unchanged"], (1.0, 1, 1)),
    "older stamp": ((1.0, 1, 5), [(2.0, 1, 1)], ["update"], (2.0, 1, 1)),
    "changed back": (
        (1.0, 1, 0),
        [(2.0, 1, 1), (1.0, 1, 2)],
        ["update", "update"],
        (1.0, 1, 2),
    ),
    "changed back with its stamp": (
        (1.0, 1, 0),
        [(2.0, 1, 1), (1.0, 1, 0)],
        ["update", "update"],
        None,
    ),
    "only a null differs": (
        (None, 1, 0),
        [(1.0, 1, 1), (2.0, 1, 2)],
        ["unchanged", "unchanged"],
        None,
    ),
    "null filled": (
        (None, 1, 0),
        [(1.0, 2, 1), (1.0, 1, 2), (2.0, 1, 3)],
        ["update"] * 3,
        (2.0, 1, 3),
    ),
    "signed zeros": (
        None,
        [(0.0, 1, 1), (-0.0, 1, 2)],
        ["insert", "unchanged"],
        (0.0, 1, 1),
    ),
}


def version(ticker: str, values: tuple) -> tuple:
    close, volume, fetch_day = values
    return bar(
        0,
        ticker,
        close,
        open=1.0,
        high=1.0,
        low=1.0,
        volume=volume,
        curr_timestamp=day(fetch_day),
    )


def tables(spark):
    stored = [version(case, values) for case, (values, *_) in CASES.items() if values]
    incoming = [
        (batch_id, *version(case, values))
        for case in CASES
        for batch_id, values in enumerate(CASES[case][1])
    ]
    return make_df(spark, "stored_bars", stored), make_df(
        spark, "batch_bars", incoming[::-1]
    )


def test_classifies_bars_as_insert_update_or_unchanged(spark):
    actual = collect_sorted_rows(
        classify_bar_changes(*tables(spark)).select("ticker", "batch_id", "effect")
    )
    assert actual == sorted(
        (case, *step)
        for case, (*_, effects, _) in CASES.items()
        for step in enumerate(effects)
    )


def test_net_changes(spark):
    expected = sorted(
        version(case, net_change)
        for case, (*_, net_change) in CASES.items()
        if net_change
    )
    assert collect_sorted_rows(compute_net_changes(*tables(spark))) == expected


def test_net_changes_match_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    expected = collect_sorted_rows(compute_net_changes(*tables(spark)))
    monkeypatch.setattr(spans, "MAX_BROADCAST_TICKERS", 2)
    assert collect_sorted_rows(compute_net_changes(*tables(spark))) == expected


def bar_values_strategy(closes: list, volumes: list) -> st.SearchStrategy:
    return st.tuples(
        st.sampled_from(closes), st.sampled_from(volumes), st.integers(0, 3)
    )


STORED_BAR_STRATEGY = st.none() | bar_values_strategy([None, 1.0, 2.0], [None, 1])
INCOMING_BARS_STRATEGY = st.lists(
    bar_values_strategy([1.0, 2.0], [1, 2]), min_size=1, max_size=25
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(STORED_BAR_STRATEGY, INCOMING_BARS_STRATEGY), min_size=30, max_size=30
    )
)
def test_single_pass_upsert_matches_sequential_upserts(spark, cases):
    stored, incoming, expected = [], [], []
    for ticker, (current, updates) in zip(map(str, range(len(cases))), cases):
        stored += [version(ticker, current)] if current else []
        for batch_id, update in enumerate(updates):
            incoming.append((batch_id, *version(ticker, update)))
            if current is None or any(
                old not in (None, new) for old, new in zip(current[:2], update)
            ):
                current = update
        expected.append(version(ticker, current))
    stored_df = make_df(spark, "stored_bars", stored)
    incoming_df = make_df(spark, "batch_bars", incoming)
    with setting(spark, SEGMENT_ROWS_SETTING, 2):
        assert collect_sorted_rows(
            upsert_bars(stored_df, compute_net_changes(stored_df, incoming_df))
        ) == sorted(expected)
