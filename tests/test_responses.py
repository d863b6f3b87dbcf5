"""Tests for parsing API responses. The malformed response bodies are synthetic."""

import json
from datetime import datetime

import pytest

from candlemill.sources import responses as responses_module
from candlemill.sources.inputs import Inputs
from candlemill.sources.responses import parse_response_bars, get_response_statuses
from tests.awkward import make_response_body, make_entry
from tests.support import (
    SQL_DEFINITIONS,
    DEFAULT_TIMESTAMP,
    assert_same,
    make_df,
    run_sql,
    setting,
)

VALID_BODY = make_response_body({"2024-01-02": make_entry()})

STATUS_CASES = [
    (200, VALID_BODY, "ok", 1),
    (304, f" \n{VALID_BODY}\r\n", "ok", 1),
    (600, make_response_body({"a": 5, "b": [1], "c": None, "d": ""}), "ok", 4),
    (200, '{"Time Series (Daily)": {"a": {}, "a": {}, "b": {}}}', "ok", 2),
    (200, '{"unfit": "x", "complete": 0, "Time Series (Daily)": {"a": {}}}', "ok", 1),
    (None, VALID_BODY, "http_error", 0),
    (400, VALID_BODY, "http_error", 0),
    (599, None, "http_error", 0),
    *(
        (200, text, "bad_json", 0)
        for text in (
            None,
            "",
            " ",
            "<html>",
            "[]",
            "null",
            "5",
            '"x"',
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY[:40],
        )
    ),
    *(
        (200, VALID_BODY + suffix, "bad_json", 0)
        for suffix in ("x", "}", "]", "{}", ",{}", ",")
    ),
    *(
        (200, VALID_BODY + suffix, "bad_json", 0)
        for suffix in ('], "x": [1', '], "complete": true} <html>', ',{"mark": "1"}]}')
    ),
    (200, '1], "bodies": [{}, ' + VALID_BODY, "bad_json", 0),
    (200, '{"mark": [1], "Time Series (Daily)": {"a": {}}}', "ok", 1),
    (200, VALID_BODY.replace('"', "'"), "bad_json", 0),
    (200, make_response_body({"a": 5})[:-1], "bad_json", 0),
    *(
        (200, make_response_body(series), "no_series", 0)
        for series in (None, {}, [], [{"a": {}}], 5, "", '{"a": {}}')
    ),
    (200, "{}", "no_series", 0),
    (200, VALID_BODY.replace("Daily", "daily"), "no_series", 0),
    (200, f'{{"inner": {VALID_BODY}}}', "no_series", 0),
]


def parse_bars_by_date(spark, body: str) -> dict:
    responses_df = make_df(
        spark, "api_responses", [(1, 1, "AAA", DEFAULT_TIMESTAMP, 200, body)]
    )
    deliveries_df = make_df(spark, "deliveries", [(1, 1, DEFAULT_TIMESTAMP)])
    rows = parse_response_bars(
        responses_df, deliveries_df, make_df(spark, "ticker_universe", [("AAA",)])
    ).collect()
    assert len(rows) == len({row.date_text for row in rows})
    return {row.date_text: row for row in rows}


@pytest.mark.parametrize("ansi", [True, False])
def test_classifies_response_statuses(spark, ansi):
    rows = [
        (response_id, 1, "AAA", DEFAULT_TIMESTAMP, *case[:2])
        for response_id, case in enumerate(STATUS_CASES)
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        actual = sorted(
            get_response_statuses(make_df(spark, "api_responses", rows * 2)).collect()
        )
    assert [
        (*STATUS_CASES[row.response_id][:2], row.status, row.entry_count)
        for row in actual
    ] == STATUS_CASES


def test_parses_only_decimal_prices(spark):
    cases = {
        "1.5": 1.5,
        " -2 ": -2,
        ".5": 0.5,
        12345678.5: 12345678.5,
        0.00001: 0.00001,
        3: 3,
    }
    cases |= dict.fromkeys(
        [
            "NaN",
            float("nan"),
            "Infinity",
            "1.5d",
            "0x1p3",
            "1,5",
            "1_0",
            "",
            "none",
            None,
            True,
        ]
    )
    actual = parse_bars_by_date(
        spark,
        make_response_body(
            {str(index): make_entry(close) for index, close in enumerate(cases)}
        ),
    )
    assert [actual[str(index)].close for index in range(len(cases))] == list(
        cases.values()
    )


def test_parses_only_integer_volumes(spark):
    cases = {"7 ": 7, "-7": -7, 2**53 + 1: 2**53 + 1} | dict.fromkeys(
        ["1.0", 2.0, "1e3", "7L", "", 2**63, None]
    )
    actual = parse_bars_by_date(
        spark,
        make_response_body(
            {
                str(index): make_entry(volume=volume)
                for index, volume in enumerate(cases)
            }
        ),
    )
    assert [actual[str(index)].volume for index in range(len(cases))] == list(
        cases.values()
    )


def test_parses_only_valid_iso_dates(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
    }
    cases |= dict.fromkeys(
        ["2023-02-29", "2024", "2024-1-2", "2024-01-02 25:00:00", "0000-01-01", "today"]
    )
    assert {
        key: row.date
        for key, row in parse_bars_by_date(
            spark, make_response_body(dict.fromkeys(cases, make_entry()))
        ).items()
    } == cases


@pytest.mark.parametrize("neighbour", ["null", "5", "[1]"])
def test_duplicate_date_keeps_last_entry_despite_malformed_neighbour(spark, neighbour):
    first_entry = json.dumps(make_entry("1.0"))
    last_entry = json.dumps(make_entry("2.0"))
    actual = parse_bars_by_date(
        spark,
        f'{{"Time Series (Daily)": {{"a": {first_entry}, "b": {neighbour}, "a": {last_entry}}}}}',
    )
    assert {key: row.close for key, row in actual.items()} == {"a": 2.0, "b": None}
    assert (actual["a"].ticker, actual["a"].curr_timestamp) == (
        "AAA",
        DEFAULT_TIMESTAMP,
    )


def test_json_encoded_string_is_not_parsed_as_entry(spark):
    encoded_entry = json.dumps(make_entry("1.0"))
    body = make_response_body(
        {
            "a": encoded_entry,
            "b": encoded_entry.replace('"', "'"),
            'c"\\': make_entry("2.0") | {"note": '"\\'},
        }
    )
    for variant in (body, body.replace('close\\"', "close\\u0022")):
        assert {
            key: row.close for key, row in parse_bars_by_date(spark, variant).items()
        } == {"a": None, "b": None, 'c"\\': 2.0}


def test_filters_responses_before_shuffle_and_parsing(spark, data_root, capsys):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        parse_response_bars(*Inputs(spark, str(data_root / "sf0.001")).feed()).filter(
            "ticker = 'AAA'"
        ).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "from_json" in post_shuffle_plan and "from_json" not in pre_shuffle_plan
    assert (
        "LeftSemi" in pre_shuffle_plan
        and "EqualTo(ticker,AAA)"
        in pre_shuffle_plan.partition("api_responses")[2].splitlines()[0]
    )


def test_large_input_shuffles_only_duplicate_responses(
    spark, awkward_folder, monkeypatch, capsys
):
    monkeypatch.setattr(responses_module, "MAX_SHUFFLED_BYTES", 0)
    bars_df = parse_response_bars(*Inputs(spark, str(awkward_folder)).feed())
    bars_df.explain()
    assert (
        "Exchange hashpartitioning"
        not in capsys.readouterr().out.partition("FileScan")[0]
    )
    assert_same(bars_df, run_sql(SQL_DEFINITIONS["payload_bars"], awkward_folder))
