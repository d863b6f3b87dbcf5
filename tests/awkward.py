"""Small input tables covering edge cases. All data is synthetic, including the malformed JSON and CSV."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import bar, day, append_input_file

HEADER = "Date,Ticker,Open,High,Low,Close,Volume,curr_timestamp"
TICKERS = (
    "AAA",
    "aaa",
    "AAA ",
    'Q"1,2',
    "Å.東",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{ROCKET}",
    "HOT",
)
FIRST_DAY, LAST_DAY = 200, 380


def make_entry(close: object = "10.0", volume: object = "100") -> dict:
    return {
        "1. open": "10.0",
        "2. high": "15.0",
        "3. low": "5.0",
        "4. close": close,
        "5. volume": volume,
    }


def make_response_body(entries: object) -> str:
    return json.dumps({"About": {"symbol": "OTHER"}, "Time Series (Daily)": entries})


def csv_line(
    number: float, ticker: str = "AAA", close: str = "10.0", volume: str = "100"
) -> str:
    return f"{day(number)},{ticker},10.0,15.0,5.0,{close},{volume},2025-03-02T08:00:00.123456"


def write_tables(folder: Path, seed: int) -> None:
    rng = random.Random(seed)
    stored_bars = _generate_stored_bars(rng)
    append_input_file(folder, "stored_bars", stored_bars)
    append_input_file(folder, "batch_bars", _generate_batch_bars(rng, stored_bars))
    append_input_file(folder, "api_responses", _generate_responses(rng))
    append_input_file(
        folder,
        "deliveries",
        [(2**40 + i, i % 7 // 6, _random_timestamp(rng)) for i in range(2, 45)],
    )
    append_input_file(
        folder,
        "csv_files",
        [(2**40 + i, "prices ü.csv", _generate_csv_text(rng)) for i in range(80)],
    )
    append_input_file(
        folder,
        "ticker_universe",
        [(ticker,) for ticker in (*TICKERS[2:], "AAA", "AAA", "NONE", "ONE", "FLAT")],
    )
    candidate_days = (day(i) for i in range(FIRST_DAY + 3, LAST_DAY - 3) if i % 29)
    append_input_file(
        folder,
        "trading_days",
        [(ts.date(),) for ts in candidate_days if ts.weekday() < 5],
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 3, 15) + timedelta(days=rng.randint(-3, 2))


def _generate_stored_bars(rng: random.Random) -> list[tuple]:
    rows = [
        bar(250, "ONE"),
        bar(250, "VOID", None),
        *(bar(i, "FLAT") for i in range(FIRST_DAY, 330)),
    ]
    for ticker in TICKERS:
        close = rng.choice([0.05, 20.0, 3000.0])
        bars_per_day = 4 if ticker == "HOT" else 1
        for bar_index in range(
            FIRST_DAY * bars_per_day, LAST_DAY * bars_per_day - rng.randint(0, 20)
        ):
            if bar_index % 40 > 8:
                close *= (
                    rng.choice([0.5, 2, 0.1, 10])
                    if rng.random() < 0.02
                    else rng.gauss(1, 0.04)
                )
            if rng.random() < 0.8:
                anomalies = [
                    {"open": None},
                    {"volume": None},
                    {"volume": 0},
                    {"high": close / 3},
                    *[{}] * 12,
                ]
                overrides = {
                    "volume": rng.randrange(2**33),
                    "curr_timestamp": _random_timestamp(rng),
                } | rng.choice(anomalies)
                rows.append(
                    bar(
                        bar_index / bars_per_day,
                        ticker,
                        rng.choice([None, 0.0, -1.0, *[close] * 50]),
                        **overrides,
                    )
                )
    rows += [(row[0], "TWIN", *row[2:]) for row in rows if row[1] == "AAA"]
    rng.shuffle(rows)
    return rows


def _generate_batch_bars(rng: random.Random, stored_bars: list[tuple]) -> list[tuple]:
    """Generate batches that repeatedly redeliver, restate and revert a few bars, some stored with nulls."""
    bars_with_nulls = [row for row in stored_bars if None in row]
    frequent_bars = [bars_with_nulls[0], stored_bars[0], bar(LAST_DAY + 1, "HOT")]
    infrequent_bars = [
        *bars_with_nulls[1:30],
        *stored_bars[1:60],
        *(bar(i + 0.3, "AAA") for i in range(260, 290)),
    ]
    rows = []
    for batch_index in range(120):
        for base_bar in frequent_bars + rng.sample(infrequent_bars, 3):
            values = [
                2**40 + batch_index,
                *(7 if value is None else value for value in base_bar[:7]),
                _random_timestamp(rng),
            ]
            if rng.random() < 0.3 and (
                base_bar is not frequent_bars[0] or batch_index > 50
            ):
                values[rng.randint(3, 7)] += 1
            if rng.random() < 0.03:
                values[rng.randint(1, 8)] = None
            if rng.random() < 0.02:
                values[rng.randint(3, 6)] = rng.choice([float("nan"), -2.0, 0.0])
            rows.append(tuple(values))
            if rng.random() < 0.02:
                rows += [
                    tuple(values),
                    (*values[:7], rng.choice([values[7], -5, 5]), values[8]),
                ]
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(160):
        entries = [
            make_entry("NaN"),
            make_entry("n/a"),
            make_entry(volume="1.5"),
            make_entry("-1.0"),
            None,
        ]
        entries += [make_entry(), make_entry(11.5, 7), make_entry(" 12.25", "8 ")] * 50
        body = make_response_body(
            {
                str(day(rng.randint(372, 386)).date()): rng.choice(entries)
                for _ in range(4)
            }
        )
        body = rng.choice(
            [
                None,
                "",
                "[]",
                "null",
                "<html>",
                "{}",
                make_response_body({}),
                make_response_body([1]),
                body[:-9],
                *[body] * 30,
            ]
        )
        requested_at = datetime(2025, 3, 9, 2, 30) + timedelta(
            hours=rng.choice([0, 1, 25, 50, 76, 0, 1])
        )
        ticker = "AAA" if i % 23 == 0 else TICKERS[i % 8]
        status = rng.choice([None, 400, 599, 304, 600, *[200] * 30])
        rows += [
            (2**41 + i, 2**40 + i // 4, ticker, requested_at, status, body)
        ] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_csv_text(rng: random.Random) -> str | None:
    ticker = rng.choice(["AAA", "AAA ", '"Q""1,2"', "Å.東", "HOT", "0042", "NA"])
    close_values = [
        "",
        "N/A",
        '"1,5"',
        "-2.5",
        "7",
        "x",
        " 3.5 ",
        "1.0,1",
        *["10.0", "11.25"] * 20,
    ]
    volume_values = ["1.0", "-3", "null", *["100"] * 40]
    lines = [
        csv_line(
            rng.randint(740, 780) / 2,
            ticker,
            rng.choice(close_values),
            rng.choice(volume_values),
        )
        for _ in range(rng.choice([0, 1, 3, 4, 5]))
    ]
    lines += rng.choice([["2024-02-30,AAA"], ["2024-02-28,AAA"], [""], *[[]] * 15])
    header = rng.choice(
        [
            HEADER.replace("Close", "close"),
            HEADER.replace("Date", "Day"),
            *[HEADER] * 15,
        ]
    )
    text = rng.choice(["\n", "\r\n"]).join([header, *lines, *rng.choice([[], [""]])])
    return rng.choice([None, "", "\N{BYTE ORDER MARK}" + text, *[text] * 20])
