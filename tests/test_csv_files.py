"""Tests for CSV parsing, validation and export. The malformed files are synthetic."""

from datetime import datetime

from candlemill.operators.validation import (
    find_file_errors,
    summarize_files,
    validate_files,
    select_loadable_bars,
)
from candlemill.sources.csv_export import read_bars_csv, write_bars_csv
from candlemill.sources.csv_files import (
    LINES_PER_BLOCK,
    parse_csv_rows,
    read_csv_folder,
)
from tests.awkward import HEADER, csv_line
from tests.support import assert_same, bar, day, make_df, collect_sorted_rows

SAMPLE_LINE = csv_line(0)
EXPECTED_BAR = bar(0, curr_timestamp=datetime(2025, 3, 2, 8, 0, 0, 123456))


def parse_csv_contents(spark, *contents):
    return parse_csv_rows(
        make_df(
            spark,
            "csv_files",
            [(file_id, "a.csv", text) for file_id, text in enumerate(contents)],
        )
    )


def test_csv_layout_variants_parse_identically(spark):
    def build_csv(transform) -> str:
        return "\n".join(
            ",".join(transform(line.split(","))) for line in (HEADER, SAMPLE_LINE)
        )

    long_quoted_field = '"' + 'said ""fine"", ' * 20_000 + '"'
    parsed_df = parse_csv_contents(
        spark,
        f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\n{SAMPLE_LINE}\r\n",
        build_csv(reversed),
        build_csv(lambda fields: (f'"{field}"' for field in fields)),
        f",Remark,{HEADER}\n0,{long_quoted_field},{SAMPLE_LINE}",
        f"{HEADER},Close\n{SAMPLE_LINE},-1",
    )
    assert collect_sorted_rows(select_loadable_bars(parsed_df)) == [
        (file_id, 1, *EXPECTED_BAR) for file_id in range(5)
    ]
    assert [row.accepted for row in validate_files(parsed_df).collect()] == [True] * 5


def test_file_summary_reports_status_and_counts(spark):
    cases = {
        None: ("no_content", 0, 0),
        "\N{BYTE ORDER MARK}\n\r\n": ("no_content", 0, 0),
        HEADER: ("ok", 0, 8),
        f"{HEADER}\n{SAMPLE_LINE}\n{SAMPLE_LINE}\nNA,AAA": ("ok", 3, 8),
        "Ticker\nAAA,": ("too_many_fields", 1, 1),
        "date,curr_timestamp\nx,x": ("no_time_column", 1, 2),
        "Date,curr_timestamp\n2024-01-02,2024-02-30": ("bad_time", 1, 2),
        "Date,curr_timestamp\n01/02/2024,2024-02-03": ("bad_time", 1, 2),
    }
    summary_df = summarize_files(parse_csv_contents(spark, *cases)).select(
        "file_id", "status", "row_count", "column_count"
    )
    assert [row[1:] for row in collect_sorted_rows(summary_df)] == list(cases.values())


def test_parses_custom_timestamp_format(spark):
    text = "Date,curr_timestamp\n10.03.2024 at 02:30,2024-01-02\n31.02.2024 at 02:30,NA"
    parsed_df = parse_csv_rows(
        make_df(spark, "csv_files", [(1, "a.csv", text)]),
        time_format="dd.MM.yyyy 'at' HH:mm",
    )
    assert collect_sorted_rows(
        parsed_df.select("date", "curr_timestamp", "bad_time")
    ) == [
        (None, None, True),
        (datetime(2024, 3, 10, 2, 30), day(1), False),
    ]


def test_rows_are_numbered_across_blocks(spark):
    for row_count in (LINES_PER_BLOCK, 2 * LINES_PER_BLOCK + 1):
        parsed_df = parse_csv_contents(
            spark, "\n\n".join([HEADER, *map(csv_line, range(row_count))])
        )
        assert collect_sorted_rows(parsed_df.select("row_no", "date")) == [
            (i + 1, day(i)) for i in range(row_count)
        ]


def test_errors_are_reported_in_rule_order(spark):
    text = "Volume,Date,Ticker,Low,Close,curr_timestamp\n-1.5,2024-01-02,7,-1,-1.0,\n2,2024-01-03,8,1,x,2024-01-03"
    assert [
        row[1:]
        for row in collect_sorted_rows(
            find_file_errors(parse_csv_contents(spark, text))
        )
    ] == [
        (1, "required_columns", None, "Missing required columns: Open, High"),
        (2, "missing_values", None, "Data contains missing values."),
        (3, "non_negative", "Low", "Column 'Low' contains negative values."),
        (4, "non_negative", "Volume", "Column 'Volume' contains negative values."),
        (
            5,
            "column_types",
            "Ticker",
            "Column 'Ticker' has incorrect data type. Expected: string, Found: bigint",
        ),
        (
            6,
            "column_types",
            "Low",
            "Column 'Low' has incorrect data type. Expected: double, Found: bigint",
        ),
        (
            7,
            "column_types",
            "Close",
            "Column 'Close' has incorrect data type. Expected: double, Found: string",
        ),
        (
            8,
            "column_types",
            "Volume",
            "Column 'Volume' has incorrect data type. Expected: bigint, Found: double",
        ),
    ]


def test_validation_reports_rejection_reasons(spark):
    parsed_df = parse_csv_contents(
        spark,
        "",
        f"{HEADER}\n{SAMPLE_LINE}\n{SAMPLE_LINE}",
        f"{HEADER},Remark\n{SAMPLE_LINE}",
        f"{HEADER}\n{csv_line(0, volume='9' * 20)}",
    )
    assert [
        (row.accepted, row.errors)
        for row in sorted(validate_files(parsed_df).collect())
    ] == [
        (False, ["The file cannot be loaded: no_content"]),
        (False, ["Rows that repeat a (date, ticker): 1"]),
        (False, ["Data contains missing values."]),
        (False, ["The file cannot be loaded: a volume does not fit in 64 bits"]),
    ]


def test_export_round_trip_is_lossless(spark, tmp_path):
    tickers = [" A ", 'a"b', "a,b", "a\\", "#1", "東", "", "null", "two\nlines"]
    prices = [
        0.1 + 0.2,
        1e-300,
        5e-324,
        1.2345678901234567e22,
        0.0,
        None,
        float("inf"),
        float("nan"),
        -1e7,
    ]
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        bar(0, ticker, price, volume=2**62, date=dst_gap_time)
        for ticker, price in zip(tickers, prices)
    ]
    bars = make_df(spark, "stored_bars", [*rows, bar(1, volume=None)])
    write_bars_csv(bars, str(tmp_path / "out"))
    assert_same(read_bars_csv(spark, str(tmp_path / "out")), bars, tolerance=0)


def test_exported_csv_can_be_reingested(spark, tmp_path):
    bars = make_df(
        spark, "stored_bars", [bar(0, 'a,"b" ', 2e7), bar(1.25, "東", 0.00001)]
    )
    write_bars_csv(bars, str(tmp_path / "out"))
    parsed_df = parse_csv_rows(read_csv_folder(spark, str(tmp_path / "out")))
    assert find_file_errors(parsed_df).isEmpty()
    assert_same(
        select_loadable_bars(parsed_df).drop("file_id", "row_no"), bars, tolerance=0
    )


def test_parses_multiline_quoted_fields(spark):
    lines = [
        f"{HEADER},Remark",
        f'{csv_line(0)},"one\n\n""two"",\r\n"',
        f'{csv_line(1)},5" disk',
        f'{csv_line(2)},"x"',
    ]
    parsed_df = parse_csv_rows(
        make_df(spark, "csv_files", [(1, "a.csv", "\n".join(lines))])
    )
    assert find_file_errors(parsed_df).isEmpty()
    assert sorted(row.row_no for row in select_loadable_bars(parsed_df).collect()) == [
        1,
        2,
        3,
    ]
