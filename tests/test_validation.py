from datetime import datetime

import pytest

from candlemill.operators.validation import (
    find_batch_errors,
    validate_batches,
    quarantine,
    require_unique_keys,
)
from tests.support import bar, day, make_df, collect_sorted_rows


def make_batches_df(spark, *batches):
    return make_df(
        spark,
        "batch_bars",
        [(batch_id, *row) for batch_id, rows in enumerate(batches) for row in rows],
    )


def test_validate_batches_reports_acceptance_and_errors(spark):
    cases = [
        (
            [
                bar(0, close=0.0),
                bar(1, close=float("inf")),
                bar(2, high=1.0),
                bar(3, close=-0.0),
            ],
            [],
        ),
        (
            [
                bar(0),
                bar(0.5),
                bar(64),
                bar(32),
                bar(0, "aaa"),
                bar(0, "AAA "),
                bar(0, date=datetime(1960, 1, 1)),
            ],
            [],
        ),
        ([bar(0, close=float("nan"))], ["Data contains missing values."]),
        (
            [bar(0, None), bar(0, None), bar(0, date=None), bar(0, date=None)],
            ["Data contains missing values."],
        ),
        (
            [bar(0, volume=-1, low=-1.0)],
            [
                f"Column '{name}' contains negative values."
                for name in ("Low", "Volume")
            ],
        ),
        (
            [bar(0.5), bar(0.5), bar(0.5, close=1.0), bar(1.5)],
            ["Rows that repeat a (date, ticker): 2"],
        ),
    ]
    results = sorted(
        validate_batches(make_batches_df(spark, *(rows for rows, _ in cases))).collect()
    )
    assert [(row.accepted, row.errors) for row in results] == [
        (not errors, errors) for _, errors in cases
    ]


def test_reports_missing_columns_and_type_mismatches(spark):
    batch_df = make_batches_df(spark, [bar(0, low=-1.0)]).selectExpr(
        "* EXCEPT (ticker, close, open, volume)",
        "close AS Close",
        "'-1' AS open",
        "double(volume) AS volume",
        "string(NULL) AS `a remark`",
    )
    assert [row[-1] for row in collect_sorted_rows(find_batch_errors(batch_df))] == [
        "Missing required columns: Ticker, Close",
        "Data contains missing values.",
        "Column 'Low' contains negative values.",
        "Column 'Open' has incorrect data type. Expected: double, Found: string",
        "Column 'Volume' has incorrect data type. Expected: bigint, Found: double",
    ]
    with pytest.raises(
        ValueError,
        match="Missing required columns: Ticker, Close; Column 'Open' has incorrect",
    ):
        validate_batches(batch_df)


def test_quarantine_separates_invalid_rows(spark):
    rows = [
        bar(0),
        bar(0),
        bar(1),
        bar(1, volume=-1),
        bar(2),
        bar(2, curr_timestamp=day(9)),
        bar(3, close=None),
    ]
    valid_df, quarantined_df = quarantine(make_batches_df(spark, rows))
    assert collect_sorted_rows(valid_df) == [(0, *bar(0)), (0, *bar(1))]
    assert collect_sorted_rows(quarantined_df.select("date", "reason")) == [
        (day(1), "negative_value"),
        (day(2), "conflicting_key"),
        (day(2), "conflicting_key"),
        (day(3), "missing_value"),
    ]


def test_require_unique_keys_rejects_duplicates(spark):
    require_unique_keys(make_df(spark, "stored_bars", [bar(0), bar(0.5)]))
    with pytest.raises(ValueError, match="'AAA' at 2024-01-01 00:00:00 comes 2 times"):
        require_unique_keys(make_df(spark, "stored_bars", [bar(0), bar(0, close=1.0)]))
