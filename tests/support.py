"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.plans.catalog import load_sql_definitions
from candlemill.schemas import INPUT_SCHEMAS

SQL_DEFINITIONS = load_sql_definitions()
DEFAULT_TIMESTAMP = datetime(2025, 3, 1, 8)


def day(number: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=number)


def bar(
    number: float, ticker: str = "AAA", close: float | None = 10.0, **changes
) -> tuple:
    """Build an OHLCV row for the given day, deriving open, high and low from the close price."""
    base_price = 10.0 if close is None else close
    row = {
        "date": day(number),
        "ticker": ticker,
        "open": base_price,
        "high": base_price * 1.5,
        "low": base_price * 0.5,
    }
    return tuple(
        (
            row
            | {"close": close, "volume": 100, "curr_timestamp": DEFAULT_TIMESTAMP}
            | changes
        ).values()
    )


def make_bar_series(
    close_prices: Iterable[float | None], ticker: str = "AAA"
) -> list[tuple]:
    return [
        bar(day_offset, ticker, close) for day_offset, close in enumerate(close_prices)
    ]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def append_input_file(
    folder: Path, table_name: str, rows: Iterable[tuple] | pa.Table
) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_sql(statement: str, folder: Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := folder / f"{name}.parquet").exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )
