"""SQL expressions and predicates for individual bars."""

from collections.abc import Iterable
from datetime import datetime

from candlemill.functions.relational import any_of
from candlemill.schemas import BAR_COLUMNS, BAR_TYPES, PRICE_COLUMNS, VALUE_COLUMNS

AVERAGE_PRICE = f"({' + '.join(PRICE_COLUMNS)}) / {len(PRICE_COLUMNS)}"


def time_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def month_of(time_expr: str) -> str:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return f"trunc(CAST({time_expr} AS date), 'MM')"


def simple_return(price: str, previous_price: str) -> str:
    """Compute the fractional change from ``previous_price`` to ``price``, or null if ``previous_price`` is zero."""
    return f"try_divide({price} - {previous_price}, {previous_price})"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def is_missing(column: str, data_type: str) -> str:
    """Check whether a column of the given type is null or NaN."""
    return (
        f"({column} IS NULL OR isnan({column}))"
        if data_type in ("float", "double")
        else f"{column} IS NULL"
    )


def has_missing(columns: Iterable[str] = BAR_COLUMNS) -> str:
    """Check whether any of the given bar columns is null or NaN."""
    return any_of(is_missing(name, BAR_TYPES[name]) for name in columns)


def has_negative() -> str:
    """Check whether any price or the volume is negative."""
    return any_of(f"{name} < 0" for name in VALUE_COLUMNS)


def is_valid_bar() -> str:
    """Check that a bar has no missing or negative values."""
    return f"NOT ({has_missing()} OR {has_negative()})"
