"""Strict parsers for numbers and timestamps. Malformed input returns null, with or without ANSI mode.

Spark's own casts are too lenient for a price feed: they accept ``1.5d``, ``Infinity`` and the date ``2025``.
"""

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"
_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?"


def parse_decimal(text: str, *, exponent: bool = False) -> str:
    """Parse a decimal number, ignoring surrounding whitespace. Set ``exponent`` to also accept forms like ``1.5e3``."""
    pattern = _DECIMAL + (_EXPONENT if exponent else "")
    return (
        rf"IF({text} RLIKE r'^\s*+{pattern}\s*+\z', try_cast({text} AS double), NULL)"
    )


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer with no decimal point, ignoring surrounding whitespace."""
    return f"try_cast({text} AS bigint)"


def parse_time(text: str, pattern: str | None = None) -> str:
    """Parse a timezone-naive timestamp using a Spark datetime ``pattern`` such as ``dd.MM.yyyy``.

    If the pattern is omitted or does not match, fall back to an ISO date with an optional time after a space or ``T``.
    """
    iso_expr = (
        rf"IF({text} RLIKE r'^{_ISO_TIME}\z', try_cast({text} AS timestamp_ntz), NULL)"
    )
    if pattern is None:
        return iso_expr
    # Unlike to_timestamp_ntz, from_json returns null instead of raising an error in ANSI mode.
    options = f"map('timestampNTZFormat', {quoted(pattern)})"
    return f"coalesce(from_json(to_json(named_struct('time', {text})), 'time timestamp_ntz', {options}).time, {iso_expr})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
