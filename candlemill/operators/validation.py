"""Data quality rules and all-or-nothing batch validation.

The four rules are, in order: required columns, missing values, negative values and column types. Each typed batch
or CSV file is aggregated to one summary row, from which a shared expression builds the error messages. All batches
are validated together using partial aggregation, which scales with both the number and the size of batches.
"""

from pyspark.sql import DataFrame

from candlemill.functions.bars import (
    has_missing,
    has_negative,
    is_missing,
    is_valid_bar,
)
from candlemill.functions.relational import aggregate, any_of
from candlemill.functions.text import quoted
from candlemill.operators.lookup import skew_safe_join
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_TYPES,
    HEADER_NAMES,
    PRICE_COLUMNS,
    TIMESTAMP_COLUMNS,
    VALUE_COLUMNS,
)
from candlemill.sources.csv_files import CELL_TYPES, INFERRED_COLUMNS
from candlemill.sources.scratch import staged

# Error message format string for each rule.
ERROR_MESSAGES = {
    "required_columns": "Missing required columns: %s",
    "missing_values": "Data contains missing values.",
    "non_negative": "Column '%s' contains negative values.",
    "column_types": "Column '%s' has incorrect data type. Expected: %s, Found: %s",
    "unique_key": "Rows that repeat a (date, ticker): %s",
    "readable": "The file cannot be loaded: %s",
}

_BATCH_KEY = ("batch_id", *BAR_KEY)
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
_HAS_KEY = "date IS NOT NULL AND ticker IS NOT NULL"

# Grouping by (date, ticker) to find duplicates would shuffle every row. Instead, group by ticker, time of day and
# 64-day block, using a bitmap with one bit per day. A block has duplicates if it has more rows than bits set.
_EPOCH_DAY = "unix_date(CAST(date AS date))"
_KEY_BLOCK = ("ticker", f"date - make_dt_interval({_EPOCH_DAY} & 63) AS block_start")
_DAY_BITS = f"bit_or(shiftleft(1L, {_EPOCH_DAY} & 63)) FILTER (WHERE {_HAS_KEY})"
_DUPLICATE_ROW_COUNT = f"count_if({_HAS_KEY}) - coalesce(bit_count({_DAY_BITS}), 0)"


def find_batch_errors(batches: DataFrame) -> DataFrame:
    """Return one row per error in each batch, numbered by ``seq``. Accepts any schema that includes ``batch_id``."""
    dtypes = dict(batches.dtypes)
    any_missing = any_of(
        is_missing(f"`{name}`", dtype) for name, dtype in dtypes.items()
    )
    numeric_cols = {
        name
        for name, dtype in dtypes.items()
        if dtype.partition("(")[0] in _NUMERIC_TYPES
    }
    summary = aggregate(
        batches,
        ["batch_id"],
        f"count_if({any_missing}) AS missing_rows",
        *(
            f"bool_or({f'{name} < 0' if name in numeric_cols else 'false'}) AS {name}_negative"
            for name in VALUE_COLUMNS
        ),
    )
    type_exprs = {
        name: f"'{dtypes[name]}'" if name in dtypes else "NULL" for name in BAR_COLUMNS
    }
    return _build_error_report(summary, "batch_id", type_exprs)


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return one row per batch with its violation counts, ``accepted`` flag and ``errors`` messages."""
    require_bar_columns(batches)
    count_exprs = {
        "row_count": "count(*)",
        "missing_rows": f"count_if({has_missing()})",
        "negative_rows": f"count_if({has_negative()})",
        "repeated_rows": _DUPLICATE_ROW_COUNT,
    }
    flag_exprs = {f"{name}_negative": f"bool_or({name} < 0)" for name in VALUE_COLUMNS}
    block_aggs = (
        f"{expr} AS {name}" for name, expr in (count_exprs | flag_exprs).items()
    )
    summary = aggregate(
        aggregate(batches, ["batch_id", *_KEY_BLOCK], *block_aggs),
        ["batch_id"],
        *(f"sum({name}) AS {name}" for name in count_exprs),
        *(f"bool_or({name}) AS {name}" for name in flag_exprs),
    )
    return summary.selectExpr(
        "batch_id",
        *count_exprs,
        "missing_rows + negative_rows + repeated_rows = 0 AS accepted",
        f"{_error_array_expr([*_build_value_rules(), _build_unique_key_rule()])}.message AS errors",
    )


def require_bar_columns(df: DataFrame) -> None:
    """Raise ``ValueError`` if any of the eight bar columns is missing or differs from its declared type."""
    dtypes = dict(df.dtypes)
    missing_cols = [HEADER_NAMES[name] for name in BAR_COLUMNS if name not in dtypes]
    errors = (
        [ERROR_MESSAGES["required_columns"] % ", ".join(missing_cols)]
        if missing_cols
        else []
    )
    errors += [
        ERROR_MESSAGES["column_types"]
        % (HEADER_NAMES[name], expected_type, dtypes[name])
        for name, expected_type in BAR_TYPES.items()
        if dtypes.get(name, expected_type) != expected_type
    ]
    if errors:
        raise ValueError("; ".join(errors))


def require_unique_keys(bars: DataFrame) -> None:
    """Raise ``ValueError`` if any (date, ticker) key is duplicated."""
    for duplicate in (
        aggregate(bars, BAR_KEY, "count(*) AS copies").filter("copies > 1").take(1)
    ):
        raise ValueError(
            f"The bar of {duplicate.ticker!r} at {duplicate.date} comes {duplicate.copies} times."
        )


def select_accepted_rows(
    batches: DataFrame, validation_results: DataFrame, key: str = "batch_id"
) -> DataFrame:
    """Return the bar columns of the accepted batches or files, with ``key`` aliased to ``batch_id``."""
    accepted = skew_safe_join(
        batches,
        validation_results.filter("NOT accepted").selectExpr(key),
        key,
        "left_anti",
    )
    return accepted.selectExpr(f"{key} AS batch_id", *BAR_COLUMNS)


def filter_valid_batches(batches: DataFrame) -> DataFrame:
    """Validate the batches and return the rows of the accepted ones."""
    return select_accepted_rows(
        batches, staged(validate_batches(batches).selectExpr("batch_id", "accepted"))
    )


def repeated_keys(
    batches: DataFrame, duplicate_counts: DataFrame | None = None
) -> DataFrame:
    """Return the duplicate keys within each batch, with their counts of rows and distinct versions.

    Only batches with ``repeated_rows`` are shuffled. Pass existing validation results as ``duplicate_counts`` to
    avoid recomputing them.
    """
    if duplicate_counts is None:
        duplicate_counts = staged(_count_duplicate_rows(batches, "batch_id"))
    candidates = skew_safe_join(
        batches.filter(_HAS_KEY),
        duplicate_counts.filter("repeated_rows > 0"),
        "batch_id",
        "left_semi",
    )
    versions = aggregate(
        candidates, [*_BATCH_KEY, *VALUE_COLUMNS], "count(*) AS copies"
    )
    key_counts = aggregate(
        versions, _BATCH_KEY, "sum(copies) AS row_count", "count(*) AS version_count"
    )
    return key_counts.filter("row_count > 1")


def count_duplicate_keys(
    batches: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Add each batch's count of distinct duplicate keys to ``validation_results`` as ``repeated_keys``."""
    counts = aggregate(
        repeated_keys(batches, validation_results),
        ["batch_id"],
        "count(*) AS repeated_keys",
    )
    return validation_results.join(counts, "batch_id", "left").fillna(
        0, "repeated_keys"
    )


def quarantine(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate at row level and return the rows to merge and the quarantined rows with a ``reason``.

    Identical rows are deduplicated. Otherwise valid rows that conflict on a key within a batch are all quarantined.
    """
    require_bar_columns(batches)
    non_key_cols = (*VALUE_COLUMNS, "curr_timestamp")
    valid_rows = batches.filter(is_valid_bar())
    has_conflict = any_of(f"min({name}) != max({name})" for name in non_key_cols)
    value_aggs = (f"min({name}) AS {name}" for name in non_key_cols)
    deduplicated = staged(
        aggregate(valid_rows, _BATCH_KEY, *value_aggs, f"{has_conflict} AS conflict")
    )
    conflicting_rows = valid_rows.join(
        deduplicated.filter("conflict"), list(_BATCH_KEY), "left_semi"
    )
    invalid_rows = batches.selectExpr(
        "*",
        f"CASE WHEN {has_missing()} THEN 'missing_value' WHEN {has_negative()} THEN 'negative_value' END AS reason",
    ).filter("reason IS NOT NULL")
    quarantined_rows = invalid_rows.unionByName(
        conflicting_rows.selectExpr("*", "'conflicting_key' AS reason")
    )
    return deduplicated.filter("NOT conflict").drop("conflict"), quarantined_rows


def summarize_files(parsed_rows: DataFrame) -> DataFrame:
    """Aggregate ``parse_csv_rows`` output to one row per file with its ``status``, size and validation statistics."""
    status_expr = """CASE WHEN max(column_count) = 0 THEN 'no_content' WHEN bool_or(too_long) THEN 'too_many_fields'
                     WHEN bool_or(lacks_time) THEN 'no_time_column' WHEN bool_or(bad_time) THEN 'bad_time'
                     ELSE 'ok' END"""
    numeric_cols = {name: name for name in PRICE_COLUMNS} | {"volume": "volume_number"}
    string_type = CELL_TYPES.index("string")
    return aggregate(
        parsed_rows,
        ["file_id"],
        f"{status_expr} AS status",
        "count(row_no) AS row_count",
        "max(column_count) AS column_count",
        "count_if(has_missing) AS missing_rows",
        f"bool_or(volume_type = {CELL_TYPES.index('bigint')} AND volume IS NULL) AS volume_overflows",
        *(f"max({name}_type) AS {name}_type" for name in INFERRED_COLUMNS),
        *(
            f"bool_or({numeric_cols[name]} < 0) AND max({name}_type) < {string_type} AS {name}_negative"
            for name in VALUE_COLUMNS
        ),
    )


def find_file_errors(parsed_rows: DataFrame) -> DataFrame:
    """Return one row per error in each loadable file from ``parse_csv_rows``, numbered by ``seq``."""
    return _build_error_report(
        summarize_files(parsed_rows).filter("status = 'ok'"),
        "file_id",
        _build_file_type_exprs(),
    )


def validate_files(parsed_rows: DataFrame) -> DataFrame:
    """Return one row per file from ``parse_csv_rows`` with its ``accepted`` flag and ``errors`` messages."""
    summary = summarize_files(parsed_rows).join(
        _count_duplicate_rows(parsed_rows, "file_id"), "file_id", "left"
    )
    overflow_rule = _error_expr(
        "volume_overflows", "readable", None, "'a volume does not fit in 64 bits'"
    )
    violations = _error_array_expr(
        [
            *_build_rules(_build_file_type_exprs()),
            _build_unique_key_rule(),
            overflow_rule,
        ]
    )
    errors_expr = f"IF(status = 'ok', {violations}, array({_error_expr('true', 'readable', None, 'status')})).message"
    validation_results = summary.selectExpr(
        "file_id", "status", "row_count", f"{errors_expr} AS errors"
    )
    return validation_results.selectExpr("*", "size(errors) = 0 AS accepted")


def select_loadable_bars(parsed_rows: DataFrame) -> DataFrame:
    """Return the bars of the loadable files from ``parse_csv_rows``, without applying the quality rules."""
    unloadable_files = staged(
        summarize_files(parsed_rows).filter("status != 'ok'").select("file_id")
    )
    bars = parsed_rows.filter("row_no IS NOT NULL").selectExpr(
        "file_id", "row_no", *BAR_COLUMNS
    )
    return skew_safe_join(bars, unloadable_files, "file_id", "left_anti", "row_no")


def _count_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the ``repeated_rows`` count for each batch or file that has duplicates."""
    blocks = aggregate(
        df, [key, *_KEY_BLOCK], f"{_DUPLICATE_ROW_COUNT} AS repeats"
    ).filter("repeats > 0")
    return aggregate(blocks, [key], "sum(repeats) AS repeated_rows")


def _build_file_type_exprs() -> dict[str, str]:
    inferred = {
        name: f"get(array{CELL_TYPES}, {name}_type)" for name in INFERRED_COLUMNS
    }
    return inferred | {name: f"'{BAR_TYPES[name]}'" for name in TIMESTAMP_COLUMNS}


def _build_error_report(
    summary: DataFrame, key: str, type_exprs: dict[str, str]
) -> DataFrame:
    errors = summary.selectExpr(
        key,
        f"posexplode({_error_array_expr(_build_rules(type_exprs))}) AS (place, error)",
    )
    return errors.selectExpr(key, "place + 1 AS seq", "error.*")


def _build_rules(type_exprs: dict[str, str]) -> list[str]:
    """Build the error expressions for all four rules.

    ``type_exprs`` maps each bar column to a SQL expression for its actual type name, null if the column is missing.
    """
    name_exprs = (
        f"IF({type_exprs[name]} IS NULL, '{HEADER_NAMES[name]}', NULL)"
        for name in BAR_COLUMNS
    )
    missing_cols = f"concat_ws(', ', {', '.join(name_exprs)})"
    type_rules = (
        _error_expr(
            f"{type_exprs[name]} != '{dtype}'",
            "column_types",
            name,
            f"'{dtype}'",
            type_exprs[name],
        )
        for name, dtype in BAR_TYPES.items()
    )
    return [
        _error_expr(f"{missing_cols} != ''", "required_columns", None, missing_cols),
        *_build_value_rules(),
        *type_rules,
    ]


def _build_value_rules() -> list[str]:
    non_negative_rules = (
        _error_expr(f"{name}_negative", "non_negative", name) for name in VALUE_COLUMNS
    )
    return [
        _error_expr("missing_rows > 0", "missing_values", None),
        *non_negative_rules,
    ]


def _build_unique_key_rule() -> str:
    return _error_expr("repeated_rows > 0", "unique_key", None, "repeated_rows")


def _error_expr(
    condition: str, rule: str, column: str | None, *format_args: str
) -> str:
    """Build a SQL expression that returns the error struct for ``rule`` if ``condition`` is true, else null.

    If ``column`` is given, its header name is the message's first format argument.
    """
    name = quoted(HEADER_NAMES[column]) if column else "string(NULL)"
    message = f"format_string({', '.join([quoted(ERROR_MESSAGES[rule]), *([name] if column else []), *format_args])})"
    return f"IF({condition}, struct('{rule}' AS rule, {name} AS column_name, {message} AS message), NULL)"


def _error_array_expr(error_exprs: list[str]) -> str:
    return f"array_compact(array({', '.join(error_exprs)}))"
