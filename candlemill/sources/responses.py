"""Parse raw responses from the daily time series API into statuses and typed bars."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from candlemill.functions.relational import (
    aggregate,
    select_with_pushdown_barrier,
    estimate_size_bytes,
    top_n_per_group,
)
from candlemill.functions.text import parse_decimal, parse_integer, parse_time
from candlemill.operators.lookup import skew_safe_join
from candlemill.schemas import PRICE_COLUMNS
from candlemill.sources.scratch import staged

# The JSON field of the response body that holds the time series, and the fields of each series entry.
SERIES_FIELD = "Time Series (Daily)"
ENTRY_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

# Up to this input size, all responses are shuffled, which also distributes parsing across the cluster.
MAX_SHUFFLED_BYTES = 256 << 20

_ENVELOPE_COLUMNS = ("response_id", "delivery_id", "ticker", "requested_at")
_ID_COLUMNS = ("response_id", "delivery_id", "ticker")
_IS_HTTP_ERROR = "(http_status IS NULL OR http_status BETWEEN 400 AND 599)"
_STATUS_EXPR = f"""CASE WHEN {_IS_HTTP_ERROR} THEN 'http_error' WHEN NOT is_object THEN 'bad_json'
                   WHEN size(entries) > 0 THEN 'ok' ELSE 'no_series' END AS status"""


def configured(responses_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Filter to responses whose ticker has an exact match in ``universe_df``."""
    return skew_safe_join(
        responses_df, universe_df, "ticker", "left_semi", "response_id"
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each body with its ``status`` and ``entry_count``. Supports streaming and does not deduplicate.

    The status is ``http_error``, ``bad_json`` (not a single complete JSON object), ``no_series`` or ``ok``.
    """
    entry_count_expr = (
        "bigint(greatest(size(array_distinct(entries.key)), 0)) AS entry_count"
    )
    return select_with_pushdown_barrier(
        _decode_bodies(responses_df, ()),
        *_ENVELOPE_COLUMNS,
        _STATUS_EXPR,
        entry_count_expr,
        passing=_ID_COLUMNS,
    )


def get_response_statuses(responses_df: DataFrame) -> DataFrame:
    """Return one classified row per response. Deduplicates after decoding to avoid shuffling response bodies."""
    return classify_responses(responses_df).distinct()


def parse_response_bars(
    responses_df: DataFrame, deliveries: DataFrame, universe_df: DataFrame
) -> DataFrame:
    """Return one bar per response and date for configured tickers, with the delivery's fetch timestamp.

    Failed responses produce no rows. Unparseable values become null and are left for validation to detect.
    """
    return select_usable_bars(
        parse_response_rows(responses_df, deliveries, universe_df)
    )


def select_usable_bars(parsed_df: DataFrame) -> DataFrame:
    """Select the bars of successful responses from the output of ``parse_response_rows``."""
    return parsed_df.filter("status = 'ok'").drop("status", "http_status")


def parse_response_rows(
    responses_df: DataFrame, deliveries: DataFrame, universe_df: DataFrame
) -> DataFrame:
    """Parse responses into bars with ``status`` and ``http_status``, plus one placeholder row per failed response."""
    body_expr = f"IF({_IS_HTTP_ERROR}, NULL, body) AS body"
    configured_df = configured(responses_df, universe_df).selectExpr(
        *_ID_COLUMNS, "http_status", body_expr
    )
    deduplicated_df = (
        _deduplicate_responses(configured_df)
        if estimate_size_bytes(responses_df) <= MAX_SHUFFLED_BYTES
        else _deduplicate_with_minimal_shuffle(configured_df)
    )
    fetch_times_df = deliveries.selectExpr(
        "delivery_id", "fetched_at AS curr_timestamp"
    )
    decoded = _decode_bodies(
        skew_safe_join(
            deduplicated_df, fetch_times_df, "delivery_id", "left", "response_id"
        ),
        ENTRY_FIELDS.values(),
    )
    field_exprs = {name: f"value.`{field}`" for name, field in ENTRY_FIELDS.items()}
    return select_with_pushdown_barrier(
        _explode_last_entries(decoded.selectExpr("*", _STATUS_EXPR)),
        "response_id",
        "delivery_id",
        "key AS date_text",
        f"{parse_time('key')} AS date",
        "ticker",
        *(
            f"{parse_decimal(field_exprs[name], exponent=True)} AS {name}"
            for name in PRICE_COLUMNS
        ),
        f"{parse_integer(field_exprs['volume'])} AS volume",
        "curr_timestamp",
        "status",
        "http_status",
        passing=_ID_COLUMNS,
    )


def _deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Keep one row per response.

    Duplicates are identical, so grouping by all ID columns gives the same result and allows filter pushdown on each.
    """
    return top_n_per_group(
        responses_df.repartition(*_ID_COLUMNS), _ID_COLUMNS, "response_id", 1
    ).drop("place")


def _deduplicate_with_minimal_shuffle(responses_df: DataFrame) -> DataFrame:
    """Keep one row per response, scanning IDs first so that bodies (the widest column) shuffle only if duplicated."""
    duplicate_ids_df = staged(
        aggregate(responses_df, ["response_id"], "count(*) AS copies").filter(
            "copies > 1"
        )
    )
    unique_df, duplicates_df = (
        skew_safe_join(responses_df, duplicate_ids_df, "response_id", how, "ticker")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(
        top_n_per_group(duplicates_df, _ID_COLUMNS, "response_id", 1).drop("place")
    )


def _decode_bodies(responses_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add ``is_object`` and the series ``entries``, with the date string as ``key`` and raw ``fields`` as ``value``.

    A valid body is parsed once. A body that does not match the schema is reparsed with looser schemas, to distinguish
    malformed JSON from a non-object series, and to recover the remaining entries when one is not an object.
    """
    entry_schema = f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"
    # The JSON parser stops after the first value, so wrap the body in two sentinels and accept it only if exactly one
    # value is parsed between them. The sentinels contain the body's own hash, so the body cannot forge them.
    sentinel_expr = """concat('{"mark": "', mark, '"}')"""
    wrapped_expr = f"""IF({_IS_HTTP_ERROR}, NULL, concat('{{"bodies": [', {sentinel_expr}, ',', body, ',', {sentinel_expr}, ']}}'))"""
    hashed_df = responses_df.selectExpr("*", "string(xxhash64(body)) AS mark")
    strict_df = select_with_pushdown_barrier(
        hashed_df,
        "*",
        f"{_from_json_expr(wrapped_expr, f'map<string, {entry_schema}>')} AS strict",
        passing=_ID_COLUMNS,
    )
    # The loose schema returns the same text for an object and for a string containing that object's JSON.
    # Replacing the escaped quotes stops such a string from parsing as an object.
    sanitized_expr = r"""regexp_replace(strict.unfit, r'\\(\\|"|u0022)', '_')"""
    loose_df = strict_df.selectExpr(
        "*",
        f"{_from_json_expr('strict.unfit', 'string')} AS outline",
        f"{_from_json_expr('strict.unfit', 'map<string, string>')} AS loose",
        f"{_from_json_expr(sanitized_expr, 'map<string, string>')} AS objects",
    )
    recovered_entries_expr = f"""zip_with(map_keys({_series_expr('loose')}), map_values({_series_expr('objects')}), (key, text) ->
                       struct(key AS key, from_json(text, '{entry_schema}', map('allowSingleQuotes', 'false')) AS value))"""
    return loose_df.selectExpr(
        *responses_df.columns,
        f"({_is_object_expr('strict')} OR {_is_object_expr('outline')}) <=> true AS is_object",
        f"""CASE WHEN {_is_object_expr('strict')} THEN map_entries({_series_expr('strict')})
                 WHEN {_is_object_expr('outline')} THEN {recovered_entries_expr} END AS entries""",
    )


def _explode_last_entries(decoded: DataFrame) -> DataFrame:
    """Explode ``entries`` into ``key`` and ``value`` rows, or one row of nulls if there are none.

    The JSON parser preserves duplicate keys, so keep only the last occurrence of each.
    """
    indexed_expr = (
        "transform(entries, (entry, place) -> struct(entry.key AS key, place, entry))"
    )
    sorted_expr = f"IF(size(array_distinct(entries.key)) < size(entries), sort_array({indexed_expr}), NULL) AS by_key"
    last_per_key_expr = "filter(by_key, (item, place) -> NOT item.key <=> get(by_key, place + 1).key).entry"
    return decoded.selectExpr("*", sorted_expr).selectExpr(
        "*", f"inline_outer(coalesce({last_per_key_expr}, entries))"
    )


def _from_json_expr(json_expr: str, series_type: str) -> str:
    schema = f"bodies array<struct<`{SERIES_FIELD}`: {series_type}, mark: string>>, unfit string"
    return f"from_json({json_expr}, '{schema}', map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'unfit'))"


def _is_object_expr(parsed_col: str) -> str:
    has_sentinels = " AND ".join(
        f"get({parsed_col}.bodies, {index}).mark = mark" for index in (0, 2)
    )
    has_single_body = (
        f"size({parsed_col}.bodies) = 3 AND get({parsed_col}.bodies, 1) IS NOT NULL"
    )
    return f"({parsed_col}.unfit IS NULL AND {has_single_body} AND {has_sentinels})"


def _series_expr(parsed_col: str) -> str:
    return f"get({parsed_col}.bodies, 1).`{SERIES_FIELD}`"
