"""Reports on the API feed: fetched data, resulting changes and quota usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.bars import is_valid_bar
from candlemill.functions.relational import aggregate, top_n_per_group
from candlemill.functions.text import quoted
from candlemill.operators.lookup import skew_safe_join
from candlemill.operators.merge import EFFECT_COUNTS, classify_bar_changes
from candlemill.operators.series import SegmentedSeries, get_min_segment_rows
from candlemill.operators.validation import (
    ERROR_MESSAGES,
    select_accepted_rows,
    validate_batches,
)
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, HEADER_NAMES, VALUE_COLUMNS
from candlemill.sources.responses import (
    configured,
    get_response_statuses,
    select_usable_bars,
)
from candlemill.sources.scratch import staged

# API limits: requests per account per day, and bars in a compact response.
DAILY_REQUEST_LIMIT = 25
COMPACT_BARS = 100

OUTAGE_GAP_HOURS = 25

_SKIPPED_RESPONSE_COLUMNS = ("response_id", "ticker", "http_status")


def with_configured_flag(
    rows: DataFrame, universe: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``configured`` flag indicating whether the ticker is in ``universe``.

    A ``left`` join expects response rows. A ``full`` join expects one row per ticker and also includes configured
    tickers that are missing from ``rows``.
    """
    tickers = universe.distinct().selectExpr("ticker", "true AS listed")
    joined = (
        rows.join(tickers, "ticker", how)
        if how == "full"
        else skew_safe_join(rows, tickers, "ticker", how, "response_id")
    )
    return joined.selectExpr(*rows.columns, "listed IS NOT NULL AS configured")


def deliveries_to_batches(fetched_bars: DataFrame) -> DataFrame:
    """Convert the output of ``parse_response_bars`` to batches, one per delivery."""
    return fetched_bars.selectExpr("delivery_id AS batch_id", *BAR_COLUMNS)


def compute_fetch_counts(
    responses: DataFrame, deliveries: DataFrame, universe: DataFrame
) -> DataFrame:
    """Count responses, skipped responses and records in usable responses per delivery, for configured tickers."""
    counts = aggregate(
        get_response_statuses(configured(responses, universe)),
        ["delivery_id"],
        "count(*) AS response_count",
        "count_if(status != 'ok') AS skipped_count",
        "sum(entry_count) AS record_count",
    )
    all_counts = (
        get_all_delivery_ids(responses, deliveries)
        .join(counts, "delivery_id", "left")
        .fillna(0)
    )
    return all_counts.selectExpr("*", "record_count = 0 AS is_empty")


def build_run_log(
    history: DataFrame,
    fetched_bars: DataFrame,
    responses: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Report each delivery's outcome and its counts of inserted, updated and unchanged bars."""
    batches = staged(deliveries_to_batches(fetched_bars))
    validation_results = staged(validate_batches(batches).drop("errors"))
    change_counts = aggregate(
        classify_bar_changes(
            history, select_accepted_rows(batches, validation_results)
        ),
        ["batch_id"],
        *EFFECT_COUNTS,
    )
    runs = validation_results.join(change_counts, "batch_id", "left").withColumnRenamed(
        "batch_id", "delivery_id"
    )
    outcome_expr = """CASE WHEN row_count IS NULL THEN 'empty' WHEN missing_rows + negative_rows > 0 THEN 'invalid'
                      WHEN repeated_rows > 0 THEN 'repeated_key' ELSE 'applied' END"""
    return (
        get_all_delivery_ids(responses, deliveries)
        .join(runs, "delivery_id", "left")
        .selectExpr(
            "delivery_id",
            f"{outcome_expr} AS outcome",
            "row_count AS record_count",
            *change_counts.columns[1:],
        )
        .fillna(0)
    )


def validate_deliveries(rows: DataFrame) -> DataFrame:
    """Validate each delivery in the output of ``parse_response_rows``, adding skipped response counts and reasons.

    ``accepted`` is null if no response contained a bar, since there was nothing to accept or reject.
    """
    reasons_expr = "sort_array(collect_set(status)) AS skip_reasons"
    skip_summary = aggregate(
        rows.filter("status != 'ok'"),
        ["delivery_id AS batch_id"],
        "count(*) AS skipped_count",
        reasons_expr,
    )
    results = (
        validate_batches(deliveries_to_batches(select_usable_bars(rows)))
        .join(skip_summary, "batch_id", "full")
        .fillna(0)
    )
    return results.withColumns(
        {
            name: F.expr(f"coalesce({name}, array())")
            for name in ("errors", "skip_reasons")
        }
    )


def get_delivery_errors(
    rows: DataFrame, validation_results: DataFrame, delivery_ids: DataFrame
) -> DataFrame:
    """List errors and warnings for ``delivery_ids`` from their ``parse_response_rows`` and ``validate_deliveries`` output.

    Within each delivery, ``seq`` numbers the skipped responses in ID order, followed by the validation errors.
    """
    skipped = rows.filter("status != 'ok'").selectExpr(
        "delivery_id", "status AS reason", *_SKIPPED_RESPONSE_COLUMNS
    )
    series = SegmentedSeries(("delivery_id",), "response_id")
    if not validation_results.filter(
        f"skipped_count >= {2 * get_min_segment_rows(rows.sparkSession)}"
    ).isEmpty():
        series = SegmentedSeries.plan(skipped, series.keys, series.order)
    response_errors = series.with_rows_seen(series.split(skipped), "earlier")

    def build_error_expr(
        condition: str, reason: str, column: str = "string(NULL)"
    ) -> str:
        return f"IF({condition}, struct('{reason}' AS reason, {column} AS column_name), NULL)"

    negative_value_exprs = (
        build_error_expr(
            f"array_contains(errors, {quoted(ERROR_MESSAGES['non_negative'] % name)})",
            "non_negative",
            quoted(name),
        )
        for name in map(HEADER_NAMES.get, VALUE_COLUMNS)
    )
    error_exprs = [
        build_error_expr("coalesce(row_count, 0) = 0", "no_data"),
        build_error_expr("missing_rows > 0", "missing_values"),
        *negative_value_exprs,
        build_error_expr("repeated_rows > 0", "repeated_key"),
    ]
    validation_errors = (
        delivery_ids.join(
            validation_results.withColumnRenamed("batch_id", "delivery_id"),
            "delivery_id",
            "left",
        )
        .selectExpr(
            "*",
            f"posexplode(array_compact(array({', '.join(error_exprs)}))) AS (place, fault)",
        )
        .selectExpr(
            "delivery_id", "coalesce(skipped_count, 0) + place AS earlier", "fault.*"
        )
    )
    level_expr = "IF(reason IN ('no_series', 'no_data'), 'warning', 'error') AS level"
    return response_errors.unionByName(
        validation_errors, allowMissingColumns=True
    ).selectExpr(
        "delivery_id",
        "int(earlier + 1) AS seq",
        level_expr,
        "reason",
        *_SKIPPED_RESPONSE_COLUMNS,
        "column_name",
    )


def compute_quota_usage(
    responses: DataFrame, deliveries: DataFrame, limit: int = DAILY_REQUEST_LIMIT
) -> DataFrame:
    """Compare each account's daily request count with the API ``limit`` and report when it was first exceeded."""
    requests = (
        responses.selectExpr("response_id", "delivery_id", "requested_at")
        .distinct()
        .join(deliveries, "delivery_id")
        .selectExpr(
            "account_id", "CAST(requested_at AS date) AS request_day", "requested_at"
        )
    )
    group_keys = ["account_id", "request_day"]
    first_excess = top_n_per_group(
        requests, group_keys, "requested_at", limit + 1
    ).filter(f"place > {limit}")
    daily_usage = aggregate(requests, group_keys, "count(*) AS request_count").join(
        first_excess, group_keys, "left"
    )
    return daily_usage.selectExpr(
        *group_keys,
        "request_count",
        f"greatest({limit} - request_count, 0) AS remaining",
        f"request_count > {limit} AS over_limit",
        "requested_at AS first_excess_at",
    )


def get_latest_fetched_bars(fetched_bars: DataFrame) -> DataFrame:
    """Return the latest valid bar per key from the output of ``parse_response_bars``."""
    return top_n_per_group(
        fetched_bars.filter(is_valid_bar()),
        BAR_KEY,
        "delivery_id DESC, response_id DESC, date_text DESC",
        1,
    )


def reconcile_sources(fetched_bars: DataFrame, file_bars: DataFrame) -> DataFrame:
    """Compare the latest valid API bar with the latest valid CSV bar for each key."""
    values_expr = f"struct({', '.join(VALUE_COLUMNS)})"
    latest_csv = top_n_per_group(
        file_bars.filter(is_valid_bar()), BAR_KEY, "file_id DESC, row_no DESC", 1
    )
    latest_api = get_latest_fetched_bars(fetched_bars).selectExpr(
        *BAR_KEY, f"{values_expr} AS api"
    )
    joined = latest_api.join(
        latest_csv.selectExpr(*BAR_KEY, f"{values_expr} AS csv"), list(BAR_KEY), "full"
    )
    diff_exprs = ", ".join(
        f"IF(api.{name} != csv.{name}, '{name}', NULL)" for name in VALUE_COLUMNS
    )
    status_expr = """CASE WHEN csv IS NULL THEN 'api_only' WHEN api IS NULL THEN 'csv_only'
                     WHEN api = csv THEN 'equal' ELSE 'different' END"""
    return joined.selectExpr(
        *BAR_KEY,
        f"{status_expr} AS status",
        f"nullif(concat_ws(',', {diff_exprs}), '') AS differing_columns",
        "api.close AS api_close",
        "csv.close AS csv_close",
    )


def outages(
    failures: DataFrame,
    existing_outages: DataFrame | None = None,
    gap_hours: int = OUTAGE_GAP_HOURS,
) -> DataFrame:
    """Sessionise each ticker's ``failures`` and any ``existing_outages``, merging those at most ``gap_hours`` apart.

    Failures in the same clock hour always belong to the same outage, so they are pre-aggregated into one interval.
    This limits each ticker to one row per hour, regardless of its failure count.
    """
    intervals = aggregate(
        failures,
        ["ticker", "CAST(requested_at AS date) AS day", "hour(requested_at) AS hour"],
        "min(requested_at) AS first_failure_at",
        "max(requested_at) AS last_failure_at",
        "count(*) AS failure_count",
    ).drop("day", "hour")
    if existing_outages is not None:
        intervals = intervals.unionByName(existing_outages)
    window_spec = "PARTITION BY ticker ORDER BY first_failure_at"
    previous_end = f"max(last_failure_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = intervals.selectExpr(
        "*",
        f"first_failure_at > {previous_end} + INTERVAL {gap_hours} HOURS AS starts_outage",
    )
    return aggregate(
        flagged.selectExpr(
            "*", f"count_if(starts_outage) OVER ({window_spec}) AS outage_no"
        ),
        ["ticker", "outage_no"],
        "min(first_failure_at) AS first_failure_at",
        "max(last_failure_at) AS last_failure_at",
        "sum(failure_count) AS failure_count",
    ).drop("outage_no")


def get_all_delivery_ids(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the distinct ``delivery_id`` values found in either table."""
    return (
        deliveries.selectExpr("delivery_id")
        .union(responses.selectExpr("delivery_id"))
        .distinct()
    )
