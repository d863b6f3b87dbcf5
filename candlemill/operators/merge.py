"""Upserts of bars by (date, ticker), for any number of batches in one pass.

Batches are applied in batch id order. New keys are inserted. An existing bar takes the incoming values and timestamp
only if one of its non-null values differs, so a redelivered bar keeps its timestamp. Nothing is deleted.

Keys are independent, so each key's incoming rows are ordered by batch and compared with window functions instead of
being merged one batch at a time. ``accepted_df`` always holds validated rows: complete, with a ``batch_id``, and
unique by key within a batch. It is evaluated more than once, so stage expensive inputs first.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from candlemill.functions.bars import time_literal
from candlemill.functions.relational import aggregate, any_of
from candlemill.operators.series import SegmentedSeries, get_min_segment_rows
from candlemill.operators.spans import TickerSpans
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS
from candlemill.sources.scratch import staged

_KEY = list(BAR_KEY)
_VALUE_COLUMNS = (*VALUE_COLUMNS, "curr_timestamp")
_BAR_STRUCT = f"struct({', '.join(_VALUE_COLUMNS)})"

# Aggregate expressions over the output of ``classify_bar_changes``.
EFFECT_COUNTS = (
    "count_if(effect = 'insert') AS inserted_count",
    "count_if(effect = 'update') AS updated_count",
    "count_if(effect = 'unchanged') AS unchanged_count",
)


def classify_bar_changes(history_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Label each accepted row with its ``effect`` on the table state just before its batch.

    The effect is ``insert``, ``update`` or ``unchanged``.
    """
    return _classify_changes(history_df, accepted_df)[0].selectExpr(
        "batch_id", *BAR_COLUMNS, "effect"
    )


def compute_net_changes(
    history_df: DataFrame, accepted_df: DataFrame, spans: TickerSpans | None = None
) -> DataFrame:
    """Return the bars that are new or differ from ``history_df`` after all batches are applied.

    Pass ``spans`` if ``history_df`` has already been filtered to the spans of the accepted rows.
    """
    changes_df = _classify_changes(history_df, accepted_df, spans)[0].filter(
        "effect != 'unchanged'"
    )
    latest_df = aggregate(
        changes_df,
        _KEY,
        *(f"max_by({name}, batch_id) AS {name}" for name in _VALUE_COLUMNS),
        f"max_by({_BAR_STRUCT} <=> stored, batch_id) AS restored",
    )
    return latest_df.filter("NOT restored").drop("restored")


def upsert_bars(
    history_df: DataFrame, changed_df: DataFrame, **partition_exprs: str
) -> DataFrame:
    """Upsert ``changed_df`` into ``history_df``, range-partitioned and sorted by ticker and date.

    ``partition_exprs`` defines extra columns, derived from the key, that lead the sort order. A table partitioned
    by them can then be written without the second shuffle of the history that a join would require.
    """
    columns = (
        *BAR_COLUMNS,
        *(f"{expr} AS {name}" for name, expr in partition_exprs.items()),
    )
    sort_cols = (*partition_exprs, "ticker", "date")
    combined_df = history_df.selectExpr(*columns, "false AS is_new").union(
        changed_df.selectExpr(*columns, "true AS is_new")
    )
    has_new_expr = f"max(is_new) OVER (PARTITION BY {', '.join(sort_cols)}) AS has_new"
    return (
        combined_df.repartitionByRange(*sort_cols)
        .selectExpr("*", has_new_expr)
        .filter("is_new = has_new")
        .drop("is_new", "has_new")
    )


def build_change_feed(history_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return every insert and update, with the bar's previous values in the ``old_`` columns."""
    classified_df, series = _classify_changes(history_df, accepted_df)
    changes_df = series.with_last_seen(
        classified_df.filter("effect != 'unchanged'"), "replaced", _BAR_STRUCT
    )
    old_value_exprs = (
        f"coalesce(replaced, stored).{name} AS old_{name}" for name in _VALUE_COLUMNS
    )
    return changes_df.selectExpr(
        "batch_id", "effect AS change_type", *BAR_COLUMNS, *old_value_exprs
    )


def build_version_history(history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return every version of every bar with its validity range in batch ids (SCD Type 2).

    ``changes_df`` is the materialized output of ``build_change_feed``.
    """
    series = SegmentedSeries.plan(changes_df, _KEY, "batch_id", lookahead=1)
    df = series.own(
        series.split(changes_df).selectExpr(
            "*", f"{series.after('batch_id')} AS to_batch_id"
        )
    )
    df = series.with_last_seen(
        df, "after_insert", "IF(change_type = 'insert', true, NULL)"
    )
    new_versions_df = series.with_rows_seen(df, "earlier_changes").selectExpr(
        *BAR_COLUMNS,
        "int(earlier_changes) + IF(change_type = 'insert' OR after_insert, 1, 2) AS version_no",
        "batch_id AS from_batch_id",
        "to_batch_id",
    )
    stored_versions_df = history_df.join(
        aggregate(changes_df, _KEY, "min(batch_id) AS to_batch_id"), _KEY, "left"
    ).selectExpr(
        *BAR_COLUMNS, "1 AS version_no", "bigint(NULL) AS from_batch_id", "to_batch_id"
    )
    return stored_versions_df.unionByName(new_versions_df).selectExpr(
        "*", "to_batch_id IS NULL AS is_current"
    )


def get_bars_as_of(
    history_df: DataFrame, accepted_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each key's last applied version timestamped at or before ``as_of``, along with its current close."""
    as_of_condition = f"curr_timestamp <= {time_literal(as_of)}"
    as_of_batch_expr = f"IF({as_of_condition}, batch_id, NULL)"
    changes_df = aggregate(
        classify_bar_changes(history_df, accepted_df).filter("effect != 'unchanged'"),
        _KEY,
        *(
            f"max_by({name}, {as_of_batch_expr}) AS known_{name}"
            for name in _VALUE_COLUMNS
        ),
        f"max({as_of_batch_expr}) AS known_batch_id",
        "max(batch_id) AS last_batch_id",
        "max_by(close, batch_id) AS last_close",
        "bool_or(effect = 'insert') AS is_new",
    )
    # Unlike a full outer join, this avoids shuffling the history when the changes are small enough to broadcast.
    changes_df = staged(changes_df)
    combined_df = history_df.join(changes_df, _KEY, "left").unionByName(
        changes_df.filter("is_new"), allowMissingColumns=True
    )
    return combined_df.filter(
        f"known_batch_id IS NOT NULL OR {as_of_condition}"
    ).selectExpr(
        *_KEY,
        *(f"coalesce(known_{name}, {name}) AS {name}" for name in _VALUE_COLUMNS),
        "NOT known_batch_id <=> last_batch_id AS superseded",
        "coalesce(last_close, close) AS current_close",
    )


def _classify_changes(
    history_df: DataFrame, accepted_df: DataFrame, spans: TickerSpans | None = None
) -> tuple[DataFrame, SegmentedSeries]:
    """Return the accepted rows with their ``effect`` and their key's ``stored`` bar, plus the segmentation plan.

    The stored bar is retained until an incoming row differs from one of its non-null values. After that the current
    bar is complete and equals the previous incoming row, so a row is an update if and only if it differs from that row.
    """
    if spans is None:
        spans = TickerSpans.of(accepted_df)
        history_df = spans.narrow(history_df)
    # No key has more rows than its ticker, so most loads can skip sampling for keys that need segmenting.
    may_need_segments = spans.longest >= 2 * get_min_segment_rows(
        accepted_df.sparkSession
    )
    series = (
        SegmentedSeries.plan(accepted_df, _KEY, "batch_id", lookback=1)
        if may_need_segments
        else SegmentedSeries(BAR_KEY, "batch_id")
    )
    stored_df = series.spread(history_df.selectExpr(*_KEY, f"{_BAR_STRUCT} AS stored"))
    differs_from_stored = any_of(f"{name} != stored.{name}" for name in VALUE_COLUMNS)
    df = series.split(accepted_df).join(stored_df, series.partition, "left")
    df = df.selectExpr(
        "*",
        f"struct({', '.join(VALUE_COLUMNS)}) AS offered",
        f"IF(stored IS NULL OR {differs_from_stored}, true, NULL) AS displaces",
    )
    df = series.with_last_seen(df, "displaced", "displaces")
    df = series.own(df.selectExpr("*", f"{series.before('offered')} AS offered_before"))
    effect_expr = """CASE WHEN stored IS NULL AND offered_before IS NULL THEN 'insert'
                     WHEN (displaces OR displaced) AND NOT offered <=> offered_before THEN 'update'
                     ELSE 'unchanged' END"""
    return df.selectExpr("*", f"{effect_expr} AS effect"), series
