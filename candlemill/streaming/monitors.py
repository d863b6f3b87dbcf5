"""Streaming feed monitors. Rows may arrive out of order, and each monitor maintains one table under its ``folder``."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.analytics.feed import outages
from candlemill.analytics.risk import (
    ALERT_LOOKBACK_BARS,
    ALERT_VOLATILITY,
    volatility_alerts,
)
from candlemill.functions.bars import has_missing, is_valid_bar
from candlemill.functions.relational import aggregate
from candlemill.jobs.store import read_spans_with_context
from candlemill.operators.metrics import stage_refresh_context
from candlemill.operators.spans import TickerSpans
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    METRIC_KEY,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)
from candlemill.sources.responses import classify_responses
from candlemill.sources.scratch import staged
from candlemill.sources.tables import VersionedTable
from candlemill.streaming.runner import (
    MicroBatchHandler,
    Schedule,
    start_foreach_batch,
    start_stream,
)


@dataclass(frozen=True)
class Monitor:
    """A streaming query and a ``read`` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def monitor_health(
    responses: DataFrame, folder: str, schedule: Schedule | None = None
) -> Monitor:
    """Count responses and their entries per wall-clock hour and status, deduplicated by response id."""
    table = VersionedTable(
        responses.sparkSession, f"{folder}/response_health", ["hour_start", "status"]
    )
    hour_expr = "CAST(CAST(requested_at AS date) AS timestamp_ntz) + make_dt_interval(0, hour(requested_at)) AS hour_start"
    counts = aggregate(
        _deduplicate_stream(classify_responses(responses), ["response_id"]),
        [hour_expr, "status"],
        "count(*) AS response_count",
        "sum(entry_count) AS entry_count",
    )
    return _start_aggregate_monitor(counts, table, schedule)


def monitor_latest_bars(
    batches: DataFrame, folder: str, schedule: Schedule | None = None
) -> Monitor:
    """Track the latest valid bar for each ticker. The state is one row per ticker."""
    table = VersionedTable(batches.sparkSession, f"{folder}/latest_bars", ["ticker"])
    latest_expr = f"max(struct(date, batch_id, curr_timestamp, {', '.join(VALUE_COLUMNS)})) AS newest"
    aggregated_df = aggregate(
        batches.filter(is_valid_bar()), ["ticker"], latest_expr, "count(*) AS rows_seen"
    )
    latest_bars = aggregated_df.selectExpr("*", "newest.*").selectExpr(
        *BAR_COLUMNS, "batch_id", "rows_seen"
    )
    return _start_aggregate_monitor(latest_bars, table, schedule)


def monitor_outages(
    responses: DataFrame, folder: str, schedule: Schedule | None = None
) -> Monitor:
    """Group each ticker's failed requests into outages. A late-arriving failure can merge two existing outages."""
    table = VersionedTable(
        responses.sparkSession, f"{folder}/outages", ["ticker", "first_failure_at"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        failures = staged(batch_df.select("ticker", "requested_at"))
        if table.exists():
            existing_outages = table.read().join(
                failures.select("ticker").distinct(), "ticker", "left_semi"
            )
            table.revise(
                staged(outages(failures, existing_outages)), existing_outages, label
            )
        else:
            table.create(outages(failures), label)

    failed_responses = _deduplicate_stream(
        classify_responses(responses).filter("status != 'ok'"), ["response_id"]
    )
    return _start_monitor(failed_responses, process_batch, table, schedule)


def monitor_volatility(
    bars: DataFrame,
    folder: str,
    schedule: Schedule | None = None,
    threshold: float = ALERT_VOLATILITY,
) -> Monitor:
    """Maintain alerts for volatility rising above ``threshold``. Bar keys must be unique within a micro-batch.

    A late bar can fall anywhere in its ticker's history, which is too large for a state store entry. Closing prices
    are therefore stored in a table, and only the alerts affected by each micro-batch are recomputed.
    """
    table = VersionedTable(bars.sparkSession, f"{folder}/volatility_alerts", METRIC_KEY)
    closes = VersionedTable(
        bars.sparkSession,
        f"{folder}/volatility_closes",
        BAR_KEY,
        time="date",
        by_month=True,
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        closes.upsert(batch_df, label)
        if not table.exists():
            table.create(volatility_alerts(closes.read(), threshold), label)
            return
        spans = TickerSpans.of(batch_df)
        context_df = stage_refresh_context(
            read_spans_with_context(closes, spans, ALERT_LOOKBACK_BARS),
            batch_df,
            spans,
            ALERT_LOOKBACK_BARS,
        )
        affected_keys = context_df.filter("date >= since").selectExpr(
            "ticker", "date AS bar_time"
        )

        def filter_affected(alerts: DataFrame) -> DataFrame:
            return alerts.join(affected_keys, list(METRIC_KEY), "left_semi")

        alerts = staged(filter_affected(volatility_alerts(context_df, threshold)))
        table.revise(alerts, table.read(narrow=filter_affected), label)

    return _start_monitor(
        bars.select(*BAR_KEY, "close"), process_batch, table, schedule
    )


def monitor_distinct_bars(
    batches: DataFrame, folder: str, schedule: Schedule | None = None
) -> Monitor:
    """Append each distinct version of a complete bar exactly once to a file sink that other streams can read."""
    spark = batches.sparkSession
    path = f"{folder}/distinct_bars"
    # The state store compares bytes, so add zero to normalize -0.0 to 0.0.
    complete_bars = batches.filter(
        f"NOT {has_missing([*BAR_KEY, *VALUE_COLUMNS])}"
    ).selectExpr(
        *BAR_KEY, *(f"{name} + 0D AS {name}" for name in PRICE_COLUMNS), "volume"
    )
    distinct_bars = _deduplicate_stream(complete_bars, complete_bars.columns)
    query = start_stream(
        distinct_bars.writeStream.format("parquet").option("path", path),
        spark,
        _get_checkpoint_path(path),
        schedule,
    )
    return Monitor(query, lambda: spark.read.schema(complete_bars.schema).parquet(path))


def _deduplicate_stream(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would overload one task. To limit
    this skew, identical rows within each Arrow batch are dropped first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)


def _start_aggregate_monitor(
    aggregated_df: DataFrame, table: VersionedTable, schedule: Schedule | None
) -> Monitor:
    """Start a monitor that upserts the changed rows of a streaming aggregation on each trigger."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if table.ends_with(label):
            # A replayed micro-batch has nothing to write, but must still run for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    return _start_monitor(aggregated_df, process_batch, table, schedule, "update")


def _start_monitor(
    df: DataFrame,
    handler: MicroBatchHandler,
    table: VersionedTable,
    schedule: Schedule | None,
    output_mode: str = "append",
) -> Monitor:
    return Monitor(
        start_foreach_batch(
            df, handler, _get_checkpoint_path(table.path), schedule, output_mode
        ),
        table.read,
    )


def _get_checkpoint_path(table_path: str) -> str:
    return f"{table_path}/_checkpoint"
