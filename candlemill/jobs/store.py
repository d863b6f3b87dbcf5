"""Storage for the bar table and its derived metrics table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.bars import month_of
from candlemill.functions.relational import aggregate
from candlemill.operators.merge import compute_net_changes, upsert_bars
from candlemill.operators.metrics import (
    LOOKBACK_BARS,
    bar_metrics,
    join_measures,
    recompute_affected_metrics,
    find_bars_after_zero_close,
)
from candlemill.operators.spans import TickerSpans
from candlemill.operators.validation import require_unique_keys
from candlemill.schemas import BAR_KEY, BAR_TYPES, METRIC_KEY
from candlemill.sources.scratch import staged, staging_scope
from candlemill.sources.tables import PATCH, VersionedTable

logger = logging.getLogger(__name__)


class BarStore:
    """Manages the tables under one output ``folder``: ``bars``, ``metrics`` and the load logs.

    Until the bar table is first written, the history is ``seed``, or empty if there is no seed. A failed write raises
    and leaves the table unchanged. Bars are partitioned by month, and a load reads only the partitions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.seed = seed
        self.bars = VersionedTable(
            spark, f"{folder}/bars", BAR_KEY, time="date", by_month=True
        )
        self.metrics = VersionedTable(
            spark, f"{folder}/metrics", METRIC_KEY, time="date"
        )
        self.errors = self.table("error_log", "delivery_id", "seq")

    def table(self, name: str, *key_cols: str) -> VersionedTable:
        """Return the named table in this store."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", key_cols)

    def history(self) -> DataFrame:
        """Return the stored bars, falling back to the seed or an empty DataFrame."""
        if self.bars.exists():
            return self.bars.read()
        if self.seed is not None:
            return self.seed
        columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in BAR_TYPES.items()
        )
        return self.spark.sql(f"SELECT {', '.join(columns)} WHERE false")

    def within(self, incoming_df: DataFrame, spans: TickerSpans) -> DataFrame:
        """Read the existing bars within ``spans``, pruning partitions to the months in ``incoming_df``."""
        if not self.bars.exists():
            return spans.narrow(self.history())
        return self.bars.read(
            incoming_df.selectExpr(f"collect_set({month_of('date')})").first()[0],
            spans.narrow,
        )

    def bars_with_measures(self) -> DataFrame:
        """Join the stored bars with their stored metrics."""
        return join_measures(self.bars.read(), self.metrics.read())

    def upsert(self, accepted_df: DataFrame, label: str | None = None) -> None:
        """Merge validated batches into the bar table."""
        with staging_scope(self.spark):
            spans = TickerSpans.of(accepted_df)
            self.put(
                staged(
                    compute_net_changes(
                        self.within(accepted_df, spans), accepted_df, spans
                    )
                ),
                label,
            )

    def put(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert staged bars into the history. The seed is copied only on the first write."""
        if self.bars.exists():
            if not changes_df.isEmpty():
                self.bars.upsert(changes_df, label)
        elif self.seed is not None:
            self.bars.create(
                upsert_bars(self.seed, changes_df, month=month_of("date")), label
            )
        elif not changes_df.isEmpty():
            require_unique_keys(changes_df)
            self.bars.create(changes_df, label)

    def rebuild_metrics(self) -> DataFrame:
        """Rebuild the metrics table from the full history, ordered by ticker and descending bar time."""
        labels = self._bar_labels()
        return self.metrics.replace(
            bar_metrics(self.history(), ordered=True), labels[-1] if labels else None
        )

    def rebuild_metrics_strictly(self) -> DataFrame:
        """Rebuild the metrics unless a return would divide by a zero close. Return any bars that block the rebuild."""
        blockers_df = self.table("metrics_blockers").replace(
            find_bars_after_zero_close(self.history())
        )
        if count := blockers_df.count():
            logger.error(
                "The metrics in %s were not rebuilt: %d bars follow a zero close.",
                self.folder,
                count,
            )
        else:
            self.rebuild_metrics()
        return blockers_df

    def patch_metrics(
        self, changes_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Recompute, upsert and return only the metric rows affected by the bars in ``changes_df``."""
        spans = TickerSpans.of(changes_df)
        bars_df = (
            read_spans_with_context(self.bars, spans, LOOKBACK_BARS)
            if self.bars.exists()
            else self.history()
        )
        refreshed_df = staged(recompute_affected_metrics(bars_df, changes_df, spans))
        self.metrics.upsert(refreshed_df.drop("bar_changed"), label)
        return refreshed_df

    def refresh_metrics(self) -> None:
        """Sync the metrics with the bars, even if an earlier run stopped between the two table writes.

        Metrics are updated incrementally for bars written since, or rebuilt if the bar table was fully rewritten.
        """
        labels = self._bar_labels()
        metrics_version = self.metrics.newest()
        if metrics_version is None or metrics_version.label not in labels:
            self.rebuild_metrics()
            return
        pending_versions = self.bars.versions()[
            labels.index(metrics_version.label) + 1 :
        ]
        if patches := [
            version for version in pending_versions if version.kind == PATCH
        ]:
            with staging_scope(self.spark):
                self.patch_metrics(
                    self.bars.read_patches(patches).drop("withdrawn"), labels[-1]
                )

    def _bar_labels(self) -> list[str]:
        """Return one label per bar table version, used to record which version the metrics were computed from."""
        return [f"bars{version.number}" for version in self.bars.versions()]


def read_spans_with_context(
    bars_table: VersionedTable, spans: TickerSpans, context_size: int
) -> DataFrame:
    """Read the bars in ``spans``, plus at least ``context_size`` bars on each side where available.

    The table must be partitioned by month. Adjacent months usually provide enough context, so the remaining
    partitions are scanned only for tickers that need more.
    """
    start_month = f"add_months({month_of('since')}, -1)"
    end_month = f"add_months({month_of('until')}, 1)"
    is_nearby = f"{month_of('date')} BETWEEN {start_month} AND {end_month}"
    nearby_df = staged(
        bars_table.read(
            spans.months(margin=1), partial(spans.narrow, condition=is_nearby)
        )
    )
    if not (stored_months := bars_table.months()):
        return nearby_df
    count_exprs = (
        "count_if(date < since) AS earlier",
        "count_if(date > until) AS later",
    )
    counts_df = aggregate(spans.attach(nearby_df), ["ticker"], *count_exprs)
    needs_context = f"""(earlier < {context_size} AND {start_month} > DATE '{min(stored_months)}')
                      OR (later < {context_size} AND {end_month} < DATE '{max(stored_months)}')"""
    incomplete_spans = TickerSpans.fixed(
        spans.rows.join(counts_df, "ticker", "left")
        .fillna(0)
        .filter(needs_context)
        .drop("earlier", "later")
    )
    if not incomplete_spans.longest:
        return nearby_df
    return nearby_df.unionByName(
        bars_table.read(
            narrow=partial(incomplete_spans.narrow, condition=f"NOT ({is_nearby})")
        )
    )
