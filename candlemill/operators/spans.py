"""Per-ticker time ranges affected by a load, from each ticker's first bar to its last."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.bars import month_of
from candlemill.functions.relational import aggregate
from candlemill.functions.text import quoted
from candlemill.operators.lookup import skew_safe_join
from candlemill.sources.scratch import staged

MAX_BROADCAST_TICKERS = 500_000
# Up to this many tickers are pushed down as an IN filter, so Parquet can skip the pages of other tickers.
MAX_LITERAL_TICKERS = 200

# Months 64 apart map to the same bit. Collisions only cause false positives, so no affected bar is dropped.
_MONTH_BIT = "shiftleft(1L, pmod(12 * year(date) + month(date), 64))"
_IN_AFFECTED_RANGE = (
    f"date BETWEEN since AND until AND (month_bits & {_MONTH_BIT}) != 0"
)


@dataclass(frozen=True)
class TickerSpans:
    """The time range (``since`` to ``until``) and ``row_count`` of a load, with one row per ``ticker``.

    ``month_bits`` is a bitmask of the affected months, so one late bar does not select all the history after it.
    """

    rows: DataFrame
    longest: int  # Maximum row count per ticker; 0 if there are no tickers
    tickers: list[str] | None  # None if there are too many to broadcast

    @classmethod
    def of(cls, bars: DataFrame) -> Self:
        """Eagerly compute the spans of ``bars``."""
        span_aggs = (
            "min(date) AS since",
            "max(date) AS until",
            "count(*) AS row_count",
        )
        month_mask_agg = f"bit_or({_MONTH_BIT}) AS month_bits"
        return cls.fixed(
            aggregate(
                bars.filter("ticker IS NOT NULL"),
                ["ticker"],
                *span_aggs,
                month_mask_agg,
            )
        )

    @classmethod
    def fixed(cls, spans: DataFrame) -> Self:
        """Materialize ``spans`` in memory if small enough to broadcast, otherwise in scratch storage."""
        arrow_table = spans.limit(MAX_BROADCAST_TICKERS + 1).toArrow()
        if arrow_table.num_rows > MAX_BROADCAST_TICKERS:
            df = staged(spans)
            return cls(df, df.selectExpr("max(row_count)").first()[0], None)
        df = spans.sparkSession.createDataFrame(arrow_table, spans.schema)
        return cls(
            df,
            max(arrow_table["row_count"].to_pylist(), default=0),
            arrow_table["ticker"].to_pylist(),
        )

    def attach(self, bars: DataFrame) -> DataFrame:
        """Inner join ``bars`` to the spans on ticker, adding ``since``, ``until`` and ``month_bits``."""
        time_ranges = self.rows.drop("row_count")
        if self.tickers is None:
            return skew_safe_join(bars, time_ranges, "ticker")
        if 0 < len(self.tickers) <= MAX_LITERAL_TICKERS:
            bars = bars.filter(f"ticker IN ({', '.join(map(quoted, self.tickers))})")
        return bars.join(F.broadcast(time_ranges), "ticker")

    def narrow(self, bars: DataFrame, condition: str = _IN_AFFECTED_RANGE) -> DataFrame:
        """Filter ``bars`` by a ``condition`` on their span. By default, keep in-range bars in affected months."""
        return self.attach(bars).filter(condition).selectExpr(*bars.columns)

    def months(self, margin: int = 0) -> list[date]:
        """Return the first day of every month covered by a span, padded by ``margin`` months on each side."""
        bounds = (
            f"add_months({month_of('since')}, {-margin})",
            f"add_months({month_of('until')}, {margin})",
        )
        covered_months = self.rows.selectExpr(
            f"explode(sequence({', '.join(bounds)}, INTERVAL 1 MONTH)) AS month"
        )
        return covered_months.selectExpr("collect_set(month)").first()[0]
