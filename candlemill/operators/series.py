"""Skew-resistant window functions over ordered series of any length.

``PARTITION BY ticker`` sends a whole ticker to one task, and one intraday ticker can account for a third of a table.
``SegmentedSeries`` splits such a series into segments of about equal length. Each segment also gets copies of the
rows just outside it (overlap rows, flagged ``borrowed``), so short window frames are complete and windows run per
segment after the usual single shuffle. Values that depend on all preceding rows are propagated across segments
through a small summary table.

As in a range partitioner, segment boundaries come from a sample. The sample only affects partitioning:
every row is processed, and results do not depend on the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.frames import frame_columns
from candlemill.functions.relational import aggregate

SEGMENT_ROWS_SETTING = "spark.candlemill.segmentRows"
DEFAULT_SEGMENT_ROWS = 25_000

# Approximate cap on the segment count; larger tables get larger segments. This bounds the sample and everything
# that this module collects or broadcasts.
MAX_SEGMENTS = 50_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class SegmentedSeries:
    """A plan for splitting each key's rows into segments. ``order`` must be unique within a key.

    Call ``split``, add window columns with ``before``, ``after`` or ``over``, then call ``own`` to drop the overlap
    rows. A series with no boundaries is assigned segment 0.
    """

    keys: tuple[str, ...]
    order: str
    newest_first: bool = False
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        *,
        lookback: int = 0,
        lookahead: int = 0,
        newest_first: bool = False,
    ) -> Self:
        """Choose segment boundaries for frames with ``lookback`` preceding and ``lookahead`` following rows.

        This eagerly samples the key and order columns of ``df``. The plan is also valid for any superset of its rows.
        With ``newest_first``, segments and windows are sorted by ``order`` descending.
        """
        spark = df.sparkSession
        unsegmented = cls(tuple(keys), order, newest_first)
        min_segment_rows = get_min_segment_rows(spark)
        overlap = lookback + lookahead
        samples_per_segment = max(
            overlap + 1, min(min_segment_rows, max(50, 10 * overlap))
        )
        # Use the same sample to estimate the table size and to choose the boundaries.
        sample_df = (
            df.selectExpr(*keys, order)
            .sample(fraction=min(1.0, samples_per_segment / min_segment_rows), seed=0)
            .persist()
        )
        try:
            if (sample_count := sample_df.count()) < 2 * samples_per_segment:
                return unsegmented
            subsample_df = sample_df.sample(
                fraction=min(1.0, samples_per_segment * MAX_SEGMENTS / sample_count),
                seed=1,
            )
            boundaries_df = _choose_segment_boundaries(
                subsample_df, keys, order, samples_per_segment, lookback, lookahead
            )
            boundaries_table = boundaries_df.toArrow()
        finally:
            sample_df.unpersist()
        if not boundaries_table.num_rows:
            return unsegmented
        max_boundaries = max(boundaries_table["cut_count"].to_pylist())
        return cls(
            unsegmented.keys,
            order,
            newest_first,
            spark.createDataFrame(boundaries_table, boundaries_df.schema),
            max_boundaries,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any series was long enough to be split into segments."""
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The columns that identify a segment."""
        return [*self.keys, "segment"] if self.is_cut else list(self.keys)

    @property
    def over(self) -> str:
        """The window specification of a segment."""
        return f"PARTITION BY {', '.join(self.partition)} ORDER BY {self.order}{' DESC' if self.newest_first else ''}"

    def before(self, expr: str, offset: int = 1) -> str:
        """Return a window expression for the value of ``expr`` at ``offset`` rows earlier."""
        return f"{'lead' if self.newest_first else 'lag'}({expr}, {offset}) OVER ({self.over})"

    def after(self, expr: str, offset: int = 1) -> str:
        """Return a window expression for the value of ``expr`` at ``offset`` rows later."""
        return f"{'lag' if self.newest_first else 'lead'}({expr}, {offset}) OVER ({self.over})"

    def lagged(self, column: str, size: int, stride: int = 1) -> list[str]:
        """Return expressions for the lag columns in ``frame_columns(column, size)``, spaced ``stride`` rows apart."""
        names = frame_columns(column, size)
        return [
            f"{self.before(column, lag * stride)} AS {names[lag]}"
            for lag in range(1, size)
        ]

    def split(self, df: DataFrame) -> DataFrame:
        """Add ``segment`` and copy rows near a boundary into the adjacent segment, flagged as ``borrowed``."""
        if not self.is_cut:
            return df.selectExpr("*", "0 AS segment", "false AS borrowed")
        columns, order = df.columns, self.order
        indexed_df = df.join(
            F.broadcast(self.cuts), list(self.keys), "left"
        ).selectExpr("*", "0 AS passed")
        # Binary search for the number of boundaries at or before the row, one projection per step.
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe_expr = f"passed + {1 << bit}"
            step_expr = f"IF(get(cuts, {probe_expr} - 1).start <= {order}, {probe_expr}, passed)"
            indexed_df = indexed_df.withColumn("passed", F.expr(step_expr))
        current_segment, next_segment, previous_segment = (
            f"{self._direction} * (passed + {offset})" for offset in (1, 2, 0)
        )
        # Producing the segment with a generator prevents predicate pushdown into the binary search steps.
        segments_expr = f"""CASE WHEN cuts IS NULL THEN array(0)
                            WHEN {order} >= get(cuts, passed).lead_in THEN array({current_segment}, {next_segment})
                            WHEN {order} < get(cuts, passed - 1).lead_out THEN array({current_segment}, {previous_segment})
                            ELSE array({current_segment}) END"""
        exploded_df = indexed_df.selectExpr(
            *columns, f"posexplode({segments_expr}) AS (copy_no, segment)"
        )
        return exploded_df.selectExpr(*columns, "segment", "copy_no > 0 AS borrowed")

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate series-level rows to every segment so they can be joined on ``partition``."""
        if not self.is_cut:
            return df
        segments_expr = (
            f"sequence({self._direction}, {self._direction} * (cut_count + 1))"
        )
        return df.join(
            F.broadcast(self.cuts.drop("cuts")), list(self.keys), "left"
        ).selectExpr(
            *df.columns, f"explode(coalesce({segments_expr}, array(0))) AS segment"
        )

    @staticmethod
    def own(df: DataFrame) -> DataFrame:
        """Drop the overlap rows so that each input row appears once."""
        return df.filter("NOT borrowed")

    def with_last_seen(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Add the last non-null value of ``expr`` over all preceding rows of the series.

        Overlap rows are allowed only if they precede their segment and ``expr`` is correct for them.
        """
        agg_func = "min_by" if self.newest_first else "max_by"
        summary_agg = f"{agg_func}({expr}, IF(({expr}) IS NULL, NULL, {self.order}))"
        return self._carry(
            df,
            output_col,
            f"last({expr}, true)",
            summary_agg,
            "last(summary, true)",
            "coalesce({}, carried)",
        )

    def with_rows_seen(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of preceding rows in the whole series. Drop overlap rows with ``own`` first."""
        return self._carry(
            df,
            output_col,
            "count(*)",
            "count(*)",
            "sum(summary)",
            "{} + coalesce(carried, 0)",
        )

    @property
    def _direction(self) -> int:
        return -1 if self.newest_first else 1

    def _carry(
        self,
        df: DataFrame,
        output_col: str,
        local_agg: str,
        summary_agg: str,
        carry_agg: str,
        combine_template: str,
    ) -> DataFrame:
        """Combine the running ``local_agg`` within a segment with ``carry_agg`` over earlier segments' summaries."""
        local_expr = f"{local_agg} OVER ({self.over} {_PRECEDING_ROWS_FRAME})"
        if not self.is_cut:
            return df.selectExpr("*", f"{local_expr} AS {output_col}")
        carry_window = f"PARTITION BY {', '.join(self.keys)} ORDER BY segment {_PRECEDING_ROWS_FRAME}"
        carry_df = aggregate(
            df.filter("segment != 0"), self.partition, f"{summary_agg} AS summary"
        ).selectExpr(*self.partition, f"{carry_agg} OVER ({carry_window}) AS carried")
        return df.join(F.broadcast(carry_df), self.partition, "left").selectExpr(
            *df.columns, f"{combine_template.format(local_expr)} AS {output_col}"
        )


def get_min_segment_rows(spark: SparkSession) -> int:
    """Return the target number of rows per segment. Only very large tables use larger segments."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def _choose_segment_boundaries(
    sample_df: DataFrame,
    keys: Sequence[str],
    order: str,
    samples_per_segment: int,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Return one row per long series, with its sorted segment boundaries in ``cuts``.

    A new segment starts every ``samples_per_segment`` sampled rows. The sample is a subset of the input, so going
    back ``lookback`` sampled rows from a boundary covers at least that many input rows, whatever their distribution
    over time.
    """
    window_spec = SegmentedSeries(tuple(keys), order).over
    candidates_df = sample_df.selectExpr(
        *keys,
        f"""struct({order} AS start, lag({order}, {lookback}) OVER ({window_spec}) AS lead_in,
                   lead({order}, {lookahead}) OVER ({window_spec}) AS lead_out) AS cut""",
        f"row_number() OVER ({window_spec}) % {samples_per_segment} = 0 AND lead(true, {samples_per_segment}, false) OVER ({window_spec}) AS is_cut",
    )
    return aggregate(
        candidates_df.filter("is_cut"),
        keys,
        "sort_array(collect_list(cut)) AS cuts",
        "int(count(*)) AS cut_count",
    )
