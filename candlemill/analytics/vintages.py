"""Point-in-time metrics: each ticker's latest metrics as of every load, excluding later corrections.

The latest bar's metrics depend only on the ticker's last eleven bars. Merging two states needs only the last
eleven bars of each, so the state can be carried across batches as a running aggregate over small arrays.
"""

from pyspark.sql import DataFrame

from candlemill.functions.bars import AVERAGE_PRICE, simple_return
from candlemill.functions.frames import frame_columns
from candlemill.functions.relational import (
    aggregate,
    select_with_pushdown_barrier,
    top_n_per_group,
)
from candlemill.operators.merge import classify_bar_changes
from candlemill.operators.metrics import (
    ROLLING_MEASURES,
    LONG_FRAME,
    LOOKBACK_BARS,
    SHORT_FRAME,
)
from candlemill.operators.numbering import with_row_index
from candlemill.schemas import MEASURE_COLUMNS
from candlemill.sources.scratch import staged

# Maximum states per window partition. Longer series are merged hierarchically to keep group sizes bounded.
BLOCK_ROWS = 32


def compute_metrics_per_batch(
    history_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Return the latest bar and its metrics as of each accepted batch, for every ticker that the batch changes."""
    changes_df = (
        classify_bar_changes(history_df, accepted_df)
        .filter("effect != 'unchanged'")
        .drop("effect")
    )
    versions_df = changes_df.unionByName(history_df, allowMissingColumns=True)
    version_expr = (
        f"struct(date, batch_id, close, {AVERAGE_PRICE} AS price, curr_timestamp)"
    )
    latest_df = top_n_per_group(
        versions_df, ["ticker", "batch_id"], "date DESC", LOOKBACK_BARS + 1
    )
    # The stored history has a null batch id, so it sorts first.
    states_df = staged(
        aggregate(
            latest_df, ["ticker", "batch_id"], f"collect_list({version_expr}) AS bars"
        )
    )
    cumulative_df = _accumulate_states(
        with_row_index(states_df, ["ticker", "batch_id"], "place"), states_df.count()
    )

    return_cols = frame_columns("daily_return", LONG_FRAME)
    price_cols = frame_columns("avg_daily_price", SHORT_FRAME)
    close_exprs = [f"get(bars, {lag}).close" for lag in range(LOOKBACK_BARS + 1)]
    lagged_df = select_with_pushdown_barrier(
        cumulative_df.filter("batch_id IS NOT NULL"),
        "batch_id",
        "ticker",
        "bars[0].date AS bar_time",
        "bars[0].close AS close",
        "bars[0].curr_timestamp AS curr_timestamp",
        *(
            f"{simple_return(close_exprs[lag], close_exprs[lag + 1])} AS {name}"
            for lag, name in enumerate(return_cols)
        ),
        *(f"get(bars, {lag}).price AS {name}" for lag, name in enumerate(price_cols)),
    )
    return lagged_df.selectExpr("*", *ROLLING_MEASURES).selectExpr(
        *lagged_df.columns[:5], *MEASURE_COLUMNS
    )


def _accumulate_states(states_df: DataFrame, num_states: int) -> DataFrame:
    """Set ``bars`` to the latest bars across each ticker's current and prior states. ``place`` must be consecutive."""
    blocked_df = states_df.selectExpr("*", f"place DIV {BLOCK_ROWS} AS block")
    versions_expr = (
        "flatten(collect_list(bars) OVER (PARTITION BY ticker, block ORDER BY place))"
    )
    if num_states > BLOCK_ROWS:
        block_states_df = aggregate(
            blocked_df,
            ["ticker", "block AS place"],
            "flatten(collect_list(bars)) AS bars",
        )
        cumulative_df = _accumulate_states(
            _keep_latest_bars(block_states_df, "bars"), -(-num_states // BLOCK_ROWS)
        )
        prefix_df = cumulative_df.selectExpr(
            "ticker", "place + 1 AS block", "bars AS earlier"
        )
        blocked_df = blocked_df.join(prefix_df, ["ticker", "block"], "left")
        versions_expr = f"concat(nvl(earlier, array()), {versions_expr})"
    return _keep_latest_bars(blocked_df, versions_expr).selectExpr(*states_df.columns)


def _keep_latest_bars(states_df: DataFrame, versions_expr: str) -> DataFrame:
    """Set ``bars`` to the latest version of each of the most recent dates in ``versions_expr``, newest first."""
    sorted_df = states_df.selectExpr(
        "* EXCEPT (bars)", f"sort_array({versions_expr}, false) AS bars"
    )
    dedup_expr = (
        "filter(bars, (bar, place) -> NOT bar.date <=> get(bars, place - 1).date)"
    )
    return select_with_pushdown_barrier(
        sorted_df,
        "* EXCEPT (bars)",
        f"slice({dedup_expr}, 1, {LOOKBACK_BARS + 1}) AS bars",
    )
