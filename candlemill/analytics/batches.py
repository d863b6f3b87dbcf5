"""Reports on incoming batches: contents, data age and overlap with previously received data."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate, top_n_per_group
from candlemill.operators.merge import EFFECT_COUNTS, classify_bar_changes
from candlemill.operators.numbering import with_row_index
from candlemill.operators.sketches import approximate_counts
from candlemill.operators.validation import select_accepted_rows, validate_files
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS
from candlemill.sources.csv_files import parse_csv_rows
from candlemill.sources.scratch import staged

# HyperLogLog sketches use 2 ** 14 registers, giving distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def preview_batches(batches: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of each batch, ordered by ticker ascending and date descending."""
    order_by = ", ".join(
        f"{key} NULLS LAST"
        for key in ("ticker", "date DESC", *VALUE_COLUMNS, "curr_timestamp")
    )
    return top_n_per_group(batches, ["batch_id"], order_by, num_rows).selectExpr(
        "batch_id", "place AS row_no", *BAR_COLUMNS
    )


def add_row_index(batches: DataFrame) -> DataFrame:
    """Add a zero-based ``index``, ordered by ticker, date descending and then ``batch_id`` if present.

    The source file and row position break ties between duplicates. This is deterministic across task retries and
    spreads heavily duplicated rows over many tasks. Rows not read directly from Parquet are staged with a generated ID.
    """
    try:
        rows = batches.selectExpr(
            "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS origin"
        )
    except AnalysisException:
        rows = staged(
            batches.selectExpr("*", "monotonically_increasing_id() AS origin")
        )
    batch_columns = ["batch_id"] if "batch_id" in batches.columns else []
    tiebreakers = map(
        F.asc_nulls_last, (*batch_columns, *VALUE_COLUMNS, "curr_timestamp", "origin")
    )
    return with_row_index(
        rows,
        [F.asc_nulls_last("ticker"), F.desc_nulls_last("date"), *tiebreakers],
        "index",
    ).drop("origin")


def profile_columns(batches: DataFrame) -> DataFrame:
    """Compute null, NaN, negative and zero counts plus min and max per batch and numeric column, in one pass."""
    profile_exprs = (
        f"""struct('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
                   count_if(isnan({name})) AS nan_count, count_if({name} < 0) AS negative_count,
                   count_if({name} = 0) AS zero_count, min(nanvl(double({name}), NULL)) AS min_value,
                   max(nanvl(double({name}), NULL)) AS max_value)"""
        for name in VALUE_COLUMNS
    )
    batch_profiles = aggregate(
        batches, ["batch_id"], f"array({', '.join(profile_exprs)}) AS profiles"
    )
    return batch_profiles.selectExpr("batch_id", "inline(profiles)")


def count_changes_by_age(history: DataFrame, accepted_rows: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged rows by bar age in days at fetch time."""
    age_expr = "date_diff(CAST(curr_timestamp AS date), CAST(date AS date)) AS age_days"
    return aggregate(
        classify_bar_changes(history, accepted_rows), [age_expr], *EFFECT_COUNTS
    )


def build_file_run_log(history: DataFrame, files: DataFrame) -> DataFrame:
    """Report each CSV file's first validation error, or its counts of inserted, updated and unchanged bars."""
    rows = staged(parse_csv_rows(files))
    validation_results = staged(validate_files(rows))
    changes = classify_bar_changes(
        history, select_accepted_rows(rows, validation_results, "file_id")
    )
    change_counts = aggregate(changes, ["batch_id AS file_id"], *EFFECT_COUNTS)
    outcomes = validation_results.selectExpr(
        "file_id", "row_count", "accepted", "get(errors, 0) AS first_error"
    )
    return outcomes.join(change_counts, "file_id", "left").fillna(0)


def estimate_daily_overlap(batches: DataFrame) -> DataFrame:
    """Estimate distinct tickers, distinct bars and cumulative distinct bars per fetch day.

    Only HyperLogLog sketches are shuffled, and the unpartitioned window merges just one sketch per calendar day.
    """
    daily_sketches = aggregate(
        batches.dropna(subset=[*BAR_KEY, "curr_timestamp"]),
        ["CAST(curr_timestamp AS date) AS fetch_day"],
        "count(*) AS row_count",
        f"hll_sketch_agg(xxhash64(ticker), {SKETCH_BITS}) AS tickers",
        f"hll_sketch_agg(xxhash64(date, ticker), {SKETCH_BITS}) AS bars",
    )
    return daily_sketches.selectExpr(
        "fetch_day",
        "row_count",
        "hll_sketch_estimate(tickers) AS distinct_tickers",
        "hll_sketch_estimate(bars) AS distinct_bars",
        "hll_sketch_estimate(hll_union_agg(bars) OVER (ORDER BY fetch_day)) AS cumulative_bars",
    )


def find_frequent_keys(
    batches: DataFrame, min_support: float = 0.0005, epsilon: float = 0.0001
) -> DataFrame:
    """Find heavy hitters: every key with support of at least ``min_support`` and none below ``min_support - epsilon``.

    Support is a key's fraction of the rows, estimated to within ``epsilon``.
    """
    keyed_rows = batches.dropna(subset=list(BAR_KEY))
    counts = approximate_counts(keyed_rows, BAR_KEY, epsilon / 2)
    counts_with_total = counts.withColumn(
        "total_rows", keyed_rows.selectExpr("count(*)").scalar()
    )
    return counts_with_total.filter(
        f"estimated_count >= {min_support - epsilon / 2}D * total_rows"
    )
