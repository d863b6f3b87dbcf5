"""Calm and turbulent regime detection with a two-state hidden Markov model shared by all tickers.

Returns are scaled by their ticker's typical absolute return, so regimes are relative to each ticker. Emissions are
zero-mean Gaussian in both regimes. The model is fitted with Baum-Welch: in each iteration, Spark sums the expected
counts over all sequences.

Sequences are split into pieces of bounded length, which each task processes in vectorised chunks. The result is still
exact: each piece reduces to a 2 by 2 transfer matrix, and products of these give the forward and backward messages
(boundary weights) of every piece. The segments of a long ticker run in different tasks and are combined the same way.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.arrays import (
    CHUNK_ROWS,
    pack_vectors,
    to_padded_matrix,
    iter_complete_groups,
)
from candlemill.functions.bars import is_finite
from candlemill.functions.relational import aggregate
from candlemill.operators.lookup import skew_safe_join
from candlemill.operators.metrics import plan_ticker_series, with_returns
from candlemill.sources.scratch import staged

logger = logging.getLogger(__name__)

PIECE_BARS = 640

# Scaled returns are clipped to this magnitude to limit outliers such as stock splits and misplaced decimal points.
MOVE_CLIP = 6.0
MAX_ITERATIONS = 12
CONVERGENCE_TOLERANCE = 0.01

# E[ln|Z|] for a standard normal variable Z.
_NORMAL_LOG_MOVE = -0.6352
_SEGMENT_KEY = ("ticker", "segment")
_SUFFICIENT_STATS = ("weight", "squares", "visits", "exits")
_LABEL_SCHEMA = "ticker string, bar_time timestamp_ntz, daily_return double, turbulent_probability double, scale double"


class RegimeModel(NamedTuple):
    """Variance of the scaled returns and per-bar exit probability, each ordered as (calm, turbulent)."""

    variances: np.ndarray
    exits: np.ndarray


class _BoundaryWeights(NamedTuple):
    """Forward and backward messages at the boundaries of a subsequence, as unnormalised weights per regime."""

    before: np.ndarray  # regime probabilities at its first bar, given all earlier bars
    after: (
        np.ndarray
    )  # likelihood of all later bars, given the regime at the first of them


def label_regimes(bars: DataFrame) -> DataFrame:
    """Label each bar with its ``regime``, the turbulent probability and the regime's volatility for that ticker.

    Labels also depend on later bars, so they describe history and are not forecasts. A return that is unknown or
    exactly zero, as with a stale price, is treated as missing, and its regime is inferred from neighbouring bars.
    """
    pieces = build_return_pieces(bars)
    model = fit_regimes(pieces)
    segment_weights = _compute_segment_boundary_weights(pieces, model)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, boundary_weights in _iter_chunks_with_weights(
            batches, model, segment_weights
        ):
            sq_returns, mask = _squared_scaled_returns(chunk)
            turbulent_prob, _ = _forward_backward(
                sq_returns, mask, model, boundary_weights
            )
            piece_indices = np.nonzero(mask.T)[0]
            yield pa.record_batch(
                {
                    "ticker": chunk["ticker"].take(piece_indices),
                    "bar_time": chunk["times"].flatten(),
                    "daily_return": chunk["returns"].flatten(),
                    "turbulent_probability": turbulent_prob.T[mask.T].clip(0, 1),
                    "scale": chunk["scale"].take(piece_indices),
                }
            )

    calm_stddev, turbulent_stddev = np.sqrt(model.variances)
    return pieces.mapInArrow(label_batches, _LABEL_SCHEMA).selectExpr(
        "* EXCEPT (scale)",
        "IF(turbulent_probability > 0.5, 'turbulent', 'calm') AS regime",
        f"scale * IF(turbulent_probability > 0.5, {turbulent_stddev}D, {calm_stddev}D) AS regime_volatility",
    )


def build_return_pieces(bars: DataFrame) -> DataFrame:
    """Split each ticker's ``times`` and ``returns`` into pieces, and add the ticker's ``scale``.

    The output is partitioned by ticker and segment, with each segment's pieces in order.
    """
    series = plan_ticker_series(bars, lookback=1)
    returns = series.own(with_returns(series.split(bars), series))
    log_abs_return = f"IF(daily_return != 0 AND {is_finite('daily_return')}, ln(abs(daily_return)), NULL)"
    grouped = aggregate(
        returns.selectExpr(
            "*", f"(row_number() OVER ({series.over}) - 1) DIV {PIECE_BARS} AS piece"
        ),
        [*_SEGMENT_KEY, "piece"],
        "sort_array(collect_list(struct(date, daily_return))) AS bars",
        f"sum({log_abs_return}) AS log_moves",
        f"count({log_abs_return}) AS moves",
    )
    pieces = staged(
        grouped.selectExpr(
            "* EXCEPT (bars)", "bars.date AS times", "bars.daily_return AS returns"
        )
    )
    scale = (
        f"exp(try_divide(sum(log_moves), sum(moves)) - ({_NORMAL_LOG_MOVE}D)) AS scale"
    )
    joined = skew_safe_join(
        pieces,
        staged(aggregate(pieces, ["ticker"], scale)),
        "ticker",
        spread_by="segment, piece",
    )
    return (
        joined.drop("log_moves", "moves")
        .repartition(*_SEGMENT_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY, "piece")
    )


def fit_regimes(pieces: DataFrame) -> RegimeModel:
    """Fit the model to the output of ``build_return_pieces``."""
    sequences = pieces.drop("times").persist()
    try:
        log_params = _find_fixed_point(
            lambda x: np.log(_baum_welch_step(sequences, _model_from_log_params(x))),
            np.log([[0.7, 3], [0.03, 0.08]]),
        )
    finally:
        sequences.unpersist()
    return _model_from_log_params(log_params[:, np.argsort(log_params[0])])


def _model_from_log_params(log_params: np.ndarray) -> RegimeModel:
    return RegimeModel(
        np.exp(log_params[0]).clip(0.05, MOVE_CLIP**2),
        np.exp(log_params[1]).clip(1e-4, 0.5),
    )


def _find_fixed_point(
    step: Callable[[np.ndarray], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Iterate ``step``, extrapolating every two iterations to converge faster (SQUAREM; Varadhan and Roland, 2008)."""
    for _ in range(MAX_ITERATIONS):
        first_iterate = step(params)
        if np.abs(first_iterate - params).max() < CONVERGENCE_TOLERANCE:
            return first_iterate
        second_iterate = step(first_iterate)
        first_diff = first_iterate - params
        second_diff = second_iterate - 2 * first_iterate + params
        step_size = np.clip(
            np.linalg.norm(first_diff) / max(np.linalg.norm(second_diff), 1e-12), 1, 6
        )
        params = params + 2 * step_size * first_diff + step_size**2 * second_diff
    logger.warning("The regimes had not settled after %d passes.", 2 * MAX_ITERATIONS)
    return second_iterate


def _baum_welch_step(sequences: DataFrame, model: RegimeModel) -> RegimeModel:
    """Run one Baum-Welch iteration.

    The previous parameters get a pseudocount of one bar, so a regime with no observations stays well defined.
    """
    segment_weights = _compute_segment_boundary_weights(sequences, model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, boundary_weights in _iter_chunks_with_weights(
            batches, model, segment_weights
        ):
            sq_returns, mask = _squared_scaled_returns(chunk)
            turbulent_prob, transitions = _forward_backward(
                sq_returns, mask, model, boundary_weights
            )
            posteriors = np.stack([1 - turbulent_prob, turbulent_prob]) * mask
            stats = (
                posteriors * (sq_returns > 0),
                posteriors * sq_returns,
                posteriors,
                transitions * mask,
            )
            yield pa.record_batch(
                [[0, 1], *(stat.sum(axis=(1, 2)) for stat in stats)],
                ["regime", *_SUFFICIENT_STATS],
            )

    expected = sequences.mapInArrow(
        run_e_step,
        ", ".join(["regime bigint", *(f"{name} double" for name in _SUFFICIENT_STATS)]),
    )
    sums = np.zeros((2, len(_SUFFICIENT_STATS)))
    for regime, *totals in aggregate(
        expected, ["regime"], *(f"sum({name})" for name in _SUFFICIENT_STATS)
    ).collect():
        sums[regime] = totals
    weight, sum_squares, visits, exits = sums.T
    return RegimeModel(
        (sum_squares + model.variances) / (weight + 1),
        (exits + model.exits) / (visits + 1),
    )


def _compute_segment_boundary_weights(
    pieces: DataFrame, model: RegimeModel
) -> dict[tuple, _BoundaryWeights]:
    """Compute boundary weights for each segment of the split tickers. ``SegmentedSeries`` bounds the segment count."""

    def multiply_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, groups in iter_complete_groups(batches, _SEGMENT_KEY):
            keys, transfers = _compute_transfer_matrices(table, groups, model)
            products = pack_vectors(
                [reduce(_scaled_product, matrices).ravel() for matrices in transfers]
            )
            yield from keys.append_column("transfer", products).to_batches()

    segments = (
        pieces.filter("segment != 0")
        .mapInArrow(multiply_transfers, "ticker string, segment int, transfer binary")
        .collect()
    )
    segment_weights = {}
    for _, rows in groupby(sorted(segments), lambda row: row.ticker):
        keys, transfers = zip(
            *((row[:2], np.frombuffer(row.transfer).reshape(2, 2)) for row in rows)
        )
        segment_weights |= zip(
            keys,
            _propagate_boundary_weights(transfers, _default_boundary_weights(model)),
        )
    return segment_weights


def _iter_chunks_with_weights(
    batches: Iterable[pa.RecordBatch],
    model: RegimeModel,
    segment_weights: dict[tuple, _BoundaryWeights],
) -> Iterator[tuple[pa.RecordBatch, _BoundaryWeights]]:
    """Yield each chunk of pieces with the stacked boundary weights of those pieces."""
    for table, groups in iter_complete_groups(batches, _SEGMENT_KEY):
        keys, transfers = _compute_transfer_matrices(table, groups, model)
        outer = (
            segment_weights.get(key, _default_boundary_weights(model))
            for key in zip(*keys.to_pydict().values())
        )
        piece_weights = np.array(
            [
                weights
                for segment in map(_propagate_boundary_weights, transfers, outer)
                for weights in segment
            ]
        )
        for start, chunk in zip(
            range(0, len(table), CHUNK_ROWS), _iter_table_chunks(table)
        ):
            yield chunk, _BoundaryWeights(
                *piece_weights[start : start + CHUNK_ROWS].transpose(1, 2, 0)
            )


def _iter_table_chunks(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(table), CHUNK_ROWS):
        yield from table.slice(start, CHUNK_ROWS).combine_chunks().to_batches()


def _default_boundary_weights(model: RegimeModel) -> _BoundaryWeights:
    return _BoundaryWeights(model.exits[::-1], np.ones(2))


def _propagate_boundary_weights(
    transfers: np.ndarray, outer: _BoundaryWeights
) -> list[_BoundaryWeights]:
    """Propagate the ``outer`` weights through consecutive transfer matrices to get each subsequence's weights."""
    forward = accumulate(transfers[:-1], _scaled_product, initial=outer.before)
    backward = accumulate(
        transfers[:0:-1],
        lambda acc, matrix: _scaled_product(matrix, acc),
        initial=outer.after,
    )
    return list(map(_BoundaryWeights, forward, reversed(list(backward))))


def _scaled_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix product, normalised to avoid underflow and overflow. Only the ratios matter."""
    return (product := left @ right) / product.sum()


def _compute_transfer_matrices(
    table: pa.Table, groups: np.ndarray, model: RegimeModel
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return each segment's key and the transfer matrices of its pieces.

    Entry (i, j) is the weight of going from regime i at a piece's first bar to regime j one bar past its last.
    """
    (p_enter, p_exit), transfers = model.exits, []
    for chunk in _iter_table_chunks(table):
        sq_returns, mask = _squared_scaled_returns(chunk)
        calm, turbulent = np.eye(2)[:, :, None].repeat(len(chunk), axis=2)
        for ratio, is_bar in zip(_likelihood_ratios(sq_returns, model), mask):
            turbulent = turbulent * ratio
            net_flow = (p_enter * calm - p_exit * turbulent) * is_bar
            total = (calm + turbulent).sum(axis=0)
            calm = (calm - net_flow) / total
            turbulent = (turbulent + net_flow) / total
        transfers.append(np.stack([calm, turbulent]).T)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return table.select(_SEGMENT_KEY).take(starts), np.split(
        np.concatenate(transfers), starts[1:]
    )


def _squared_scaled_returns(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return squared scaled returns by position and piece (0 if missing), and a mask that is false for padding."""
    returns, mask = (
        np.ascontiguousarray(matrix.T) for matrix in to_padded_matrix(chunk["returns"])
    )
    scaled_returns = returns / chunk["scale"].to_numpy(zero_copy_only=False)
    return (
        np.where(
            np.isfinite(scaled_returns),
            np.minimum(np.abs(scaled_returns), MOVE_CLIP) ** 2,
            0,
        ),
        mask,
    )


def _likelihood_ratios(sq_returns: np.ndarray, model: RegimeModel) -> np.ndarray:
    calm, turbulent = model.variances
    return np.exp(
        np.where(
            sq_returns > 0,
            np.log(calm / turbulent) / 2 + sq_returns * (1 / calm - 1 / turbulent) / 2,
            0,
        )
    )


def _forward_backward(
    sq_returns: np.ndarray,
    mask: np.ndarray,
    model: RegimeModel,
    boundary_weights: _BoundaryWeights,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bar's probability of being turbulent and of exiting each regime, given all of its ticker's bars."""
    (p_enter, p_exit), ratios = model.exits, _likelihood_ratios(sq_returns, model)
    filtered = np.empty_like(ratios)
    prior = boundary_weights.before[1] / boundary_weights.before.sum(axis=0)
    for position, ratio in enumerate(ratios):
        filtered[position] = prior * ratio / (prior * ratio + 1 - prior)
        prior = p_enter + filtered[position] * (1 - p_enter - p_exit)
    # Backward pass: the likelihood ratio of all later bars, given a turbulent versus a calm next bar.
    backward = np.empty_like(ratios)
    odds = boundary_weights.after[1] / boundary_weights.after[0]
    for position in reversed(range(len(ratios))):
        backward[position] = odds
        updated_odds = (
            ratios[position]
            * (p_exit + (1 - p_exit) * odds)
            / (1 - p_enter + p_enter * odds)
        )
        odds = np.where(mask[position], updated_odds, odds)
    transitions = np.stack([(1 - filtered) * p_enter * backward, filtered * p_exit])
    turbulent = transitions[1] + filtered * (1 - p_exit) * backward
    total = turbulent + transitions[0] + (1 - filtered) * (1 - p_enter)
    return turbulent / total, transitions / total
