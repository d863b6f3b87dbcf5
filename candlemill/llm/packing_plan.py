"""Bin packing from a length histogram alone, using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces, split them into groups of equal cardinality, and round each length up to its group's maximum.
2. Solve a linear program over these few sizes for the count of each configuration (Gilmore and Gomory, 1961).
3. Replace the rounded sizes with the actual pieces, reclaiming the space added by rounding.
4. Pack the small pieces, and any large ones not covered by the integer solution, with best-fit decreasing.

Sequences with the same layout are processed as one group, so time and memory depend on the capacity rather than on
the number of pieces.
"""

import logging
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import sizes_to_offsets

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-7
# The LP solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PIVOTS_PER_SIZE = 200


class _SequenceGroup(NamedTuple):
    """``count`` sequences with the same layout, given by the ``(length, repeats)`` pairs in ``content``."""

    count: int
    content: tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class PackingPlan:
    """Maps each piece's global rank by descending length to a position in a sequence.

    Each entry covers the ranks starting at ``first_rank`` and assigns ``times`` pieces to each of its sequences.
    """

    sequences: int
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    times: np.ndarray

    def place(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and the offset within that sequence for each rank."""
        entry = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence, slot = np.divmod(ranks - self.first_rank[entry], self.times[entry])
        return (
            self.first_sequence[entry] + sequence,
            self.offset[entry] + slot * self.length[entry],
        )


def plan_packing(
    counts: np.ndarray, groups: int = 512, small_share: float = 1 / 3
) -> PackingPlan:
    """Build a packing plan for ``counts[length]`` pieces of each length from 1 to the capacity, ``len(counts) - 1``.

    Pieces of up to ``small_share`` of the capacity count as small. Full-length pieces each get their own sequence.
    """
    capacity = len(counts) - 1
    remaining = counts.astype(np.int64)
    large_counts = np.where(
        np.arange(capacity) > small_share * capacity, counts[:capacity], 0
    )
    size_groups = build_linear_groups(large_counts, groups)
    seq_groups = []
    if size_groups:
        sizes = np.array(list(size_groups))
        demand = np.array(
            [sum(count for _, count in group) for group in size_groups.values()]
        )
        for config, count in _round_solution(
            *solve_configurations(sizes, demand, capacity), demand
        ):
            seq_groups += _fill_slots(
                [size_groups[size] for size in np.repeat(sizes, config)], count
            )
    for seq_group in seq_groups:
        for length, repeats in seq_group.content:
            remaining[length] -= seq_group.count * repeats
    return _build_plan(_pack_best_fit(seq_groups, remaining, capacity))


def build_linear_groups(counts: np.ndarray, groups: int) -> dict[int, list[list[int]]]:
    """Map each rounded size to its group's ``[length, count]`` pairs, merging groups with the same rounded size."""
    cardinality = max(1, -(-int(counts.sum()) // groups))
    size_groups, rank, size = defaultdict(list), 0, 0
    for length in np.flatnonzero(counts)[::-1].tolist():
        stop = rank + int(counts[length])
        while rank < stop:
            if rank % cardinality == 0:
                size = length
            assigned = min(stop - rank, cardinality - rank % cardinality)
            size_groups[size].append([length, assigned])
            rank += assigned
    return dict(size_groups)


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP, minimizing the number of sequences needed to meet ``demand``.

    Returns the configurations, as rows of counts per size, and the fractional number of sequences for each.
    Uses the revised simplex method with column generation, solving a knapsack problem over the current dual prices.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Equal demands make the LP degenerate, so perturb them slightly to prevent cycling.
    solution = inverse @ (
        demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    pivots = 0
    while pivots < (max_pivots := _MAX_PIVOTS_PER_SIZE * len(sizes)):
        duals = inverse.sum(axis=0)
        candidates = _find_best_configurations(sizes, duals, capacity)
        if (candidates @ duals).max() <= 1 + _OPTIMALITY_GAP:
            return basis, solution
        while (
            pivots < max_pivots
            and (gains := candidates @ duals - 1).max() > _OPTIMALITY_GAP
        ):
            pivots += 1
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            ratios = np.where(
                direction > _TOLERANCE,
                solution / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            duals = duals - gains.max() * pivot_row
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    logger.warning(
        "The configurations are valid, but not proven the best after %d steps.", pivots
    )
    return basis, solution


def _find_best_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-value configuration containing it by solving an unbounded knapsack problem."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(duals > 0):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            stop = min(start + size, capacity + 1)
            new_values = best_value[start - size : stop - size] + duals[item]
            last_item[start:stop][new_values > best_value[start:stop]] = item
            np.maximum(best_value[start:stop], new_values, out=best_value[start:stop])
    configs = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active]]
        configs[active, items] += 1
        free_space[active] -= sizes[items]
    return configs


def _round_solution(
    configs: np.ndarray, solution: np.ndarray, demand: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Round the LP solution down, then to the nearest integer by descending fractional part while pieces remain."""
    remaining = demand.copy()
    counts = np.zeros(len(solution), np.int64)
    for targets in (np.floor(solution), np.round(solution)):
        for i in np.argsort(np.floor(solution) - solution, kind="stable"):
            nonzero = np.flatnonzero(configs[i])
            increment = min(
                int(targets[i]) - counts[i],
                (remaining[nonzero] // configs[i, nonzero]).min(),
            )
            counts[i] += increment
            remaining -= increment * configs[i]
    return ((config, count) for config, count in zip(configs, counts.tolist()) if count)


def _fill_slots(slots: list[list[list[int]]], count: int) -> list[_SequenceGroup]:
    """Fill ``count`` sequences with one actual piece from each slot's size group, consuming the groups in place."""
    seq_groups = [_SequenceGroup(count, ())]
    for size_group in slots:
        filled = []
        for needed, content in seq_groups:
            while needed:
                length, available = size_group[-1]
                assigned = min(needed, available)
                filled.append(_SequenceGroup(assigned, (*content, (length, 1))))
                needed -= assigned
                size_group[-1][1] -= assigned
                if assigned == available:
                    size_group.pop()
        seq_groups = filled
    return seq_groups


def _pack_best_fit(
    seq_groups: list[_SequenceGroup], counts: np.ndarray, capacity: int
) -> list[_SequenceGroup]:
    """Pack with best-fit decreasing: add each piece, longest first, to the fullest sequence that can hold it."""
    bins = sorted(
        (capacity - sum(length * repeats for length, repeats in group.content), group)
        for group in seq_groups
    )
    bins.append((capacity, _SequenceGroup(int(counts.sum()), ())))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, (count, content) = bins.pop(bisect_left(bins, (length,)))
            # Adding a piece makes a sequence an even tighter fit, so fill it as far as possible before the next one.
            repeats = min(free_space // length, remaining)
            num_filled = min(count, remaining // repeats)
            insort(
                bins,
                (
                    free_space - repeats * length,
                    _SequenceGroup(num_filled, (*content, (length, repeats))),
                ),
            )
            if num_filled < count:
                insort(bins, (free_space, _SequenceGroup(count - num_filled, content)))
            remaining -= num_filled * repeats
    return [group for _, group in bins if group.content]


def _build_plan(seq_groups: list[_SequenceGroup]) -> PackingPlan:
    entries, num_sequences = [], 0
    for count, content in seq_groups:
        offset = 0
        for length, repeats in content:
            entries.append((count * repeats, num_sequences, offset, length, repeats))
            offset += length * repeats
        num_sequences += count
    table = np.array(entries, np.int64).reshape(-1, 5)
    piece_counts, *columns = table[np.argsort(-table[:, 3], kind="stable")].T
    return PackingPlan(num_sequences, sizes_to_offsets(piece_counts)[:-1], *columns)
