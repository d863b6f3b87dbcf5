"""Links 64-bit fingerprints within a Hamming distance using a range join on a grid of segment popcounts.

Each fingerprint is split into segments, whose popcounts are its coordinates. Flipping a bit changes one coordinate by
one, so the Manhattan distance between two points is a lower bound on the Hamming distance of their fingerprints.

A single grid over all axes would require probing tens of thousands of cells per point. Instead, axes are assigned
round-robin to ``distance // 2 + 1`` grids, so two points within ``distance`` fall in the same or adjacent cells of at
least one grid. Each point is indexed in its own cell and also probes the next cell along each axis. Candidate pairs
that share a cell are filtered by Manhattan distance over all axes, then verified by exact Hamming distance. There
are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.arrays import iter_complete_groups
from candlemill.functions.relational import aggregate
from candlemill.llm.arrays import concat_ranges, iter_chunk_slices
from candlemill.operators.components import find_component_roots
from candlemill.operators.lookup import skew_safe_join
from candlemill.sources.scratch import staged

_TILE_KEY = ("cell", "tile")
# Number of candidate pairs that a task compares at a time.
_MAX_PAIRS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class PopcountGrid:
    """The grids for a maximum Hamming ``distance``. Cells with more than ``tile_rows`` points are split across tasks.

    Short segments are the most selective: with two bits, one in six million random pairs shares a cell.
    """

    distance: int = 3
    segment_bits: int = 2
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.distance // 2 < 64 // self.segment_bits
        ):
            raise ValueError(
                "Segments have 2, 4 or 8 bits, and the distance is below twice their number."
            )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replace each segment's bits with the unary encoding of its popcount.

        Each point fits in one 64-bit word, and the Manhattan distance between two points is the popcount of their XOR.
        """
        byte_values = np.arange(256, dtype=np.uint64)
        unary_lookup = np.zeros(256, np.uint64)
        for shift in range(0, 8, self.segment_bits):
            popcounts = np.bitwise_count(
                (byte_values >> shift) % (1 << self.segment_bits)
            ).astype(np.uint64)
            unary_lookup |= ((1 << popcounts) - 1) << shift
        return unary_lookup.astype(np.uint8)[fingerprints.view(np.uint8)].view(
            np.uint64
        )

    def enter_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit rows for each point's own cell and the next cell along each axis, in every grid."""
        segment_masks = [
            ((1 << self.segment_bits) - 1) << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        num_grids = self.distance // 2 + 1
        for batch in batches:
            bits = batch["fingerprint"].to_numpy()
            points = self.embed(bits)
            for axis_masks in (
                segment_masks[grid::num_grids] for grid in range(num_grids)
            ):
                # Fill unused axes with an invalid unary pattern so that cell ids from different grids cannot collide.
                own_cells = (points & np.uint64(sum(axis_masks))) | np.uint64(
                    0xAAAAAAAAAAAAAAAA & ~sum(axis_masks)
                )
                yield _entries(own_cells, True, bits)
                for mask in axis_masks:
                    next_cells = own_cells | (
                        ((own_cells << 1) | np.uint64(mask & -mask)) & np.uint64(mask)
                    )
                    has_next = next_cells != own_cells
                    yield _entries(next_cells[has_next], False, bits[has_next])

    def join_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join each tile's probe (``guest``) and build (``host``) rows, by lower bound and then by exact distance."""
        for table, tiles in iter_complete_groups(batches, _TILE_KEY):
            bits = table["bits"].to_numpy()
            fingerprints = bits.view(np.uint64)
            points = self.embed(bits)
            build_rows, probe_rows = (
                np.flatnonzero(table[side].to_numpy()) for side in ("host", "guest")
            )
            starts = np.searchsorted(tiles[build_rows], tiles[probe_rows])
            counts = (
                np.searchsorted(tiles[build_rows], tiles[probe_rows], "right") - starts
            )
            for chunk in iter_chunk_slices(counts, _MAX_PAIRS_PER_CHUNK):
                left = np.repeat(probe_rows[chunk], counts[chunk])
                right = build_rows[concat_ranges(starts[chunk], counts[chunk])]
                is_candidate = (
                    np.bitwise_count(points[left] ^ points[right]) <= self.distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
                hamming_distances = np.bitwise_count(
                    fingerprints[left] ^ fingerprints[right]
                )
                is_match = (hamming_distances > 0) & (
                    hamming_distances <= self.distance
                )
                yield _build_spanning_forest(
                    bits[left[is_match]], bits[right[is_match]]
                )


def link_fingerprints(fingerprints: DataFrame, grid: PopcountGrid) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``fingerprint`` values within ``grid.distance`` bits.

    Tasks emit only a spanning forest of their matching pairs, which preserves the connected components and avoids a
    quadratic number of edges in dense groups. ``fingerprints`` is evaluated twice.
    """
    entries = fingerprints.select("fingerprint").mapInArrow(
        grid.enter_cells, "cell long, resident boolean, bits long"
    )
    tile_counts = aggregate(
        entries,
        ["cell"],
        f"ceil(count_if(resident) / {grid.tile_rows}) AS height",
        f"ceil(count(*) / {grid.tile_rows}) AS width",
    )
    skewed_cells = staged(tile_counts.filter("width > 1"))
    # Split each skewed cell into a matrix of tiles. Points indexed in the cell are replicated across one row (build
    # side), and all points down one column (probe side), so each build/probe pair occurs in exactly one tile.
    tiled = skew_safe_join(entries, skewed_cells, "cell", "left", "bits").selectExpr(
        "cell",
        "bits",
        """inline(CASE WHEN height IS NULL THEN array(struct(0L AS tile, resident AS host, true AS guest))
            WHEN height > 0 THEN concat(
                transform(sequence(0L, height - 1), y ->
                    struct(y * width + pmod(hash(bits), width) AS tile, false AS host, true AS guest)),
                transform(if(resident, sequence(0L, width - 1), array()), x ->
                    struct(pmod(xxhash64(bits), height) * width + x AS tile, true AS host, false AS guest))
            ) END)""",
    )
    return (
        tiled.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(grid.join_tiles, "a long, b long")
    )


def _entries(cells: np.ndarray, is_own_cell: bool, bits: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "cell": cells.view(np.int64),
            "resident": np.full(len(bits), is_own_cell),
            "bits": bits,
        }
    )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), endpoints[: len(src)], endpoints[len(src) :])
    ]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
