"""Cosine similarity search over unit vectors.

Vectors are compared in tiles: a task gets two blocks of bounded size, multiplies them in row chunks, and emits only
the pairs that meet the threshold. There are two searches, and each uses the same algorithm at every input size.

- ``find_similar_pairs`` may miss a few pairs, but its cost grows far more slowly than the number of pairs. It uses
  random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002), and shuffles only ids and short signatures to
  find candidates.
- ``build_similarity_edges`` is exact. It prunes only the tiles that an angular bound rules out, so it can be quadratic.

``vectors_df`` always has the columns ``id`` (a string) and ``vector`` (packed doubles with unit norm).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.arrays import pack_vectors, iter_chunks, unpack_vectors
from candlemill.functions.relational import aggregate
from candlemill.operators.components import find_component_roots
from candlemill.operators.lookup import skew_safe_join, salted_join
from candlemill.operators.numbering import with_row_index
from candlemill.sources.scratch import staged

BLOCK_ROWS = 4096
# Number of tile rows multiplied at a time, so a task never holds all its dot products or pairs in memory.
STRIP_ROWS = 128
SIGNATURE_BITS = 256
MIN_BUCKET_BITS = 4
# Per-task partial sums are reduced to this many groups before they are collected.
SUM_GROUPS = 16

TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters for finding pairs with a cosine similarity of at least ``threshold``.

    Candidates share a bucket in one of ``tables`` hash tables of ``bits`` bits each, and the Hamming distance
    between their signatures is at most ``distance``.
    """

    threshold: float
    bits: int
    tables: int
    distance: int
    block_rows: int

    @classmethod
    def choose(
        cls,
        count: int,
        threshold: float,
        false_negative_rate: float,
        block_rows: int = BLOCK_ROWS,
    ) -> Self:
        """Choose parameters for ``count`` vectors.

        The ``false_negative_rate`` budget is split evenly between bucketing and signature filtering.
        """
        if not 0 < false_negative_rate < 1:
            raise ValueError("Hashing needs a chance of a miss between 0 and 1.")
        # Use four buckets per block so that most buckets fit in one block despite skewed bucket sizes.
        bucket_bits = max((4 * count // block_rows).bit_length(), MIN_BUCKET_BITS)
        flip_prob = math.acos(threshold) / math.pi
        num_tables = (
            math.ceil(
                math.log(false_negative_rate / 2)
                / math.log1p(-((1 - flip_prob) ** bucket_bits))
            )
            if flip_prob
            else 1
        )
        signature_bits = SIGNATURE_BITS
        tail_probs = accumulate(
            math.comb(signature_bits, n)
            * flip_prob**n
            * (1 - flip_prob) ** (signature_bits - n)
            for n in range(signature_bits, 0, -1)
        )
        return cls(
            threshold,
            bucket_bits,
            num_tables,
            sum(prob > false_negative_rate / 2 for prob in tail_probs),
            block_rows,
        )


def find_similar_pairs(vectors_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the distinct similar pairs found by LSH, as ``id_a`` < ``id_b`` with their exact ``cosine``."""

    def find_candidates(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        min_dot_product = SIGNATURE_BITS - 2 * plan.distance
        for left_indices, right_indices in _iter_pairs_above_threshold(
            left,
            right,
            lambda block: _signatures_to_signs(block["signature"]),
            min_dot_product,
        ):
            yield pa.table(
                {
                    "a": left["id"].take(left_indices),
                    "b": right["id"].take(right_indices),
                }
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            cosines = (
                (unpack_vectors(chunk["vector_a"]) * unpack_vectors(chunk["vector_b"]))
                .sum(axis=1)
                .clip(max=1)
            )
            yield chunk.select(["id_a", "id_b"]).append_column(
                "cosine", cosines
            ).filter(cosines >= plan.threshold)

    candidates_df = map_tiles(
        assign_blocks_by_hash(_assign_lsh_buckets(vectors_df, plan)),
        find_candidates,
        "a string, b string",
    )
    pairs_df = staged(
        candidates_df.selectExpr(
            "least(a, b) AS id_a", "greatest(a, b) AS id_b"
        ).distinct()
    )
    for side, other_side in ("ab", "ba"):
        aliased_df = vectors_df.selectExpr(
            f"id AS id_{side}", f"vector AS vector_{side}"
        )
        pairs_df = salted_join(pairs_df, aliased_df, f"id_{side}", f"id_{other_side}")
    return pairs_df.mapInArrow(
        verify_candidates, "id_a string, id_b string, cosine double"
    )


def build_similarity_edges(
    vectors_df: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs with cosine >= ``threshold``.

    A tile emits at most one edge per vector, so a large cluster of near-duplicates never produces all its pairs.
    """

    def find_spanning_edges(left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        ids = left["id"] if left is right else pa.concat_tables([left, right])["id"]
        roots = np.arange(len(ids))
        for left_indices, right_indices in _iter_pairs_above_threshold(
            left, right, lambda block: unpack_vectors(block["vector"]), threshold
        ):
            roots = find_component_roots(
                len(ids),
                roots[left_indices],
                roots[right_indices + len(ids) - len(right)],
            )[roots]
        non_root_indices = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.table(
            {"a": ids.take(non_root_indices), "b": ids.take(roots[non_root_indices])}
        )

    return map_tiles(
        assign_blocks_by_angle(vectors_df, threshold, block_rows),
        find_spanning_edges,
        "a string, b string",
    )


def assign_blocks_by_angle(
    vectors_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Sort vectors into blocks by their angle to the mean direction, and pair only blocks that could contain a match.

    By the triangle inequality, two vectors' angles to any direction differ by at most the angle between them.
    """
    vector_sum = sum_over_batches(
        vectors_df, lambda chunk: unpack_vectors(chunk["vector"]).sum(axis=0)
    )
    mean_direction = vector_sum / (np.linalg.norm(vector_sum) or 1)

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.append_column(
                "angle",
                np.arccos(
                    (unpack_vectors(chunk["vector"]) @ mean_direction).clip(-1, 1)
                ),
            )

    angles_df = vectors_df.select("id", "vector").mapInArrow(
        with_angles, "id string, vector binary, angle double"
    )
    blocked_df = with_row_index(angles_df, ["angle", "id"], "place").selectExpr(
        "*", f"place DIV {block_rows} AS block"
    )
    # Add a small tolerance for floating-point rounding.
    max_angle = math.acos(threshold) + 1e-6
    bounds_df = aggregate(
        blocked_df, ["block"], "min(angle) AS lowest", "max(angle) AS highest"
    )
    angle_window = f"OVER (ORDER BY angle RANGE BETWEEN {max_angle}D PRECEDING AND {max_angle}D FOLLOWING)"
    block_ranges_df = bounds_df.selectExpr(
        "block", "explode(array(lowest, highest)) AS angle"
    ).selectExpr(
        "block",
        f"min(block) {angle_window} AS first",
        f"max(block) {angle_window} AS last",
    )
    partner_ranges_df = aggregate(
        block_ranges_df,
        ["block"],
        "min(first) AS first_partner",
        "max(last) AS last_partner",
    )
    return skew_safe_join(
        blocked_df, staged(partner_ranges_df), "block", spread_by="id"
    ).selectExpr("*", "0L AS bucket")


def assign_blocks_by_hash(df: DataFrame) -> DataFrame:
    """Hash-partition each ``bucket`` by ``id`` into ``blocks`` blocks, and pair all blocks within the bucket."""
    return df.selectExpr(
        "*",
        "pmod(xxhash64(id), blocks) AS block",
        "0L AS first_partner",
        "blocks - 1L AS last_partner",
    )


def map_tiles(df: DataFrame, func: TileFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each ``block`` paired with blocks ``first_partner`` to ``last_partner`` of its ``bucket``.

    A block is also paired with itself, in which case ``func`` gets the same table twice. Its output is streamed.
    """

    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        left_batches, right_batches = [], []
        for batch in batches:
            is_left = batch["block"].to_numpy() == key[1].as_py()
            left_batches.append(batch.filter(is_left))
            right_batches.append(batch.filter(~is_left))
        left = pa.Table.from_batches(left_batches)
        right = left if key[1] == key[2] else pa.Table.from_batches(right_batches)
        if len(left) and len(right):
            for result in func(left, right):
                yield from result.to_batches()

    replicated_df = df.selectExpr(
        "*", "explode(sequence(first_partner, last_partner)) AS other"
    )
    tiled_df = replicated_df.selectExpr(
        "*",
        "least(block, other) AS first_block",
        "greatest(block, other) AS second_block",
    )
    return tiled_df.groupBy("bucket", "first_block", "second_block").applyInArrow(
        process_tile, schema
    )


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the 1-D arrays that ``func`` returns for each chunk of ``df``. Return ``[0.0]`` for empty input."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(map(func, iter_chunks(batches)))):
            yield pa.record_batch({"total": pack_vectors([total])})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "total": pack_vectors(
                    [
                        sum(
                            unpack_vectors(batch["total"]).sum(axis=0)
                            for batch in batches
                        )
                    ]
                )
            }
        )

    partial_sums_df = df.mapInArrow(sum_partition, "total binary").selectExpr(
        "*", f"spark_partition_id() % {SUM_GROUPS} AS part"
    )
    totals = (
        partial_sums_df.groupBy("part")
        .applyInArrow(merge_partial_sums, "total binary")
        .toArrow()["total"]
    )
    return unpack_vectors(totals).sum(axis=0) if len(totals) else np.zeros(1)


def _assign_lsh_buckets(vectors_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return one row per vector and hash table with its ``signature``, ``bucket`` and the bucket's ``blocks`` count."""
    bucket_bits, num_tables = plan.bits, plan.tables

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = None
        for chunk in iter_chunks(batches):
            matrix = unpack_vectors(chunk["vector"])
            if hyperplanes is None:
                hyperplanes = np.random.default_rng(0).standard_normal(
                    (matrix.shape[1], SIGNATURE_BITS + num_tables * bucket_bits)
                )
            sign_bits = matrix @ hyperplanes > 0
            hash_codes = sign_bits[:, SIGNATURE_BITS:].reshape(
                -1, num_tables, bucket_bits
            ) @ (1 << np.arange(bucket_bits))
            signatures = [
                row.tobytes()
                for row in np.packbits(sign_bits[:, :SIGNATURE_BITS], axis=1)
            ]
            buckets = list(hash_codes + (np.arange(num_tables) << bucket_bits))
            yield pa.record_batch(
                {"id": chunk["id"], "signature": signatures, "buckets": buckets}
            )

    hashed_df = staged(
        vectors_df.mapInArrow(
            hash_vectors, "id string, signature binary, buckets array<bigint>"
        )
    )
    bucketed_df = hashed_df.selectExpr("id", "signature", "explode(buckets) AS bucket")
    block_counts_df = aggregate(
        bucketed_df, ["bucket"], f"int(ceil(count(*) / {plan.block_rows})) AS blocks"
    )
    return skew_safe_join(
        bucketed_df,
        staged(block_counts_df.filter("blocks > 1")),
        "bucket",
        "left",
        "id",
    ).fillna(1, "blocks")


def _iter_pairs_above_threshold(
    left: pa.Table,
    right: pa.Table,
    to_matrix: Callable[[pa.Table], np.ndarray],
    min_dot_product: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the ``left`` and ``right`` row indices of pairs whose dot product is >= ``min_dot_product``.

    When a block is compared with itself, each pair of distinct rows is yielded once.
    """
    right_matrix = to_matrix(right)
    for start in range(0, len(left), STRIP_ROWS):
        right_offset = start if left is right else 0
        is_match = (
            to_matrix(left.slice(start, STRIP_ROWS)) @ right_matrix[right_offset:].T
            >= min_dot_product
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_match, 1) if left is right else is_match
        )
        if len(left_indices):
            yield left_indices + start, right_indices + right_offset


def _signatures_to_signs(signatures: pa.ChunkedArray) -> np.ndarray:
    """Convert signature bits to 1 and -1, so that a dot product gives matching bits minus differing bits."""
    bits = np.unpackbits(np.frombuffer(b"".join(signatures.to_pylist()), np.uint8))
    return 2 * bits.reshape(-1, SIGNATURE_BITS).astype(np.float32) - 1
