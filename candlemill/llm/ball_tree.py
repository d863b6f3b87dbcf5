"""Exact maximum inner-product search in one shard, by branch and bound on a ball tree (Ram and Gray, 2012).

The score of any vector in a ball is at most ``query . centre + |query| * radius``. A batch of queries traverses
the tree best-first, always visiting the node with the highest upper bound. A branch is pruned for a query as soon
as the bound falls below that query's current k-th best score.
"""

import heapq
from dataclasses import dataclass

import numpy as np

# Sentinel for an unfilled top-k slot. All real scores are greater.
NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to the upper bounds so they remain valid despite floating-point rounding.
_BOUND_TOLERANCE = 1e-9


@dataclass
class Ranking:
    """Running top-k results for each query in a batch, ordered by descending score and ascending id."""

    floors: np.ndarray  # k-th best scores from other shards
    scores: np.ndarray  # shape: (num_queries, k)
    ids: np.ndarray

    @classmethod
    def empty(cls, min_scores: np.ndarray, k: int) -> "Ranking":
        """Create an empty ranking with a minimum qualifying score for each query."""
        return cls(
            min_scores,
            np.full((len(min_scores), k), NO_SCORE),
            np.zeros((len(min_scores), k), np.int64),
        )

    def thresholds(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter each query's top k. Ties are broken by id."""
        return np.maximum(self.scores[query_indices, -1], self.floors[query_indices])

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates, given as parallel arrays of query index, score and id, into the top k."""
        affected_queries = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([query_indices, np.repeat(affected_queries, k)])
        scores = np.append(scores, self.scores[affected_queries])
        ids = np.append(ids, self.ids[affected_queries])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )


@dataclass(frozen=True)
class BallTree:
    """A balanced tree over integer vectors. Node i has children 2i + 1 and 2i + 2 and covers a contiguous row range."""

    vectors: np.ndarray
    ids: np.ndarray
    rows: np.ndarray  # unique row ids, distinct even for duplicate rows
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, ids: np.ndarray, row_ids: np.ndarray, leaf_size: int
    ) -> "BallTree":
        """Build the tree by splitting each node at the median along the axis between two distant pivot points."""
        points = vectors.astype(np.float64)
        order = np.arange(len(vectors))
        num_internal_nodes = (
            1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        ) - 1
        spans, centres, radii = [(0, len(points))], [], []
        for node, (start, stop) in enumerate(spans):
            node_points = points[order[start:stop]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < num_internal_nodes:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:stop] = order[start:stop][
                    np.argsort(node_points @ (pivot_a - pivot_b))
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        return cls(
            vectors[order],
            ids[order],
            row_ids[order],
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    def search(
        self, queries: np.ndarray, query_row_ids: np.ndarray, ranking: Ranking
    ) -> int:
        """Update ``ranking`` with this shard's rows, excluding self-matches. Return the number of pairs scored."""
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        queries = queries[:, :num_dims]
        vectors = self.vectors[:, :num_dims]
        centres = self.centres[:, :num_dims]
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        extents = np.linalg.norm(centres, axis=1) + self.radii
        padded_radii = self.radii + _BOUND_TOLERANCE * extents
        fits_float64 = norms.max() * extents[0] < 2**52

        def make_heap_entry(
            node: int, active: np.ndarray
        ) -> tuple[float, int, np.ndarray, np.ndarray]:
            bounds = np.maximum(
                points[active] @ centres[node] + norms[active] * padded_radii[node],
                NO_SCORE,
            )
            return -bounds.max(), node, active, bounds

        heap = [make_heap_entry(0, np.arange(len(queries)))]
        num_scored = 0
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= ranking.thresholds(active)]
            if len(active) and 2 * node + 1 < len(self.spans):
                heapq.heappush(heap, make_heap_entry(2 * node + 1, active))
                heapq.heappush(heap, make_heap_entry(2 * node + 2, active))
            elif len(active):
                leaf = slice(*self.spans[node])
                scores = (
                    points[active] @ vectors[leaf].T
                    if fits_float64
                    else _exact_dot_products(queries[active], vectors[leaf])
                )
                scores = scores.astype(np.int64)
                non_self_mask = query_row_ids[active, None] != self.rows[leaf]
                query_idx, candidate_idx = np.nonzero(
                    (scores >= ranking.thresholds(active)[:, None]) & non_self_mask
                )
                ranking.offer(
                    active[query_idx],
                    scores[query_idx, candidate_idx],
                    self.ids[leaf][candidate_idx],
                )
                num_scored += scores.size
        return num_scored


def _exact_dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute dot products with Python integers to avoid floating-point rounding, clipped to the int64 range."""
    return (queries.astype(object) @ vectors.T.astype(object)).clip(
        NO_SCORE + 1, -(NO_SCORE + 1)
    )
