import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.ball_tree import NO_SCORE, BallTree, Ranking
from candlemill.llm.search import build_index, quantise_vector
from tests.llm.support import to_multiset, make_documents_df
from tests.support import make_df

SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = 2**63 - 1


def reference_top_k(query: list[int], candidates: list[tuple], k: int) -> list[tuple]:
    dot_products = [
        (key, sum(a * b for a, b in zip(query, vector))) for key, vector in candidates
    ]
    ranked = sorted(
        (-max(-INT64_MAX, min(INT64_MAX, product)), key)
        for key, product in dot_products
    )
    return [(rank, key, -score) for rank, (score, key) in enumerate(ranked[:k], 1)]


def run_search(
    tree: BallTree, queries: np.ndarray, k: int, min_scores: np.ndarray | None = None
) -> tuple[Ranking, int]:
    ranking = Ranking.empty(
        np.full(len(queries), NO_SCORE) if min_scores is None else min_scores, k
    )
    return ranking, tree.search(queries, np.full(len(queries), -1), ranking)


@settings(deadline=None)
@given(
    st.integers(1, 80),
    st.integers(0, 5),
    st.sampled_from([1, 3, 1000, 2**29, 2**62]),
    st.integers(1, 9),
)
def test_ball_tree_matches_brute_force(num_vectors, dim, max_abs, leaf_rows):
    rng = np.random.default_rng(num_vectors)
    vectors, queries = (
        rng.integers(-max_abs, max_abs, (num_rows, dim), endpoint=True)
        for num_rows in (num_vectors, 6)
    )
    ids = rng.permutation(num_vectors)
    ranking, _ = run_search(BallTree.build(vectors, ids, ids, leaf_rows), queries, 5)
    for query, scores, neighbour_ids in zip(
        queries.tolist(), ranking.scores.tolist(), ranking.ids.tolist()
    ):
        actual = [
            entry
            for entry in zip(range(1, 6), neighbour_ids, scores)
            if entry[2] > NO_SCORE
        ]
        assert actual == reference_top_k(
            query, list(zip(ids.tolist(), vectors.tolist())), 5
        )


def test_bounds_prune_most_clusters_and_min_scores_prune_more():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-1000, 1000, (32, 8)), 128, axis=0) + rng.integers(
        -20, 20, (4096, 8)
    )
    tree = BallTree.build(vectors, np.arange(4096), np.arange(4096), 16)
    queries = vectors[::100]
    ranking, num_scored = run_search(tree, queries, 10)
    bounded_ranking, num_scored_bounded = run_search(
        tree, queries, 10, ranking.scores[:, -1]
    )
    assert (
        num_scored_bounded < num_scored < 0.5 * len(queries) * len(vectors)
        and (bounded_ranking.ids == ranking.ids).all()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random_rows = enumerate(np.random.default_rng(1).integers(-4, 5, (300, 4)).tolist())
    return [
        *random_rows,
        *((400 + key, [4, 4, 4, 4]) for key in range(150)),
        (0, []),
        (-50, [1] * 900),
        (50, [9]),
        (50, [9]),
    ]


@pytest.fixture(scope="module")
def index(spark, rows):
    invalid_rows = [(600, None), (650, [1, None]), (None, [9, 9, 9, 9])]
    return build_index(
        make_documents_df(spark, rows + invalid_rows, SCHEMA),
        shard_rows=40,
        leaf_rows=4,
    )


@pytest.mark.parametrize("growth", [2, 16])
def test_top_k_excludes_self_matches_for_indexed_vectors(index, rows, growth):
    expected = [
        (key, *entry)
        for i, (key, vector) in enumerate(rows)
        if key % 50 == 0
        for entry in reference_top_k(vector, rows[:i] + rows[i + 1 :], 10)
    ]
    assert to_multiset(
        index.top_k(
            index.members.filter("id % 50 = 0"), 10, block_rows=4, growth=growth
        )
    ) == to_multiset(expected)


def test_external_queries_return_all_rows_when_k_exceeds_index_size(spark, index, rows):
    queries_df = make_df(
        spark, "id int, vector array<int>", [(7, [1, -2, 0, 3]), (8, None)]
    )
    assert to_multiset(index.top_k(queries_df, 1000)) == to_multiset(
        (7, *entry) for entry in reference_top_k([1, -2, 0, 3], rows, 1000)
    )


def test_only_finite_vectors_are_quantised(spark):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    actual = (
        make_df(spark, "x array<float>", zip(vectors))
        .select(quantise_vector("x", 1024))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1], [], None, None, None, None]
