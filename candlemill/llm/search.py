"""Exact top-k search by integer inner product, over ball trees on shared storage.

Vectors are randomly partitioned into shards of bounded size, with one tree per shard. A task searches a few trees
for one block of queries, reusing each query's k-th best score as the pruning threshold for the next tree. Shards are
searched in waves of increasing size, and every task starts with the thresholds from all earlier waves combined. Those
waves cover a fixed fraction of the vectors, so the number of rows that meet the thresholds in a wave does not grow
with the index. Only queries are replicated across tasks, never the indexed vectors, and a task returns at most k
rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import to_padded_matrix
from candlemill.functions.relational import top_n_per_group
from candlemill.llm import shared_files
from candlemill.llm.ball_tree import NO_SCORE, BallTree, Ranking
from candlemill.llm.columns import column
from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import new_scratch_path, staged

MIN_SHARDS = 8
MAX_SHARDS_PER_TASK = 64


def quantise_vector(vector: str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``. A null vector or a null or non-finite component gives null."""
    doubles = column(vector).cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded ball tree index over a table of integer vectors."""

    members: DataFrame  # id, vector, and a surrogate key ``row`` that distinguishes duplicate rows
    trees: DataFrame
    shards: int

    def top_k(
        self, queries: DataFrame, k: int, block_rows: int = 1024, growth: int = 16
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring matches per query, as ``query_id``, ``rank``, ``id`` and ``score``.

        ``queries`` has the columns ``id`` and ``vector``. Queries taken from ``members`` also have ``row``, which
        excludes self-matches but not their duplicates. Ties are broken by the smaller id. Each query row is ranked
        separately, even if its id is duplicated; rows with a null id, vector or component are skipped. Shorter vectors
        are zero-padded, and scores are clamped to the range of a long.

        Each wave multiplies the number of searched shards by ``growth``, which affects performance but not the result.
        """
        if k < 1 or growth < 2:
            raise ValueError("k is at least 1, and growth at least 2.")
        own_row_expr = "row" if "row" in queries.columns else "-1L"
        valid_queries = _filter_valid_vectors(queries).selectExpr(
            "id", "vector", f"{own_row_expr} AS own_row"
        )
        queries = staged(
            valid_queries.withColumn("query", F.monotonically_increasing_id())
        )
        num_blocks = max(-(-queries.count() // block_rows), 1)

        unbounded_queries = queries.withColumn("floor", F.lit(NO_SCORE))
        top_matches = _select_top_k(
            _search_wave(unbounded_queries, self.trees, range(1), k, num_blocks), k
        )
        for wave in _iter_later_waves(self.shards, growth):
            top_matches = staged(top_matches)
            thresholds = top_matches.filter(f"place = {k}").selectExpr(
                "query", "score AS floor"
            )
            bounded_queries = queries.join(thresholds, "query", "left").withColumn(
                "floor", F.coalesce("floor", F.lit(NO_SCORE))
            )
            top_matches = _select_top_k(
                top_matches.drop("place").union(
                    _search_wave(bounded_queries, self.trees, wave, k, num_blocks)
                ),
                k,
            )
        return top_matches.selectExpr("query_id", "place AS rank", "id", "score")


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = 1 << 14,
    leaf_rows: int = 128,
) -> VectorIndex:
    """Index an integer ``key`` column and an integer array ``vector`` column, in shards of about ``shard_rows`` rows.

    Rows with a null key, vector or component are skipped. Duplicate rows are indexed separately. Other columns are
    ignored, and an empty input gives an index that returns no matches.
    """
    spark = vectors.sparkSession
    tree_dir = new_scratch_path(spark, "trees")

    def write_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            _to_matrix(shard["vector"]),
            shard["id"].to_numpy(),
            shard["row"].to_numpy(),
            leaf_rows,
        )
        path = f"{tree_dir}/{shared_files.unique_file_name('tree', '.npz')}"
        buffer = BytesIO()
        np.savez_compressed(buffer, **vars(tree))
        with shared_files.create(path) as file:
            file.write(buffer.getbuffer())
        return pa.table({"shard": shard["shard"][:1], "path": [path]})

    valid_vectors = _filter_valid_vectors(
        vectors.select(column(key).alias("id"), column(vector).alias("vector"))
    )
    members = staged(valid_vectors.withColumn("row", F.monotonically_increasing_id()))
    num_shards = max(-(-members.count() // shard_rows), MIN_SHARDS)
    by_shard = members.selectExpr(
        "*", f"pmod(xxhash64(row), {num_shards}) AS shard"
    ).groupBy("shard")
    return VectorIndex(
        members,
        staged(by_shard.applyInArrow(write_tree, "shard long, path string")),
        num_shards,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.withColumns(
        {"id": F.col("id").cast("long"), "vector": F.col("vector").cast("array<long>")}
    )
    return typed.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return to_padded_matrix(vectors.combine_chunks())[0]


def _iter_later_waves(num_shards: int, growth: int) -> Iterator[range]:
    """Yield the shard range of each wave after the first, which searches only shard 0."""
    start = 1
    while start < num_shards:
        yield range(start, min(start * growth, num_shards))
        start *= growth


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(candidates, ["query"], "score DESC, id", k)


def _search_wave(
    queries: DataFrame, trees: DataFrame, wave: range, k: int, num_blocks: int
) -> DataFrame:
    """Split a wave's trees into groups (``lane``), and search every group with every block of queries."""
    trees = trees.filter(f"shard >= {wave.start} AND shard < {wave.stop}")
    num_groups = max(
        -(-len(wave) // MAX_SHARDS_PER_TASK), min(len(wave), MIN_SHARDS // 2)
    )

    def search_tree_group(block: pa.Table, tree_group: pa.Table) -> pa.Table:
        ranking = Ranking.empty(block["floor"].to_numpy(), k)
        if block.num_rows:
            vectors = _to_matrix(block["vector"])
            for path in tree_group["path"].to_pylist():
                with shared_files.open_file(path) as file:
                    tree = BallTree(**np.load(BytesIO(file.read())))
                tree.search(vectors, block["own_row"].to_numpy(), ranking)
        query_idx, rank_idx = np.nonzero(ranking.scores > NO_SCORE)
        matches = {
            "id": ranking.ids[query_idx, rank_idx],
            "score": ranking.scores[query_idx, rank_idx],
        }
        return pa.table(
            {
                "query": block["query"].take(query_idx),
                "query_id": block["id"].take(query_idx),
            }
            | matches
        )

    explode_groups, explode_blocks = (
        f"explode(sequence(0L, {count - 1}))" for count in (num_groups, num_blocks)
    )
    sides = (
        queries.selectExpr(
            "*",
            f"pmod(xxhash64(query), {num_blocks}) AS block",
            f"{explode_groups} AS lane",
        ),
        trees.selectExpr(
            "path", f"{explode_blocks} AS block", f"shard % {num_groups} AS lane"
        ),
    )
    # The cost depends on the tree files rather than the shuffle size, so AQE must not coalesce these partitions.
    num_partitions = min(
        get_shuffle_partitions(queries.sparkSession), 2 * num_blocks * num_groups
    )
    left, right = (
        side.repartition(num_partitions, "block", "lane").groupBy("block", "lane")
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        search_tree_group, "query long, query_id long, id long, score long"
    )
