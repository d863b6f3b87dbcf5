from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.llm.sharding import add_shuffle_positions, write_shuffled_shards
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_documents_df
from tests.support import make_df

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + key, "copy" if key % 3 else f"text {key}") for key in range(990)),
]


def order(shards_df) -> list[tuple]:
    return [
        (row.doc_id, row.text)
        for row in sorted(shards_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and np.ptp([*map(len, slots_by_shard)]) <= 1
    )


def test_shuffle_positions_match_sequential_fisher_yates(spark):
    buckets_df = make_df(
        spark, "bucket long, size long", enumerate([*range(1, 40), 3000])
    )
    swap_indices_expr = "transform(sequence(0L, size - 1), i -> pmod(xxhash64(7L, bucket, i), i + 1)) AS picks"
    for row in (
        add_shuffle_positions(buckets_df, seed=7)
        .selectExpr("places", swap_indices_expr)
        .collect()
    ):
        records = list(range(len(row.picks)))
        for i, j in enumerate(row.picks):
            records[i], records[j] = records[j], records[i]
        assert [records[position] for position in row.places] == sorted(records)


def test_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(12_000).selectExpr("id AS bucket", "4L AS size")
    counts = Counter(
        tuple(row.places) for row in add_shuffle_positions(buckets_df, seed=0).collect()
    )
    # A chi-squared statistic with 23 degrees of freedom exceeds 50 with a probability of about 0.001.
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for count in counts.values()) < 50
    )


def test_rows_are_written_once_and_order_depends_only_on_seed(spark, tmp_path):
    documents_df = make_documents_df(spark, ROWS).selectExpr("*", "'old' AS slot")
    shards_df = write_shuffled_shards(
        documents_df, f"{tmp_path}/a", 7, bucket_bytes=5000
    )
    assert to_multiset(shards_df.drop("shard", "slot")) == to_multiset(
        documents_df.drop("slot")
    )
    assert_balanced_and_contiguous(shards_df.collect(), 7)
    for path in (tmp_path / "a").glob("shard=*/*.parquet"):
        assert np.all(np.diff(pq.ParquetFile(path).read(["slot"])["slot"]) > 0)

    keys = [key for key, _ in order(shards_df) if key is not None and 100 <= key < 2000]
    assert (
        abs(np.corrcoef(keys, range(len(keys)))[0, 1]) < 0.12
        and 0.45 < np.mean(np.diff(keys) > 0) < 0.55
    )
    rerun_df = write_shuffled_shards(
        make_documents_df(spark, ROWS[::-1]).coalesce(1),
        f"{tmp_path}/b",
        7,
        bucket_bytes=5000,
    )
    assert (
        order(shards_df)
        == order(rerun_df)
        != order(write_shuffled_shards(documents_df, f"{tmp_path}/c", 7, seed=1))
    )


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    rows = [*ROWS[16:], *[(None, "the same row")] * 600]
    output_rows = write_shuffled_shards(
        make_documents_df(spark, rows), f"{tmp_path}/out", 8
    ).collect()
    assert_balanced_and_contiguous(output_rows, 8)
    assert (
        min(
            Counter(row.shard for row in output_rows if row.doc_id is None)[shard]
            for shard in range(8)
        )
        > 45
    )


def test_handles_fewer_rows_than_shards_and_rejects_existing_path(spark, tmp_path):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS[:3])
    assert_balanced_and_contiguous(
        write_shuffled_shards(documents_df, f"{tmp_path}/out", 16).collect(), 16
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_shuffled_shards(documents_df, f"{tmp_path}/out", 16)
