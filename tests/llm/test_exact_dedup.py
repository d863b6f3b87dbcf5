import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm.exact_dedup import (
    TextIndex,
    _combine_duplicates,
    find_duplicate_groups,
)
from candlemill.llm.extendible_hash import (
    ENTRY_BYTES,
    KEY_BITS,
    Directory,
    Entry,
    read_bucket,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import setting

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + i, generate_text(i % 70, 5)) for i in range(100)),
    *((300 + n, "hot") for n in range(60)),
]
ENTRY_SCHEMA = pa.schema(
    {"key": pa.int64(), "text": pa.binary()}
    | dict.fromkeys(["group_size", "keep_id", "tiebreak", "others"], pa.int64())
)


def reference_dedup_results(rows: list[tuple]) -> list[tuple]:
    ids_by_text, results = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    return results


def test_duplicate_groups_match_brute_force(spark):
    assert to_multiset(
        find_duplicate_groups(make_documents_df(spark, ROWS))
    ) == to_multiset(reference_dedup_results(ROWS))


def test_identical_rows_are_distributed_across_partitions(spark):
    rows = [(None, "hot")] * 900
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        results = (
            find_duplicate_groups(make_documents_df(spark, rows))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in results) == to_multiset(
        reference_dedup_results(rows)
    )
    assert max(to_multiset(row[-1:] for row in results).values()) < len(rows)


def test_hash_collisions_and_small_buckets_do_not_affect_results(spark, tmp_path):
    documents = make_documents_df(spark, ROWS).withColumn(
        "tags", F.create_map(F.lit("k"), "doc_id")
    )
    index = TextIndex(spark, str(tmp_path), bucket_bytes=2000, hash_bits=5).add(
        documents
    )
    assert index.buckets().agg(F.max("depth")).first()[0] == 3
    assert to_multiset(index.verdicts(documents)) == to_multiset(
        reference_dedup_results(ROWS)
    )
    deduplicated_df = index.survivors(documents)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == documents.dtypes and all(
        row.tags == {"k": row.doc_id} for row in rows
    )
    assert to_multiset(row[:2] for row in rows) <= to_multiset(ROWS)
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in reference_dedup_results(ROWS) if row[3]
    )


def test_incremental_add_is_atomic_and_rewrites_only_affected_buckets(spark, tmp_path):
    index = TextIndex(spark, f"file://{tmp_path}", bucket_bytes=3000).add(
        make_documents_df(spark, ROWS)
    )
    buckets_before = to_multiset(index.buckets())
    with pytest.raises(Exception, match="lost"):
        index.add(
            make_documents_df(spark, ROWS).withColumn(
                "text", F.expr("if(doc_id = 4, raise_error('lost'), text)")
            )
        )
    all_rows = [*ROWS, (999, "hot"), (0, "hot")]
    index.add(make_documents_df(spark, all_rows[-2:]))
    assert (buckets_before - to_multiset(index.buckets())).total() == 1
    assert to_multiset(
        index.verdicts(make_documents_df(spark, all_rows))
    ) == to_multiset(reference_dedup_results(all_rows))


def test_directory_doubles_only_when_splitting_bucket_at_global_depth(tmp_path):
    directory = Directory(str(tmp_path), ENTRY_SCHEMA, 0, ENTRY_BYTES + 10, [])
    depths = []
    for prefix in (0b000, 0b100, 0b001, 0b110):
        directory.insert(
            prefix << KEY_BITS - 3, Entry(bytes([prefix]), 1, prefix, 0, pa.scalar(0))
        )
        depths.append(directory.depth)
    files = {
        f"{bucket.prefix:0{bucket.depth}b}": bucket.file for bucket in directory.close()
    }
    ids_by_prefix = {
        bits: file and read_bucket(str(tmp_path), file)["keep_id"].to_pylist()
        for bits, file in files.items()
    }
    assert depths == [0, 1, 3, 3]
    assert ids_by_prefix == {
        "000": [0b000],
        "001": [0b001],
        "01": None,
        "10": [0b100],
        "11": [0b110],
    }


def test_combiner_emits_one_row_per_text_in_batch():
    documents = [(1, b"a"), (None, b"a"), (5, b"a"), (2, b"b")]
    rows = [
        dict(zip(ENTRY_SCHEMA.names, (7, text, 1, doc_id, 0, 0)))
        for doc_id, text in documents
    ]
    (combined,) = _combine_duplicates(
        iter([pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)])
    )
    assert combined.select(["text", "group_size", "keep_id"]).to_pydict() == {
        "text": [b"a", b"b"],
        "group_size": [3, 1],
        "keep_id": [5, 2],
    }
