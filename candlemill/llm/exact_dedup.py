"""Incremental exact deduplication using an extendible hash index on shared storage.

Texts are compared byte for byte, and null is treated as empty. Among duplicates, the row with the largest key is
kept. Null keys rank lowest, and ties on the key are broken by a hash of the remaining columns.

A map-side combine reduces each batch to one row per distinct text, so even a text that makes up a third of the corpus
is shuffled only once per batch. Each owner task handles one range of hash keys and inserts its rows in key order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.relational import aggregate
from candlemill.llm.columns import column, pack_columns, utf8_bytes
from candlemill.llm.extendible_hash import (
    KEY_BITS,
    Bucket,
    Directory,
    iter_entries,
    read_bucket,
)
from candlemill.operators.lookup import salted_join
from candlemill.session import get_shuffle_partitions
from candlemill.sources.filesystem import exists, escape_glob, list_directory
from candlemill.sources.scratch import new_scratch_path, staged

_DIRECTORY_SCHEMA = "owner int, prefix long, depth int, file string"


@dataclass(frozen=True)
class TextIndex:
    """An index of the distinct texts added so far, with the row count and retained row for each.

    ``buckets`` stores the entries, and ``directories`` stores one versioned bucket manifest per ``add``. A failed
    ``add`` leaves the index unchanged. Concurrent writers are not supported, and all inputs must have the same columns.
    Setting ``hash_bits`` below 63 causes more hash collisions, which lengthens chains but does not affect results.
    """

    spark: SparkSession
    folder: str
    key: str = "doc_id"
    text: str = "text"
    bucket_bytes: int = 8 << 20
    hash_bits: int = KEY_BITS

    def add(self, documents: DataFrame) -> "TextIndex":
        """Insert all rows, rewriting only the affected buckets. Texts are shuffled once."""
        buckets = self.buckets()
        # The first load fixes the number of owners. From then on, each has at least one bucket in the manifest.
        max_owner = buckets.agg(F.max("owner")).first()[0]
        owner_bits = (
            get_shuffle_partitions(self.spark) - 1 if max_owner is None else max_owner
        ).bit_length()
        entries = self._entries(documents)
        combined = entries.mapInArrow(_combine_duplicates, entries.schema.toNullable())
        routed = combined.selectExpr(
            f"int(shiftright(key, {KEY_BITS - owner_bits})) AS owner", "*"
        )
        partitioned = routed.unionByName(
            buckets, allowMissingColumns=True
        ).repartitionById(1 << owner_bits, "owner")
        indexer = _make_range_indexer(
            f"{self.folder}/buckets", entries.columns, owner_bits, self.bucket_bytes
        )
        version = (
            max(
                map(int, list_directory(self.spark, f"{self.folder}/directories")),
                default=-1,
            )
            + 1
        )
        manifest = partitioned.sortWithinPartitions("key").mapInArrow(
            indexer, _DIRECTORY_SCHEMA
        )
        manifest.write.parquet(f"{self.folder}/directories/{version:08d}")
        return self

    def buckets(self) -> DataFrame:
        """Read the latest committed bucket manifest: ``owner``, ``prefix``, ``depth`` and ``file`` (null if empty)."""
        for name in sorted(
            list_directory(self.spark, f"{self.folder}/directories"), reverse=True
        ):
            if exists(self.spark, f"{self.folder}/directories/{name}/_SUCCESS"):
                return self.spark.read.schema(_DIRECTORY_SCHEMA).parquet(
                    escape_glob(f"{self.folder}/directories/{name}")
                )
        return self.spark.createDataFrame([], _DIRECTORY_SCHEMA).limit(0)

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of already indexed ``documents``.

        If several rows share the retained key and text, exactly one is kept. Rows are joined to entries on hash key and
        SHA-256, a pair verified at write time to identify a single text, so texts are not shuffled again.
        """
        join_key = "struct(key, sha256) AS address"
        entries = self._read(
            documents, "key", "sha256", "keep_id", "group_size"
        ).selectExpr(join_key, "*")
        rows = documents.select(
            column(self.key),
            self._hash_key(),
            F.unhex(F.sha2(utf8_bytes(self.text), 256)),
        )
        # A unique row id distinguishes fully identical rows, so salting spreads them across tasks like other duplicates.
        row_id_expr = "monotonically_increasing_id() AS serial"
        rows = staged(
            rows.toDF("id", "key", "sha256").selectExpr("id", join_key, row_id_expr)
        )
        retained_rows = aggregate(
            rows, ["address"], "max(struct(id, serial)).serial AS elected"
        )
        groups = (
            entries.drop("key", "sha256").hint("merge").join(retained_rows, "address")
        )
        is_kept = "id <=> keep_id AND serial = elected"
        return (
            salted_join(rows, groups, "address", "serial")
            .selectExpr(
                "id", "keep_id", "group_size", is_kept, "lower(hex(address.sha256))"
            )
            .toDF(self.key, "keep_id", "group_size", "kept", "text_sha256")
        )

    def survivors(self, template: DataFrame) -> DataFrame:
        """Read the deduplicated rows directly from the buckets, using the schema of the input ``template``."""
        rows = self._read(template, "keep_id", "text", "others")
        packed_names = iter(rows.schema["others"].dataType.names[1:])
        indexed = {
            self.key: F.col("keep_id"),
            self.text: F.when(~F.col("others.text_is_null"), F.col("text")),
        }
        cols = (
            indexed[name] if name in indexed else F.col(f"others.{next(packed_names)}")
            for name in template.columns
        )
        return rows.select(
            *(
                col.cast(field.dataType).alias(field.name)
                for col, field in zip(cols, template.schema)
            )
        )

    def _hash_key(self) -> Column:
        high_bits = F.shiftrightunsigned(
            F.xxhash64(utf8_bytes(self.text)), 64 - self.hash_bits
        )
        return F.shiftleft(high_bits, KEY_BITS - self.hash_bits)

    def _entries(self, documents: DataFrame) -> DataFrame:
        """Convert each row to an index entry with a group size of 1."""
        other_cols = [
            name for name in documents.columns if name not in (self.key, self.text)
        ]
        payload = pack_columns(
            other_cols, column(self.text).isNull().alias("text_is_null")
        )
        tiebreak = F.xxhash64(F.to_json(payload))
        cols = (
            self._hash_key(),
            utf8_bytes(self.text),
            F.lit(1).cast("long"),
            column(self.key),
            tiebreak,
            payload,
        )
        return documents.select(*cols).toDF(
            "key", "text", "group_size", "keep_id", "tiebreak", "others"
        )

    def _read(self, template: DataFrame, *columns: str) -> DataFrame:
        folder = f"{self.folder}/buckets"
        schema = self._entries(template).withColumn("sha256", F.lit(b"")).schema

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in batch["file"].to_pylist():
                    yield from read_bucket(folder, name, list(columns)).to_batches()

        files = (
            self.buckets()
            .select("file")
            .dropna()
            .repartition(get_shuffle_partitions(self.spark), "file")
        )
        return files.mapInArrow(
            read_files, StructType([schema[name] for name in columns]).toNullable()
        )


def find_duplicate_groups(
    documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build an index in the scratch folder and return ``TextIndex.verdicts`` for every row, including duplicates.

    Null and empty texts form one group, and a text larger than the bucket size gets its own bucket. Identical input
    rows each produce an output row. Other columns are dropped, and empty input returns no rows.
    """
    texts = documents.select(column(key_col), column(text_col))
    return _build_text_index(texts, key_col, text_col).verdicts(texts)


def drop_duplicates(
    documents: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, preserving all columns regardless of their names."""
    return _build_text_index(documents, key_col, text_col).survivors(documents)


def _build_text_index(documents: DataFrame, key_col: str, text_col: str) -> TextIndex:
    spark = documents.sparkSession
    return TextIndex(
        spark, new_scratch_path(spark, "text-index"), key_col, text_col
    ).add(documents)


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = pc.sort_indices(
            batch, [("keep_id", "descending"), ("tiebreak", "descending")]
        ).to_numpy()
        text_codes = batch["text"].dictionary_encode().indices.to_numpy()
        _, first_indices, sizes = np.unique(
            text_codes[order], return_index=True, return_counts=True
        )
        field_index = batch.schema.get_field_index("group_size")
        yield batch.take(order[first_indices]).set_column(
            field_index, batch.schema.field(field_index), pa.array(sizes)
        )


def _make_range_indexer(
    folder: str, columns: list[str], owner_bits: int, bucket_bytes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The owner's manifest rows have null keys, so they sort first.
        buckets, directory = [], None
        for batch in batches:
            num_buckets = batch["key"].null_count
            buckets += [
                Bucket(**row)
                for row in batch[:num_buckets]
                .select(["prefix", "depth", "file"])
                .to_pylist()
            ]
            rows = batch[num_buckets:].select(columns)
            for key, entry in iter_entries(rows):
                directory = directory or Directory(
                    folder, rows.schema, owner_bits, bucket_bytes, buckets
                )
                directory.insert(key, entry)
        buckets = directory.close() if directory else buckets or [Bucket(0, 0)]
        yield pa.record_batch(
            {
                "owner": np.full(
                    len(buckets), TaskContext.get().partitionId(), np.int32
                ),
                "prefix": pa.array([bucket.prefix for bucket in buckets], pa.int64()),
                "depth": pa.array([bucket.depth for bucket in buckets], pa.int32()),
                "file": pa.array([bucket.file for bucket in buckets], pa.string()),
            }
        )

    return index_partition
