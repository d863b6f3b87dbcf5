"""A tokenised corpus stored as raw token id shards, with a minimal perfect hash index for constant-time key lookup.

A store's folder contains:

- ``ids``: the raw shards, which hold the documents in ascending key order when concatenated;
- ``hashes``: the index, hash-partitioned by key. Each part is a perfect hash function followed by one slot per key
  with its 64-bit fingerprint, shard, offset and length;
- ``shards``, ``parts`` and ``keys``: Parquet tables that list the valid files and the stored keys.

A lookup reads one hash function of bounded size, one slot and the document's token ids, regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.llm import shared_files
from candlemill.llm.arrays import downcast_large_types
from candlemill.llm.columns import column, utf8_bytes
from candlemill.llm.id_files import (
    FILE_BYTES,
    SHARDS_PER_TASK,
    read_token_ids,
    write_token_ids,
)
from candlemill.llm.perfect_hash import PerfectHash
from candlemill.llm.tokenization import Encoder
from candlemill.operators.lookup import skew_safe_join
from candlemill.operators.numbering import with_cumulative_offsets
from candlemill.session import get_shuffle_partitions
from candlemill.sources.filesystem import exists, escape_glob
from candlemill.sources.scratch import staged, staging_scope

# A slot stores a document's offset in 32 bits.
MAX_SHARD_BYTES = 1 << 32
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i8"), ("offset", "<u4"), ("n_tokens", "<u4")]
)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store written by ``write_token_store``. Its folder may be moved or copied."""

    spark: SparkSession
    folder: str

    def keys(self, key: str = "doc_id") -> DataFrame:
        """Return each stored document's ``key`` and ``copy``, its index among the documents with that key."""
        return self._table("keys").toDF(key, "copy")

    def fetch(
        self, keys_df: DataFrame, key: str = "doc_id", copy: str | None = None
    ) -> DataFrame:
        """Look up the keys of ``keys_df`` in the index and read their documents from the shards.

        The result has ``key``, ``copy``, ``start`` (the token count of all preceding documents), ``n_tokens`` and
        ``ids`` (little-endian unsigned 32-bit integers). Unknown keys are dropped and repeated requests are
        deduplicated. If no ``copy`` column is given, each key resolves to its first document.
        """
        parts = self._table("parts")
        key_type = self._table("keys").schema["key"].dataType
        copy_index = column(copy) if copy else F.lit(0)
        requests = (
            keys_df.select(column(key).cast(key_type), copy_index.cast("long"))
            .toDF("key", "copy")
            .distinct()
        )
        part_count = parts.selectExpr("coalesce(max(part_count), 1)").first()[0]
        keys_with_parts = skew_safe_join(
            _add_key_hashes(requests, part_count), parts, "part", spread_by="hash"
        )
        schema = f"key {key_type.simpleString()}, copy long, shard long, offset long, n_tokens long"
        slots = keys_with_parts.groupBy("part").applyInArrow(
            _make_slot_reader(f"{self.folder}/hashes"), schema
        )
        spans = skew_safe_join(
            slots, self._table("shards"), "shard", spread_by="offset"
        )
        result = read_token_ids(spans, f"{self.folder}/ids").selectExpr(
            "key", "copy", "before + offset", "n_tokens", "ids"
        )
        return result.toDF(key, "copy", "start", "n_tokens", "ids")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.folder}/{name}"))


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = FILE_BYTES,
    part_keys: int = 1 << 18,
) -> TokenStore:
    """Tokenise each text without truncation, append ``end_id``, and write a store to a new ``folder``.

    A null or empty text encodes to just the end id. Null keys are valid and sort first. Rows with duplicate keys are
    all stored, with a zero-based ``copy`` index ordered by text hash. Documents are never split, so a shard may
    exceed ``shard_bytes``. Other columns are ignored, and empty input produces an empty store.
    Texts are shuffled once, to range-partition them by key; token ids are never shuffled.
    """
    if not 0 < shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(f"A shard has from 1 to {MAX_SHARD_BYTES} bytes.")
    spark = documents.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    store = TokenStore(spark, folder)
    num_partitions = get_shuffle_partitions(spark)
    sort_keys = ("key", F.xxhash64("text"))
    texts = documents.select(column(key).alias("key"), utf8_bytes(text).alias("text"))
    sorted_df = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with staging_scope(spark):
        spans = staged(
            write_token_ids(
                sorted_df,
                Encoder.load(spark, tokenizer_path, end_id),
                f"{folder}/ids",
                shard_bytes,
            )
        )
        shards = aggregate(spans, ["shard", "file"], "sum(n_tokens) AS size")
        shards = with_cumulative_offsets(
            shards, "shard", "size", "before", 1024 * SHARDS_PER_TASK
        )
        shards.drop("size").write.parquet(f"{folder}/shards")

        records = staged(_number_duplicate_keys(spans.drop("file")))
        records.select("key", "copy").write.parquet(f"{folder}/keys")
        part_count = max(-(-records.count() // part_keys), num_partitions)
        writer = _make_part_writer(f"{folder}/hashes")
        parts = (
            _add_key_hashes(records, part_count)
            .groupBy("part")
            .applyInArrow(writer, "part int, file string, slots_at long")
        )
        parts.withColumn("part_count", F.lit(part_count)).write.parquet(
            f"{folder}/parts"
        )
    return store


def _number_duplicate_keys(spans: DataFrame) -> DataFrame:
    """Add ``copy``: the row's index within its key and writer task, plus the key's row count in preceding tasks."""
    spans = spans.selectExpr("*", f"shard div {SHARDS_PER_TASK} AS task")
    task_offsets = aggregate(spans, ["key", "task"], "count(*) AS n").selectExpr(
        "task",
        "key AS continued",
        "sum(n) OVER (PARTITION BY key ORDER BY task) - n AS earlier",
    )
    # Safe to broadcast: keys are range-partitioned, so at most one key per task also occurs in a preceding task.
    joined = spans.join(F.broadcast(task_offsets.filter("earlier > 0")), "task", "left")
    local_index_expr = (
        "row_number() OVER (PARTITION BY key, task ORDER BY shard, offset) - 1"
    )
    copy_expr = (
        f"{local_index_expr} + if(key <=> continued, coalesce(earlier, 0), 0) AS copy"
    )
    return joined.selectExpr("key", copy_expr, "shard", "offset", "n_tokens")


def _add_key_hashes(keys_df: DataFrame, part_count: int) -> DataFrame:
    # Spark's hash skips nulls, so hash a null indicator as well.
    hash_exprs = (
        f"xxhash64('{name}', key IS NULL, key, copy) AS {name}"
        for name in ("hash", "fingerprint")
    )
    return keys_df.selectExpr(
        "*", *hash_exprs, f"int(pmod(hash, {part_count})) AS part"
    )


def _get_hash_pair(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [rows[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint")]


def _make_part_writer(folder: str) -> Callable[[pa.Table], pa.Table]:
    def write_part(records: pa.Table) -> pa.Table:
        perfect_hash = PerfectHash.build(*_get_hash_pair(records))
        slots = np.empty(records.num_rows, _SLOT_DTYPE)
        slot_ids = perfect_hash.slots(*_get_hash_pair(records))
        for field in _SLOT_DTYPE.names:
            slots[field][slot_ids] = records[field].to_numpy()
        name = shared_files.unique_file_name(
            f"{records['part'][0].as_py():08d}", ".mph"
        )
        header = perfect_hash.to_bytes()
        with shared_files.create(f"{folder}/{name}") as file:
            file.write(header + slots.tobytes())
        return pa.table(
            {"part": records["part"][:1], "file": [name], "slots_at": [len(header)]}
        )

    return write_part


def _make_slot_reader(
    folder: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            header_size = batch["slots_at"][0].as_py()
            with shared_files.open_file(f"{folder}/{batch['file'][0].as_py()}") as file:
                slot_ids = PerfectHash.from_bytes(file.read_at(header_size, 0)).slots(
                    *_get_hash_pair(batch)
                )
                batch, starts = (
                    batch.filter(slot_ids >= 0),
                    header_size + slot_ids[slot_ids >= 0] * _SLOT_DTYPE.itemsize,
                )
                content = shared_files.read_ranges(
                    file, starts, np.full(len(starts), _SLOT_DTYPE.itemsize)
                )
            slots = np.frombuffer(content, _SLOT_DTYPE)
            spans = {
                field: slots[field].astype(np.int64)
                for field in ("shard", "offset", "n_tokens")
            }
            candidates = downcast_large_types(
                pa.record_batch({"key": batch["key"], "copy": batch["copy"]} | spans)
            )
            yield candidates.filter(
                slots["fingerprint"] == batch["fingerprint"].to_numpy()
            )

    return read_slots
