"""Raw token id files: concatenated documents stored as little-endian uint16 or uint32 values.

The files have no header, so ``numpy.memmap`` can read them directly. The ``.u16`` or ``.u32`` suffix gives the width.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from candlemill.llm import shared_files
from candlemill.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    byte_lengths,
    downcast_large_types,
    iter_chunk_slices,
)
from candlemill.llm.tokenization import Encoder
from candlemill.session import get_shuffle_partitions

FILE_BYTES = 128 << 20
# Shard id = partition id * SHARDS_PER_TASK + file index within the task.
SHARDS_PER_TASK = 1 << 20


def write_token_ids(
    texts: DataFrame, encoder: Encoder, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Tokenize each row's binary ``text`` in partition order, write the ids, and return their locations.

    The result has ``key``, ``shard``, ``file``, ``offset`` (in tokens) and ``n_tokens``. A task rolls over to a new file
    once the current one reaches ``file_bytes``. Every evaluation writes new files, so materialize the result first.
    """
    suffix = f".u{8 * encoder.dtype.itemsize}"

    def encode_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        shard = TaskContext.get().partitionId() * SHARDS_PER_TASK
        shard_bytes = 0
        for batch in batches:
            for chunk in iter_chunk_slices(
                byte_lengths(batch["text"]) + 1, min(2 * CHUNK_BYTES, file_bytes)
            ):
                ids, bounds = encoder.encode(batch["text"][chunk].to_pylist())
                yield shard, batch["key"][chunk], ids, bounds
                shard_bytes += ids.nbytes
                if shard_bytes >= file_bytes:
                    shard, shard_bytes = shard + 1, 0

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(encode_chunks(batches), lambda chunk: chunk[0]):
            name = shared_files.unique_file_name(f"{shard:013d}", suffix)
            offset = 0
            with shared_files.create(f"{folder}/{name}") as file:
                for _, keys, ids, bounds in chunks:
                    file.write(ids)
                    location = {
                        "key": keys,
                        "shard": np.full(len(keys), shard),
                        "file": pa.repeat(name, len(keys)),
                    }
                    yield pa.record_batch(
                        location
                        | {"offset": offset + bounds[:-1], "n_tokens": np.diff(bounds)}
                    )
                    offset += len(ids)

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        write_shards,
        f"key {key_type}, shard long, file string, offset long, n_tokens long",
    )


def read_token_ids(spans: DataFrame, folder: str) -> DataFrame:
    """Add an ``ids`` column with the ``n_tokens`` ids at ``offset`` in ``file``, encoded as little-endian uint32.

    Only span metadata is shuffled. Each task reads its files sequentially and skips unreferenced ranges.
    """

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name = batch["file"][0].as_py()
            dtype = np.dtype("<u2" if name.endswith(".u16") else "<u4")
            starts, sizes = (
                batch["offset"].to_numpy() * dtype.itemsize,
                batch["n_tokens"].to_numpy(),
            )
            order = np.argsort(starts)
            with shared_files.open_file(f"{folder}/{name}") as file:
                for indices in (
                    order[chunk] for chunk in iter_chunk_slices(sizes[order])
                ):
                    content = shared_files.read_ranges(
                        file, starts[indices], sizes[indices] * dtype.itemsize
                    )
                    ids = to_binary_array(
                        np.frombuffer(content, dtype).astype("<u4"),
                        sizes_to_offsets(sizes[indices]),
                    )
                    yield downcast_large_types(
                        batch.take(indices).append_column("ids", ids)
                    )

    # Span rows are tiny compared to the ids they reference, so AQE must not coalesce these partitions by size.
    partitioned = spans.repartition(
        get_shuffle_partitions(spans.sparkSession), "file"
    ).sortWithinPartitions("file", "offset")
    return partitioned.groupBy("file").applyInArrow(
        read_spans, StructType(list(spans.schema)).add("ids", BinaryType())
    )
