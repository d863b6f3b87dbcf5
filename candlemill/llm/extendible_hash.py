"""One partition of an extendible hash index of texts (Fagin et al., 1979), with buckets on shared storage.

A key's leading bits select its owner partition, and the following bits select a slot in that partition's directory.
Several slots may point to one bucket. A bucket over capacity splits on its next bit, and the directory doubles first
if the local depth equals the global depth. Texts with colliding keys are chained and compared byte for byte.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.llm import shared_files

KEY_BITS = 63
# At this depth the directory stops doubling, and buckets grow past their capacity instead.
MAX_DEPTH = 20
# Estimated overhead per entry, excluding its text.
ENTRY_BYTES = 512


@dataclass(slots=True)
class Entry:
    """A distinct text with its row count and retained row."""

    text: bytes
    group_size: int
    keep_id: Any
    tiebreak: int
    others: pa.Scalar

    def absorb(self, duplicate: "Entry") -> None:
        """Merge a duplicate entry, summing the counts and keeping the row with the largest id. Null ids rank lowest."""
        self.group_size += duplicate.group_size
        if duplicate._rank() > self._rank():
            self.keep_id, self.tiebreak, self.others = (
                duplicate.keep_id,
                duplicate.tiebreak,
                duplicate.others,
            )

    def _rank(self) -> tuple:
        return self.keep_id is not None, self.keep_id, self.tiebreak


@dataclass(slots=True)
class Bucket:
    """Entries whose ``depth`` key bits after the owner bits equal ``prefix``, stored in ``file`` or loaded as ``chains``."""

    prefix: int
    depth: int
    file: str | None = None
    chains: dict[int, list[Entry]] | None = None
    weight: int = 0


def iter_entries(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, Entry]]:
    """Iterate over the rows as ``(key, entry)`` pairs."""
    field_values = (
        rows[name].to_pylist() for name in ("text", "group_size", "keep_id", "tiebreak")
    )
    return zip(rows["key"].to_pylist(), map(Entry, *field_values, rows["others"]))


class Directory:
    """Inserts entries while holding one bucket in memory. With ascending keys, each bucket is read and written once.

    Bucket files are copy-on-write, so earlier versions of the index remain intact if the task fails.
    """

    def __init__(
        self,
        folder: str,
        schema: pa.Schema,
        owner_bits: int,
        capacity: int,
        buckets: Iterable[Bucket],
    ):
        self.folder = folder
        self.schema = schema
        self.owner_bits = owner_bits
        self.capacity = capacity
        buckets = list(buckets) or [Bucket(0, 0)]
        self.depth = max(bucket.depth for bucket in buckets)
        self.slots = [buckets[0]] * (1 << self.depth)
        for bucket in buckets:
            self._point_to(bucket)
        self.current: Bucket | None = None

    def insert(self, key: int, entry: Entry) -> None:
        """Upsert ``entry``: merge it into the entry with identical text, or append it to the chain for ``key``."""
        bucket = self.slots[self._prefix(key, self.depth)]
        if bucket is not self.current:
            self._store(self.current)
            self.current = self._load(bucket)
        chain = bucket.chains.setdefault(key, [])
        for existing in chain:
            if existing.text == entry.text:
                existing.absorb(entry)
                return
        chain.append(entry)
        bucket.weight += _estimate_entry_bytes([entry])
        while (
            self.current.weight > self.capacity
            and len(self.current.chains) > 1
            and self.current.depth < MAX_DEPTH
        ):
            children = self._split(self.current)
            self.current = children.pop(self._prefix(key, self.current.depth + 1) % 2)
            self._store(*children)

    def close(self) -> list[Bucket]:
        """Flush the current bucket and return all buckets."""
        self._store(self.current)
        self.current = None
        return list({id(bucket): bucket for bucket in self.slots}.values())

    def _prefix(self, key: int, depth: int) -> int:
        return (key >> (KEY_BITS - self.owner_bits - depth)) % (1 << depth)

    def _point_to(self, bucket: Bucket) -> None:
        num_slots = 1 << (self.depth - bucket.depth)
        self.slots[bucket.prefix * num_slots : (bucket.prefix + 1) * num_slots] = [
            bucket
        ] * num_slots

    def _split(self, bucket: Bucket) -> list[Bucket]:
        if bucket.depth == self.depth:
            self.slots = [target for target in self.slots for _ in range(2)]
            self.depth += 1
        children = [
            Bucket(2 * bucket.prefix + bit, bucket.depth + 1, chains={})
            for bit in range(2)
        ]
        for key, chain in bucket.chains.items():
            child = children[self._prefix(key, bucket.depth + 1) % 2]
            child.chains[key] = chain
            child.weight += _estimate_entry_bytes(chain)
        for child in children:
            self._point_to(child)
        return children

    def _load(self, bucket: Bucket) -> Bucket:
        bucket.chains, bucket.weight = {}, 0
        if bucket.file:
            for key, entry in iter_entries(read_bucket(self.folder, bucket.file)):
                bucket.chains.setdefault(key, []).append(entry)
                bucket.weight += _estimate_entry_bytes([entry])
        return bucket

    def _store(self, bucket: Bucket | None) -> None:
        if bucket is None or not bucket.chains:
            return
        keys, entries = zip(
            *((key, entry) for key, chain in bucket.chains.items() for entry in chain)
        )
        columns = {"key": keys} | {
            name: [getattr(entry, name) for entry in entries]
            for name in Entry.__slots__
        }
        digests = [hashlib.sha256(entry.text).digest() for entry in entries]
        if len(set(zip(keys, digests))) < len(entries):
            raise RuntimeError("Two different texts share their key and their SHA-256.")
        table = pa.table(columns, self.schema).append_column(
            "sha256", pa.array(digests)
        )
        bucket.file, bucket.chains = (
            shared_files.unique_file_name(f"{min(keys):016x}", ".parquet"),
            None,
        )
        with shared_files.create(f"{self.folder}/{bucket.file}") as file:
            pq.write_table(
                table,
                file,
                compression="zstd",
                use_dictionary=False,
                write_statistics=False,
            )


def read_bucket(
    folder: str, file_name: str, columns: list[str] | None = None
) -> pa.Table:
    """Read the entries from a bucket's Parquet file."""
    with shared_files.open_file(f"{folder}/{file_name}") as file:
        return pq.ParquetFile(file).read(columns, use_threads=False)


def _estimate_entry_bytes(entries: list[Entry]) -> int:
    return sum(len(entry.text) + ENTRY_BYTES for entry in entries)
