"""Writes web pages to WARC archives with payload deduplication, and reads archives into a DataFrame.

An archive is the unit of parallelism: each is written by one task and read sequentially by one task.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.functions.relational import aggregate
from candlemill.llm import shared_files
from candlemill.llm.arrays import CHUNK_BYTES, byte_lengths, iter_chunk_slices
from candlemill.llm.columns import column, utf8_bytes
from candlemill.llm.warc_records import (
    Record,
    encode_base32,
    compress_record,
    content_length,
    read_records,
)
from candlemill.operators.lookup import salted_join
from candlemill.session import get_shuffle_partitions
from candlemill.sources.filesystem import exists, escape_glob

# The leading underscore stops Spark and other tools from reading the manifest as an archive.
MANIFEST = "_archives"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "key": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to_key": pa.string(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 6,
) -> None:
    """Write one record per row to archives in a new ``folder``, rolling over at about ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest key becomes the response
    record, and the rest, including exact duplicates of it, become revisit records. Null keys sort first, null HTML is
    written as empty, and a null URL as ``about:blank``. Spaces and control characters in URLs are percent-encoded.
    Pages are never split across records. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        bytes_written = 0
        for batch in batches:
            for chunk in iter_chunk_slices(byte_lengths(batch["payload"])):
                for page in batch[chunk].to_pylist():
                    member = _build_page_record(page, date, level)
                    yield bytes_written // archive_bytes, member
                    bytes_written += len(member)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(iter_gzip_members(batches), lambda pair: pair[0]):
            name = shared_files.unique_file_name("pages", ".warc.gz")
            with shared_files.create(f"{folder}/{name}") as archive:
                for _, member in group:
                    archive.write(member)
            yield pa.record_batch({"name": [name]})

    df = pages.select(column(key), column(url).cast("string"), utf8_bytes(html)).toDF(
        "key", "url", "payload"
    )
    _mark_revisits(df, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    ).write.parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one verified row per record from the manifest's archives, or all under ``folder`` if it has no manifest.

    ``payload`` is the HTTP body, and is null for revisit records. ``payload_digest`` and ``payload_bytes`` describe
    the full payload either way. Corruption never fails the job and is always reported: see ``Record.status``.
    """
    if exists(spark, f"{folder}/{MANIFEST}"):
        manifest = spark.read.schema("name string").parquet(
            f"{escape_glob(folder)}/{MANIFEST}/*.parquet"
        )
        paths = manifest.select(F.concat(F.lit(f"{folder}/"), "name").alias("path"))
    else:
        files = spark.read.load(
            escape_glob(folder),
            "binaryFile",
            pathGlobFilter="*.warc.gz",
            recursiveFileLookup=True,
        )
        paths = files.select("path")
    return paths.repartition(get_shuffle_partitions(spark)).mapInArrow(
        _read, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill each revisit from ``read_archives`` with its response's payload, or null if that is missing or corrupt."""
    is_revisit = "record_type <=> 'revisit'"
    responses = records.where("record_type = 'response' AND status = 'ok'")
    originals = aggregate(
        responses, ["record_id AS refers_to_record"], "first(payload) AS original"
    )
    restored = salted_join(
        records.where(is_revisit),
        originals,
        "refers_to_record",
        "archive, offset",
        "left",
    )
    restored = restored.withColumn("payload", F.col("original")).select(records.columns)
    return records.where(f"NOT {is_revisit}").union(restored)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``response``, the canonical page for each payload, and a ``revisit`` flag for its duplicates.

    Duplicate payloads are salted by page key and URL to avoid skew. The canonical page is chosen from the maximum of
    each salt bucket, so no task processes all duplicates, and payloads are shuffled only once.
    """
    salt = f"pmod(xxhash64(key, url), {get_shuffle_partitions(pages.sparkSession)}) AS salt"
    pages = pages.selectExpr(
        "struct(key, url) AS page",
        "payload",
        "unhex(sha2(payload, 256)) AS digest",
        salt,
    )
    candidates = aggregate(pages, ["digest", "salt"], "max(page) AS best")
    canonical_pages = candidates.selectExpr(
        "digest", "salt", "max(best) OVER (PARTITION BY digest) AS response"
    )
    window = "(PARTITION BY digest, salt ORDER BY page)"
    joined = pages.join(canonical_pages, ["digest", "salt"])
    ranked = joined.selectExpr(
        "*", f"row_number() OVER {window} - rank() OVER {window} AS repeat"
    )
    return ranked.selectExpr(
        "page",
        "response",
        "repeat",
        "length(payload) AS size",
        "unhex(sha1(payload)) AS sha1",
        f"size >= {min_revisit_bytes} AND (page != response OR repeat > 0) AS revisit",
        "if(revisit, X'', payload) AS payload",
    )


def _build_page_record(row: dict, date: str, level: int) -> bytes:
    def make_record_id(page: dict, duplicate_index: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page, duplicate_index, row['sha1'], date))).urn}>"

    def encode_uri(page: dict) -> str:
        return _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        )

    def encode_key(page: dict) -> str | None:
        return None if page["key"] is None else quote(str(page["key"]))

    headers = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": make_record_id(row["page"], row["repeat"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(row["page"]),
        "WARC-Payload-Digest": f"sha1:{encode_base32(row['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-Key": encode_key(row["page"]),
    }
    if row["revisit"]:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(row["response"], 0),
            "WARC-Refers-To-Target-URI": encode_uri(row["response"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-Key": encode_key(row["response"]),
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return compress_record(headers, http_head.encode() + row["payload"], level)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with BufferedReader(shared_files.open_file(path), CHUNK_BYTES) as archive:
            for record in read_records(archive):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"") + 1024
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload
    return {
        "archive": path,
        "offset": record.offset,
        "status": record.status,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "key": get_header("page-key") and unquote(get_header("page-key")),
        "refers_to_record": get_header("warc-refers-to"),
        "refers_to_key": get_header("refers-to-page-key")
        and unquote(get_header("refers-to-page-key")),
        "content_type": record.http_headers.get(
            "content-type", get_header("content-type")
        ),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": (
            content_length(record.http_headers) if payload is None else len(payload)
        ),
        "payload": payload,
    }
