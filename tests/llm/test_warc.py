import base64
import gzip
import hashlib
import random
from io import BytesIO

import pytest

from candlemill.llm import warc_records
from candlemill.llm.warc import read_archives, restore_payloads, write_archives
from candlemill.llm.warc_records import compress_record, read_records
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_documents_df

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *((key, f"https://example.test/{key}", text) for key, text in EDGE_CASE_ROWS),
    *(
        (100 + key, "https://example.test/hot", "<p>a third of all rows</p>")
        for key in range(12)
    ),
    (20, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (21, "https://example.test/ä b\r\nWARC-Type: forged", "x"),
]


def make_gzip_member(block: bytes, **headers: str) -> bytes:
    return compress_record({"WARC-Type": "resource"} | headers, block, level=6)


def outcome(*members: bytes) -> list[tuple]:
    return [
        (record.status, record.payload)
        for record in read_records(BytesIO(b"".join(members)))
    ]


def replace_in_record(record: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(record).replace(old, new))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 14])
def test_record_framing_is_independent_of_chunk_size(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk_bytes)
    blocks = [
        b"",
        b"\r\n\r\n",
        make_gzip_member(b"an archive inside"),
        random.Random(0).randbytes(3000),
        b"0" * 300_000,
    ]
    members = [make_gzip_member(block) for block in blocks]
    records = list(read_records(BytesIO(b"".join(members))))
    assert [(record.status, record.payload) for record in records] == [
        ("ok", block) for block in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:count])) for count in range(5)
    ]


# These records are intentionally corrupted.
@pytest.mark.parametrize(
    ("damaged", "status"),
    [
        (
            replace_in_record(make_gzip_member(b"abc"), b"abc", b"abd"),
            "bad_block_digest",
        ),
        (
            make_gzip_member(b"abc", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "bad_payload_digest",
        ),
        (
            replace_in_record(make_gzip_member(b"abc"), b"Length: 3", b"Length: 2"),
            "bad_framing",
        ),
        (
            replace_in_record(
                make_gzip_member(b"abc"), b"Length: 3", b"Length: 99999999999"
            ),
            "bad_framing",
        ),
        (
            replace_in_record(make_gzip_member(b"abc"), b"Length: 3", b"Length: -3"),
            "bad_framing",
        ),
        (gzip.compress(b"no record at all"), "bad_framing"),
        (make_gzip_member(b"abc")[:-8] + bytes(8), "bad_gzip"),
        (b"stray bytes \x1f\x8b\x08\xff with a false signature", "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_without_affecting_adjacent_records(
    damaged, status
):
    before, corrupt, after = outcome(
        make_gzip_member(b"before"), damaged, make_gzip_member(b"after")
    )
    assert (before, corrupt[0], after) == (("ok", b"before"), status, ("ok", b"after"))


def test_handles_truncated_and_empty_archives():
    assert outcome(make_gzip_member(b"whole"), make_gzip_member(b"cut")[:-3]) == [
        ("ok", b"whole"),
        ("truncated", None),
    ]
    assert outcome() == []


def test_reads_format_variants_from_other_writers():
    record = b"WARC/1.0\r\nwarc-block-digest:\r\n SHA-256:%s\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    assert (
        outcome(gzip.compress(record % hashlib.sha256(b"hi").hexdigest().encode() * 2))
        == [("ok", b"hi")] * 2
    )


def test_pages_round_trip_with_one_response_per_payload(spark, tmp_path):
    folder = tmp_path / "archives"
    write_archives(
        make_documents_df(spark, PAGES, SCHEMA), f"file://{folder}", archive_bytes=2000
    )
    records = restore_payloads(read_archives(spark, f"file://{folder}")).collect()
    assert to_multiset(
        (row.key and int(row.key), row.payload.decode()) for row in records
    ) == to_multiset((key, html or "") for key, _, html in PAGES)
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    assert len(responses) == len({html or "" for *_, html in PAGES})
    assert (
        len({row.record_id for row in records}) == len(PAGES)
        and len({row.archive for row in records}) > 4
    )
    for row in records:
        keys = [
            key
            for key, _, html in PAGES
            if (html or "").encode() == row.payload and key is not None
        ]
        response = responses[row.refers_to_record or row.record_id]
        assert response.key == (str(max(keys)) if keys else None)
        assert row.refers_to_key == (
            response.key if row.record_type == "revisit" else None
        )
        assert (row.status, row.payload_bytes) == ("ok", len(row.payload))
        assert (
            row.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
    urls = {row.key: row.url for row in records}
    assert (urls["20"], urls["21"]) == (
        "about:blank",
        "https://example.test/ä%20b%0D%0AWARC-Type:%20forged",
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"a third")
            for path in folder.glob("*.warc.gz")
        )
        == 1
    )


def test_small_payloads_are_not_deduplicated_and_orphan_archives_are_ignored(
    spark, tmp_path
):
    pages_df = make_documents_df(
        spark,
        [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")],
        SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    (tmp_path / "out" / "lost-attempt.warc.gz").write_bytes(make_gzip_member(b"stray"))
    records_df = read_archives(spark, f"{tmp_path}/out").select("key", "refers_to_key")
    assert to_multiset(records_df) == to_multiset(
        [("1", None), ("2", None), ("3", "4"), ("4", None)]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/out")


def test_reads_all_third_party_archives_recursively(spark, tmp_path):
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a.warc.gz").write_bytes(
        make_gzip_member(b"one") + make_gzip_member(b"two")
    )
    (tmp_path / "b.warc.gz").write_bytes(make_gzip_member(b"three")[:20])
    records_df = read_archives(spark, str(tmp_path)).selectExpr(
        "status", "string(payload)"
    )
    assert to_multiset(records_df) == to_multiset(
        [("ok", "one"), ("ok", "two"), ("truncated", None)]
    )
