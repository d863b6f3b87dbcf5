import shutil
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import shared_files
from candlemill.llm.corpus import WORD_TOKENIZER
from candlemill.llm.perfect_hash import PerfectHash
from candlemill.llm.token_store import TokenStore, write_token_store
from candlemill.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import make_df

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + key, generate_text(key)) for key in range(40)),
    *((50, generate_text(seed, 4)) for seed in range(60)),
]
EDGE_CASE_FRAGMENTS = [
    *"aZ9 \t\n\x0b\x1c\x85\xa0.,'<|>ÀÞßÿ×÷µªİΣǰ̌日🙂",
    "'s",
    "'LL",
    "<|endoftext|>",
    "J̌",
]
TEXT_STRATEGY = (
    st.text()
    | st.text(st.characters(max_codepoint=0x17F))
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, resolve_tokenizer_path(WORD_TOKENIZER), 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_store(
        make_documents_df(spark, ROWS),
        str(store_dir),
        tokenizer_path,
        2,
        shard_bytes=2000,
        part_keys=16,
    )
    return store_dir


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert encoder.by_word
    assert [tuple(ids[start:end].tolist()) for start, end in pairwise(offsets)] == [
        reference_token_ids(text, 2) for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    first_hashes, second_hashes = np.random.default_rng(count).integers(
        0, 2**64, (2, count), np.uint64
    )
    first_hashes[: count // 2] = 7
    serialized = PerfectHash.build(first_hashes, second_hashes).to_bytes()
    assert sorted(
        PerfectHash.from_bytes(serialized).slots(first_hashes, second_hashes)
    ) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 5000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones(2, np.uint64), np.ones(2, np.uint64))


def test_all_rows_round_trip_in_key_order(spark, folder):
    store = TokenStore(spark, str(folder))
    rows = sorted(
        store.fetch(store.keys(), copy="copy").collect(), key=lambda row: row.start
    )
    assert to_multiset(
        (row.doc_id, unpack_token_ids(row.ids)) for row in rows
    ) == to_multiset((key, reference_token_ids(text, 2)) for key, text in ROWS)
    assert [row.doc_id for row in rows] == sorted(
        (key for key, _ in ROWS), key=lambda key: (key is not None, key)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.copy for row in rows if row.doc_id == 50] == list(range(60))
    shards = [np.fromfile(path, "<u2") for path in sorted((folder / "ids").iterdir())]
    assert len(shards) > 4 and tuple(
        np.concatenate(shards).tolist()
    ) == unpack_token_ids(b"".join(row.ids for row in rows))


def test_relocated_store_returns_only_matching_keys_and_ignores_orphan_files(
    spark, folder, tmp_path
):
    relocated_dir = shutil.copytree(folder, tmp_path / "moved")
    # Simulate a partial file left by a failed attempt of the first task.
    (relocated_dir / "ids" / "0000000000000-0.u16").write_bytes(b"\xff" * 7)
    keys_df = make_df(spark, "id int", zip([104, 104, 4, *range(1000, 3000)]))
    actual = TokenStore(spark, str(relocated_dir)).fetch(keys_df, key="id").collect()
    expected = [
        (104, reference_token_ids(generate_text(4), 2)),
        (4, reference_token_ids("one", 2)),
    ]
    assert to_multiset(
        (row.id, unpack_token_ids(row.ids)) for row in actual
    ) == to_multiset(expected)


def test_supports_string_keys_large_token_ids_and_bpe_tokenizer(spark, tmp_path):
    rows = [("b", " Two  words\n"), ("a", None)]
    tokenizer_name = "byte_bpe_50k.json"
    documents_df = make_documents_df(spark, rows, "url string, text string")
    store = write_token_store(
        documents_df,
        f"file:{tmp_path}/store",
        resolve_tokenizer_path(tokenizer_name),
        70_000,
        key="url",
    )
    actual = {
        row.url: unpack_token_ids(row.ids)
        for row in store.fetch(documents_df, key="url").collect()
    }
    assert actual == {
        url: reference_token_ids(text, 70_000, tokenizer_name) for url, text in rows
    }


def test_existing_store_is_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, []),
            str(folder),
            resolve_tokenizer_path(WORD_TOKENIZER),
            2,
        )


def test_read_ranges_coalesces_only_nearby_ranges_and_detects_truncation():
    content, reads = bytes(range(256)) * 1000, []

    class FakeFile:
        def read_at(self, size: int, offset: int) -> bytes:
            reads.append((offset, size))
            return content[offset : offset + size]

    actual = shared_files.read_ranges(
        FakeFile(), np.array([200_000, 3, 10]), np.array([2, 4, 1])
    )
    assert actual == content[200_000:200_002] + content[3:7] + content[
        10:11
    ] and reads == [(3, 8), (200_000, 2)]
    with pytest.raises(EOFError):
        shared_files.read_ranges(FakeFile(), np.array([255_999]), np.array([2]))
