from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from candlemill.llm.corpus import PIECE_MODEL
from candlemill.llm.piece_lattice import PieceVocabulary
from candlemill.llm.piece_sampling import PieceSampler
from candlemill.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import make_df


@cache
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(resolve_tokenizer_path(PIECE_MODEL))


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def sample(texts: list[bytes], alpha: float = 0.2):
    return vocabulary().sample(texts, np.arange(len(texts), dtype=np.uint64), alpha)


def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
    splits = [
        (library().piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    ]
    return (
        [
            (piece_id, *rest)
            for piece_id, suffix in splits
            if piece_id
            for rest in enumerate_segmentations(suffix)
        ]
        if text
        else [()]
    )


@pytest.mark.parametrize(
    ("text", "alpha"), [("other", 0.2), ("the  end", 0.1), ("über", 0.0)]
)
def test_sampled_segmentations_match_exact_distribution(text, alpha):
    paths = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [alpha * vocabulary().log_probabilities[list(path)].sum() for path in paths]
    )
    expected = 40_000 * weights / weights.sum()
    counts = Counter(map(tuple, sample([text.encode()] * 40_000, alpha).to_pylist()))
    chi_squared = sum(
        (counts[path] - mean) ** 2 / mean for path, mean in zip(paths, expected)
    )
    assert set(counts) <= set(paths) and chi_squared < len(paths) + 4 * np.sqrt(
        2 * len(paths)
    )


def test_large_alpha_returns_most_probable_segmentation():
    best_path = max(
        enumerate_segmentations("▁unthinkably"),
        key=lambda path: vocabulary().log_probabilities[list(path)].sum(),
    )
    assert set(map(tuple, sample([b"unthinkably"] * 50, alpha=1000).to_pylist())) == {
        best_path
    }


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.text(), st.text(" \n\ta▁é<s>日🙂")), min_size=1, max_size=5)
)
def test_sentencepiece_decodes_samples_to_original_text(texts):
    assert [
        library().decode(ids) or ""
        for ids in sample([text.encode() for text in texts]).to_pylist()
    ] == texts


@settings(deadline=None)
@given(st.lists(st.binary(), min_size=1, max_size=5))
def test_arbitrary_bytes_round_trip(texts):
    assert vocabulary().decode(sample(texts)).to_pylist() == texts


@pytest.mark.parametrize("text", [b"other words", b"-" * 3000, b" " * 3000])
def test_sample_is_independent_of_other_texts_in_batch(text):
    batch_samples = sample(
        [text, *(generate_text(seed).encode() for seed in range(20))]
    )
    assert (
        sample([text])[0] == batch_samples[0]
        and vocabulary().decode(batch_samples)[0].as_py() == text
    )


def test_sampling_is_deterministic_per_key_and_lossless(spark):
    sampler = PieceSampler(vocabulary())
    documents = make_documents_df(spark, EDGE_CASE_ROWS)

    def collect_samples(df, sampler=sampler) -> Counter:
        rows = df.select("doc_id", "text", sampler.encode()).collect()
        return to_multiset((doc_id, text, tuple(ids)) for doc_id, text, ids in rows)

    baseline = collect_samples(documents)
    assert (
        baseline
        == collect_samples(documents.coalesce(1))
        != collect_samples(documents, PieceSampler(vocabulary(), seed=1))
    )
    assert sorted(
        count for (_, text, _), count in baseline.items() if text == generate_text(9)
    ) == [1, 2]
    decoded_df = documents.withColumn("ids", sampler.encode()).select(
        sampler.decode(), sampler.round_trip()["decoded"]
    )
    assert to_multiset(decoded_df) == to_multiset(
        (text or "", text or "") for _, text in EDGE_CASE_ROWS
    )


def test_decode_ignores_null_control_and_out_of_range_ids(spark):
    word_ids = library().encode("word")
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, *word_ids, None, -5, 99_999, 2],)],
    )
    assert to_multiset(ids_df.select(PieceSampler(vocabulary()).decode())) == {
        ("",): 2,
        ("word",): 1,
    }
