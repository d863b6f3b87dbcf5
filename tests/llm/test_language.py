import re
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.language import fit_language_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    make_documents_df,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (seed, generate_text(seed, 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "north"), (1, "", "silent"), (2, "xyzzy " * 50, None)]
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows, SCHEMA)
    )


def extract_ngrams(text: str) -> list[str]:
    words = re.findall(r"[^\W\d_]+", text.lower())
    padded_ngrams = [
        f" {word} "[i : i + n]
        for word in words
        for n in (2, 3, 4)
        for i in range(len(word) + 3 - n)
    ]
    return [*"".join(words), *padded_ngrams]


def exact_ngram_coverage(text: str, languages: tuple[str, ...]) -> list[float]:
    counts = {
        lang: Counter(
            ngram
            for _, body, label in TRAINING_ROWS
            if label == lang
            for ngram in extract_ngrams(body)
        )
        for lang in languages
    }
    totals = {lang: counts[lang].total() for lang in languages}

    def contains_ngram(lang: str, ngram: str) -> bool:
        frequencies = {
            other: counts[other][ngram] / totals[other] for other in languages
        }
        return frequencies[lang] > 0 and 4 * frequencies[lang] >= max(
            frequencies.values()
        )

    return [
        np.mean([contains_ngram(lang, ngram) for ngram in extract_ngrams(text)])
        for lang in languages
    ]


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (seed, generate_text(seed, 3 + seed % 9, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = (
        make_documents_df(spark, rows, SCHEMA).select("lang", model.predict()).collect()
    )
    assert all(
        prediction.language == lang and 0.8 < prediction.score <= 1
        for lang, prediction in predictions
    )


def test_bloom_filter_coverage_matches_exact_ngram_coverage(model):
    text = f"{generate_text(200)} {generate_text(201, 30, 'south')}, {generate_text(202, 10, 'east')}! xyzzy"
    np.testing.assert_allclose(
        model.shares([text.encode()])[0],
        exact_ngram_coverage(text, model.languages),
        atol=1e-6,
    )


def test_coverage_is_corrected_for_bloom_filter_false_positives(spark):
    undersized_model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS, SCHEMA), cells=509
    )
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FFF, 20_000)
    assert undersized_model.false_positive_rates.min() > 0.3
    assert (
        np.abs(undersized_model.shares(["".join(map(chr, code_points)).encode()])).max()
        < 0.05
    )


def test_bitmasks_support_more_than_eight_languages(spark):
    rows = [
        (n, " ".join(chr(0x3B1 + n) * size for size in range(1, 6)), f"tongue{n}")
        for n in range(11)
    ]
    documents = make_documents_df(spark, rows, SCHEMA)
    predictions = documents.select(
        "lang", fit_language_model(documents).predict()
    ).collect()
    assert all(lang == prediction.language for lang, prediction in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 20_000)} {generate_text(2, 60_000, 'south')}"
    assert (
        make_documents_df(spark, [(1, text)])
        .select(model.predict())
        .first()[0]
        .language
        == "south"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "́́")]
    predictions = (
        make_documents_df(spark, rows).select("text", model.predict()).collect()
    )
    assert len(predictions) == len(rows)
    for text, prediction in predictions:
        assert (prediction.language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= prediction.score <= 1


def test_accepts_only_texts_in_known_languages(spark, model):
    rows = [
        (1, generate_text(300)),
        (1, generate_text(300)),
        (None, generate_text(301, 5, "east")),
        (3, "日本語の文章"),
        (4, None),
        (5, "12 34"),
    ]
    assert to_multiset(
        make_documents_df(spark, rows).filter(model.accepts()).select("doc_id", "text")
    ) == to_multiset(rows[:3])


def test_tie_break_prefers_language_with_more_training_text(spark):
    documents = make_documents_df(
        spark, [(1, "same", "few"), (2, "same same", "many")], SCHEMA
    )
    assert to_multiset(
        documents.select(fit_language_model(documents).predict()["language"])
    ) == {("many",): 2}


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, [], SCHEMA))
    assert tuple(
        make_documents_df(spark, [(1, "word")]).select(model.predict()).first()[0]
    ) == ("und", 0.0)
    assert to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS[:4])
        .filter(model.accepts())
        .select("doc_id")
    ) == {(4,): 1}
