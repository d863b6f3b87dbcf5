import copy
import random

import numpy as np
import pytest

from candlemill.llm import text_cnn, toxicity
from candlemill.llm.text_cnn import TrainingConfig, _Texts, train_cnn
from candlemill.llm.toxicity import calibrate_thresholds, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING_CONFIG = TrainingConfig(buckets=1 << 16, steps=150)


def make_text_with_words(seed: int, *words: str) -> str:
    tokens = generate_text(seed, 30).split()
    for i, word in enumerate(words):
        tokens.insert(random.Random(seed).randrange(10) + 15 * i, word)
    return " ".join(tokens)


# "Grumblewick" and its variants are placeholders for toxic words.
def make_labeled_example(seed: int) -> tuple[str, int]:
    suffix = ("s", "en", "ish")[seed % 3]
    return (
        (make_text_with_words(seed, f"Grumblewick{suffix},"), 1)
        if seed % 4 == 0
        else (make_text_with_words(seed), 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(100 + seed, *make_labeled_example(seed)) for seed in range(200)]
    labels = [(key, label) for key, _, label in rows] + [
        (None, 1),
        (101, None),
        (100, 0),
        (9, 0),
        (9, 0),
        (77, 1),
    ]
    documents_df = make_documents_df(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    return fit_toxicity(
        documents_df,
        make_df(spark, LABEL_SCHEMA, labels),
        training=FAST_TRAINING_CONFIG,
    )


def test_classifies_unseen_texts_correctly(spark, model):
    rows = [make_labeled_example(seed)[::-1] for seed in range(1000, 1100)]
    scores = (
        make_documents_df(spark, rows, "label int, text string")
        .select("label", model.score())
        .collect()
    )
    assert all((score >= 0.5) == label for label, score in scores)


def test_detects_unseen_variant_at_end_of_long_text(model):
    long_text = generate_text(5, 30_000)
    clean_score, toxic_score = model.network.scores(
        [long_text.encode(), f"{long_text} grumblewickery".encode()]
    )
    assert clean_score < 0.5 <= toxic_score


def test_batched_scores_match_individual_scores(model):
    texts = [
        b"grumblewicks",
        b"",
        generate_text(1).encode(),
        b"grumblewicken " + generate_text(2).encode(),
    ]
    np.testing.assert_allclose(
        model.network.scores(texts), [model.network.scores([text])[0] for text in texts]
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scores = (
        make_documents_df(spark, EDGE_CASE_ROWS).select("text", model.score()).collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert len({score for text, score in scores if not text}) == 1


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    def make_text(seed: int) -> bytes:
        return (
            make_text_with_words(seed, "soggy turnip")
            if seed % 2
            else make_text_with_words(seed, "turnip", "soggy")
        ).encode()

    network = train_cnn(
        [*map(make_text, range(1000))],
        np.arange(1000) % 2,
        TrainingConfig(buckets=1 << 16),
    )
    assert (
        np.mean(
            (network.scores([*map(make_text, range(2000, 2200))]) >= 0.5)
            == np.arange(200) % 2
        )
        > 0.95
    )


def test_k_max_pooling_distinguishes_single_from_repeated_ambiguous_word():
    def make_text(seed: int) -> bytes:
        return make_text_with_words(
            seed, *["grumblewick"] * (0, 2, 1, 3)[seed % 4]
        ).encode()

    network = train_cnn(
        [*map(make_text, range(400))], np.arange(400) % 2, FAST_TRAINING_CONFIG
    )
    assert (
        (network.scores([*map(make_text, range(2000, 2200))]) >= 0.5)
        == np.arange(200) % 2
    ).all()


def test_scores_are_independent_of_convolution_chunk_size(model, monkeypatch):
    texts = [
        b"",
        b"kra",
        make_text_with_words(1, "grumblewicks", "grumblewicken").encode(),
        generate_text(2, 500).encode(),
    ]
    expected = model.network.scores(texts)
    monkeypatch.setattr(text_cnn, "_STRETCH", 2)
    np.testing.assert_allclose(model.network.scores(texts), expected, rtol=1e-4)


def test_training_step_matches_numerical_gradient(model):
    network = copy.deepcopy(model.network)
    labels = np.array([0, 1])
    texts = [make_labeled_example(0)[0].encode(), make_labeled_example(1)[0].encode()]
    # Add noise to break max-pooling ties between windows, where the loss is not differentiable.
    network.embeddings[1:] += np.random.default_rng(0).normal(
        0, 0.1, network.embeddings[1:].shape
    )
    updated_network = copy.deepcopy(network)
    updated_network._descend(
        _Texts.of(texts, len(network.embeddings), 3), labels, 1, rate=1.0
    )
    for name in ("embeddings", "filters", "filter_biases", "weights"):
        params = getattr(network, name)
        gradient = getattr(network, name) - getattr(updated_network, name)
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            params[index] += delta
            losses.append(-np.log(np.abs(1 - labels - network.scores(texts))).mean())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[index], rel=0.02
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        toxicity,
        "train_cnn",
        lambda texts, labels, training: samples.append((texts, [*labels])),
    )
    documents_df = make_documents_df(
        spark, [(key, f"{key:03d}" * (30 if key % 2 else 1)) for key in range(100)]
    )
    labels_df = make_df(spark, LABEL_SCHEMA, [(key, key % 2) for key in range(100)])
    for num_partitions in (1, 5):
        fit_toxicity(
            documents_df.repartition(num_partitions),
            labels_df,
            max_examples=20,
            max_bytes=500,
        )
    assert samples[0] == samples[1] and samples[0][1] == [0] * 20 + [1] * 5


def test_predicts_non_toxic_when_trained_without_labels(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    labels_df = make_df(spark, LABEL_SCHEMA, [])
    ((score,),) = to_multiset(
        documents_df.select(
            fit_toxicity(documents_df, labels_df, training=FAST_TRAINING_CONFIG).score()
        )
    )
    assert score < 0.5


def test_calibrated_thresholds_separate_classes_per_language(spark):
    cases = [
        ("shy", 0.1, 0),
        ("shy", 0.301, 1),
        ("loud", 0.701, 0),
        ("loud", 0.9, 1),
        (None, 0.2, 0),
        (None, 1.0, 1),
    ]
    rows = [
        (key, *case)
        for key, case in enumerate(cases * 20 + [("rare", 0.01, 1), ("rare", 0.0, 0)])
    ]
    scored_df = make_df(
        spark, "doc_id long, lang string, score double", [row[:3] for row in rows]
    )
    thresholds = calibrate_thresholds(
        scored_df, make_df(spark, LABEL_SCHEMA, [(row[0], row[3]) for row in rows])
    )
    assert thresholds.by_language == {"shy": 0.3, "loud": 0.705}
    applied_thresholds = dict(
        scored_df.select("lang", thresholds.of()).distinct().collect()
    )
    assert applied_thresholds == {"shy": 0.3, "loud": 0.705, "rare": 0.3, None: 0.3}
