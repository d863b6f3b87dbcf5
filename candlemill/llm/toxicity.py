"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The score depends only on the text. The language only selects the decision threshold, because the classifier is less
confident in languages with less training data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.llm.arrays import downcast_large_types
from candlemill.llm.columns import column, map_texts, utf8_bytes
from candlemill.llm.text_cnn import TextCnn, TrainingConfig, train_cnn
from candlemill.operators.lookup import salted_join
from candlemill.sources.scratch import staged, staging_scope

# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 200
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size is determined by ``TrainingConfig``: 16 MB by default."""

    network: TextCnn

    def score(self, text: str = "text") -> Column:
        """Score the toxicity of each full text from 0 to 1. Null and empty texts are scored as having no words."""
        return map_texts(
            lambda texts: pa.array(self.network.scores(texts)), "double", text
        )


@dataclass(frozen=True)
class Thresholds:
    """The minimum score classified as toxic, by language."""

    by_language: Mapping[str, float]
    default: float

    def of(self, language: str = "lang") -> Column:
        """Return each row's threshold, or the default if its language is null or had too few labels."""
        threshold_map = F.map_from_arrays(
            F.lit(list(self.by_language)).cast("array<string>"),
            F.lit(list(self.by_language.values())).cast("array<double>"),
        )
        return F.coalesce(
            F.try_element_at(threshold_map, column(language).cast("string")),
            F.lit(self.default),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 6_000,
    max_bytes: int = 20 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a seeded sample of untruncated labelled texts: at most ``max_examples`` and ``max_bytes`` per class.

    Labels with a null key or value are ignored, conflicting labels resolve to toxic, and texts are deduplicated
    within each class. If either class is missing, as with empty input, all texts get the same score. The classes are
    sampled separately, so scores do not reflect the base rate of toxic texts; the thresholds account for it.
    """
    key_labels = _aggregate_labels(labels, key, label)
    sample_hash = F.xxhash64("key", F.lit(training.seed))
    clean, toxic = (
        key_labels.filter(f"toxic = {value}").orderBy(sample_hash).limit(max_examples)
        for value in (0, 1)
    )
    texts = documents.select(column(key).alias("key"), utf8_bytes(text).alias("text"))
    sampled = texts.join(F.broadcast(clean.union(toxic)), "key")
    with staging_scope(documents.sparkSession):
        examples = staged(
            sampled.selectExpr(
                "toxic", "xxhash64(text) AS draw", "length(text) AS size", "text"
            )
        )
        class_samples = [
            _sample_within_budget(
                examples.filter(f"toxic = {value}"), max_examples, max_bytes
            )
            for value in (0, 1)
        ]
    targets = np.repeat([0, 1], [len(sample) for sample in class_samples])
    return ToxicityModel(
        train_cnn(class_samples[0] + class_samples[1], targets, training)
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    language: str = "lang",
    score: str = "score",
    label: str = "toxic",
    min_examples: int = 20,
) -> Thresholds:
    """Choose each language's threshold to minimise misclassifications over all labelled rows of ``scored``.

    Ties go to the threshold closest to 0.5. A language needs at least ``min_examples`` rows of each class.
    The default is calibrated on all languages combined, and falls back to 0.5 if there are still too few rows.
    """
    score_bin = F.least(
        F.floor(column(score) * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    binned = scored.select(
        column(key), column(language).cast("string"), score_bin
    ).toDF("key", "language", "step")

    def select_threshold(histogram: pa.Table) -> pa.Table:
        counts = np.zeros((2, THRESHOLD_STEPS))
        counts[histogram["toxic"].to_numpy(), histogram["step"].to_numpy()] = histogram[
            "n"
        ].to_numpy()
        false_positives, true_positives = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        errors = (false_positives + true_positives[0] - true_positives)[1:]
        candidates = np.flatnonzero(errors == errors.min()) + 1
        threshold = (
            candidates[np.abs(candidates - THRESHOLD_STEPS / 2).argmin()]
            / THRESHOLD_STEPS
        )
        result = downcast_large_types(
            pa.table({"language": histogram["language"][:1], "threshold": [threshold]})
        )
        return (
            result
            if min(false_positives[0], true_positives[0]) >= min_examples
            else result[:0]
        )

    with staging_scope(scored.sparkSession):
        labelled = salted_join(
            staged(binned),
            _aggregate_labels(labels, key, label),
            "key",
            "language, step",
        )
        # Also count every row under the null language, which represents all languages combined.
        pooled = labelled.selectExpr(
            "explode(array_distinct(array(language, NULL))) AS language",
            "toxic",
            "step",
        )
        histograms = aggregate(
            pooled, ["language", "toxic", "step"], "count(*) AS n"
        ).groupBy("language")
        rows = histograms.applyInArrow(
            select_threshold, "language string, threshold double"
        ).take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language} holds {MAX_LANGUAGES} languages or more."
        )
    by_language = dict(map(tuple, rows))
    default = by_language.pop(None, 0.5)
    return Thresholds(by_language, default)


def _aggregate_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    valid_df = (
        labels.select(column(key), (column(label).cast("int") != 0).cast("int"))
        .toDF("key", "toxic")
        .dropna()
    )
    return aggregate(valid_df, ["key"], "max(toxic) AS toxic")


def _sample_within_budget(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> list[bytes]:
    """Collect distinct texts in hash order, skipping any that exceed the remaining byte budget."""
    hashes = []
    for text_hash, size in (
        examples.select("draw", "size").distinct().orderBy("draw").take(max_examples)
    ):
        if size <= max_bytes:
            max_bytes -= size
            hashes.append(text_hash)
    hashes_df = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(hashes, pa.int64())})
    )
    rows = (
        examples.join(F.broadcast(hashes_df), "draw")
        .select("draw", "text")
        .dropDuplicates(["draw"])
        .collect()
    )
    return [text for _, text in sorted(rows)]
