"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
stored transposed: each cell holds one position's bit for every language. The bitwise AND of an n-gram's cells is
therefore a bitmask of the languages that contain it. A text's hits are counted per language and corrected for
expected false positives, and the language with the highest count is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.llm.arrays import (
    byte_lengths,
    mix64,
    downcast_large_types,
    iter_chunk_slices,
    sum_segments,
)
from candlemill.llm.columns import column, map_texts, utf8_bytes
from candlemill.llm.words import Words, split_words
from candlemill.sources.scratch import staged, staging_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_HASHES = 3
# Caps the model size at 128 MB with the default number of cells.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for all languages. Model size depends on the number of cells and languages, not on corpus size."""

    languages: tuple[str, ...]  # sorted by amount of training text, descending
    cells: np.ndarray  # language i is stored in bit i % 8 of cells[i // 8, position]
    false_positive_rates: np.ndarray

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of the predicted ``language`` and ``score``, computed over the full text.

        The score is the fraction of the text's n-grams found in the language, corrected for false positives. Ties go to
        the language with more training text. The result is ``und`` with score 0 if the text is null or has no letters,
        or if the model has no languages.
        """
        return map_texts(self._predict, "language string, score double", text_col)

    def accepts(self, text_col: str = "text", min_score: float = 0.1) -> Column:
        """Return whether a text contains a letter and scores at least ``min_score`` for a known language.

        The default threshold only rejects texts in unseen scripts. A model with no languages skips the score check.
        """
        if not self.languages:
            return utf8_bytes(text_col).cast("string").rlike(r"\p{L}")
        prediction = self.predict(text_col)
        return (prediction["language"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        words = split_words(texts)
        ngrams_per_word = np.zeros(len(words.bounds) - 1, np.int64)
        hits_per_word = np.zeros((len(self.languages), len(ngrams_per_word)), np.int32)
        for ngrams, bounds in _hash_word_ngrams(words):
            masks = np.bitwise_and.reduce(
                [
                    self.cells[:, pos]
                    for pos in _hash_positions(ngrams, self.cells.shape[1])
                ]
            )
            ngrams_per_word += np.diff(bounds)
            for index, hits in enumerate(hits_per_word):
                hits += sum_segments((masks[index // 8] >> index % 8) & 1, bounds)
        totals = np.maximum(
            sum_segments(ngrams_per_word[words.sequence], words.offsets), 1
        )
        hit_rates = np.column_stack(
            [
                sum_segments(hits[words.sequence], words.offsets) / totals
                for hits in hits_per_word
            ]
        )
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )

    def _predict(self, texts: list[bytes]) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array(
                [
                    any(map(str.isalpha, text.decode("utf-8", "replace")))
                    for text in texts
                ]
            )
            shares = self.shares(texts)[has_letters]
            languages[has_letters] = np.array(self.languages, object)[
                shares.argmax(axis=1)
            ]
            scores[has_letters] = shares.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    cells: int = 1 << 22,
    min_freq: float = 2e-6,
    max_freq_ratio: float = 4.0,
) -> LanguageModel:
    """Fit the Bloom filters on the n-gram counts of all ``documents`` with a language label and at least one word.

    A language's filter includes n-grams with a relative frequency of at least ``min_freq``, which caps it at
    ``1 / min_freq`` entries. N-grams over ``max_freq_ratio`` times as frequent in another language are excluded to
    filter out quotations and boilerplate. Duplicate rows are all counted, other columns are ignored, and empty input
    yields a model with no languages. Only partial counts are shuffled, never the texts.
    """
    spark = documents.sparkSession
    labelled = documents.select(
        column(language_col).cast("string").alias("language"),
        utf8_bytes(text_col).alias("text"),
    )
    partial_counts = labelled.filter("language IS NOT NULL").mapInArrow(
        _count_ngrams, "language string, gram long, n long"
    )

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(cells, bool)
        bits[
            np.concatenate(
                _hash_positions(ngrams["gram"].to_numpy().view(np.uint64), cells)
            )
        ] = True
        return downcast_large_types(
            pa.table(
                {
                    "language": ngrams["language"][:1],
                    "bits": [np.packbits(bits).tobytes()],
                }
            )
        )

    with staging_scope(spark):
        counts = staged(aggregate(partial_counts, ["language", "gram"], "sum(n) AS n"))
        totals = aggregate(counts, ["language"], "sum(n) AS total")
        languages = [
            row.language
            for row in totals.orderBy(F.desc("total"), "language").take(
                MAX_LANGUAGES + 1
            )
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The column {language_col} holds more than {MAX_LANGUAGES} languages."
            )
        freqs = counts.join(F.broadcast(totals), "language").selectExpr(
            "language", "gram", "n / total AS share"
        )
        candidates = freqs.filter(f"share >= {min_freq}").selectExpr(
            "*", "max(share) OVER (PARTITION BY gram) AS most"
        )
        ngrams_by_language = candidates.filter(
            f"share * {max_freq_ratio} >= most"
        ).groupBy("language")
        filters = ngrams_by_language.applyInArrow(
            build_bloom_filter, "language string, bits binary"
        ).collect()

    bit_slices = np.zeros((-(-len(languages) // 8), cells), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed in filters:
        index, bits = languages.index(language), np.unpackbits(
            np.frombuffer(packed, np.uint8), count=cells
        )
        bit_slices[index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** NUM_HASHES
    return LanguageModel(tuple(languages), bit_slices, fp_rates)


def _hash_word_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hashes of the distinct words and their per-word offsets.

    Each word is padded with a space on both sides, except when computing unigrams.
    """
    yield mix64(words.letters.astype(np.uint64)), words.bounds
    padded = np.insert(
        words.letters, np.repeat(words.bounds, 2)[1:-1], ord(" ")
    ).astype(np.uint64)
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(padded))
    hashes = mix64(padded)
    for n in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = mix64(hashes[:-1] + padded[n - 1 :])
        starts = np.flatnonzero(remaining_chars >= n)
        yield hashes[starts], np.searchsorted(starts, bounds)


def _hash_positions(ngrams: np.ndarray, cells: int) -> list[np.ndarray]:
    """Compute each n-gram's Bloom filter positions by double hashing with the low and high 32 bits of its hash."""
    base = ngrams.astype(np.uint32)
    step = (ngrams >> 32).astype(np.uint32) | 1
    return [(base + i * step) % cells for i in range(NUM_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_chunk_slices(byte_lengths(texts)):
                words = split_words(texts[chunk].to_pylist())
                word_counts = np.bincount(words.sequence)
                for ngrams, bounds in _hash_word_ngrams(words):
                    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(),
                        np.repeat(word_counts, np.diff(bounds)),
                    ).astype(np.int64)
                    labels = pa.repeat(language, len(counts))
                    yield pa.record_batch(
                        {"language": labels, "gram": encoded.dictionary, "n": counts}
                    )
