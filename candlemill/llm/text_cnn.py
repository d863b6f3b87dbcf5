"""A convolutional text classifier in numpy (Kim, 2014) on hashed word embeddings.

A word's vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms share the
features of their stem. Filters of several widths are convolved over the full text, k-max pooling keeps each filter's
top activations, and a logistic layer turns those into a score. Unlike plain max pooling, k-max pooling
(Kalchbrenner et al., 2014) can distinguish a single ambiguous word from several.
"""

from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    iter_chunk_slices,
)
from candlemill.llm.words import hash_spans, split_words

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_NUM_FEATURES = 1 + len(STEM_LENGTHS)
# Positions convolved per chunk, to bound memory use on long texts.
_STRETCH = 8192
# Minimum document frequency for a bucket to be randomly initialised, so rare words cannot raise a score by chance.
_COMMON_TEXTS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and SGD hyperparameters.

    ``peaks`` is the k of k-max pooling; 1 gives plain max pooling.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 3
    steps: int = 600
    batch_size: int = 32
    rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class _Texts:
    """Texts encoded as embedding bucket ids. Bucket 0 is always zero, and the padding word (id 0) uses only that."""

    buckets: np.ndarray  # one row per word
    sequence: np.ndarray  # word id at each position
    offsets: np.ndarray  # text i is sequence[offsets[i]:offsets[i + 1]]

    @classmethod
    def of(cls, texts: Sequence[bytes], buckets: int, padding: int) -> "_Texts":
        """Encode ``texts``, appending ``padding`` padding words to each so that no window spans two texts."""
        # Growable buffers avoid the second copy that concatenating a list of arrays would need.
        bucket_ids = array("i", [0] * _NUM_FEATURES)
        sequence = array("i")
        sizes = []
        for chunk in iter_chunk_slices([len(text) for text in texts]):
            words = split_words(texts[chunk])
            starts = words.bounds[:-1, None]
            word_ends = words.bounds[1:, None]
            span_ends = np.hstack([word_ends, starts + STEM_LENGTHS])
            hashes = hash_spans(words.letters, starts, np.minimum(span_ends, word_ends))
            hashes[:, 0] = mix64(hashes[:, 0])
            word_ids = np.insert(
                words.sequence + len(bucket_ids) // _NUM_FEATURES,
                np.repeat(words.offsets[1:], padding),
                0,
            )
            sequence.frombytes(word_ids.astype(np.intc).tobytes())
            bucket_ids.frombytes(
                np.where(span_ends <= word_ends, hashes % (buckets - 1) + 1, 0)
                .astype(np.intc)
                .tobytes()
            )
            sizes.extend(np.diff(words.offsets) + padding)
        return cls(
            np.asarray(bucket_ids).reshape(-1, _NUM_FEATURES),
            np.asarray(sequence),
            sizes_to_offsets(sizes),
        )

    def take(self, indices: np.ndarray) -> "_Texts":
        """Select the texts at ``indices`` and drop unused words from the vocabulary."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        word_ids, sequence = np.unique(
            self.sequence[concat_ranges(self.offsets[indices], sizes)],
            return_inverse=True,
        )
        return _Texts(self.buckets[word_ids], sequence, sizes_to_offsets(sizes))


@dataclass
class TextCnn:
    """The network weights. Narrow filters are zero-padded on the right to the maximum width."""

    embeddings: np.ndarray  # shape: (buckets, dimensions)
    filters: np.ndarray  # shape: (filters, kernel size, dimensions)
    filter_biases: np.ndarray
    weights: np.ndarray  # shape: (k, filters)
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        pooled, _ = self._pool(
            _Texts.of(texts, len(self.embeddings), self.filters.shape[1])
        )
        return self._output(pooled)

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5
            * ((pooled.astype(np.float64) * self.weights).sum(axis=(1, 2)) + self.bias)
        )

    def _pool(self, texts: _Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ReLU activations and their window start positions, both shaped (texts, k, filters)."""
        (k, num_filters), kernel_size = self.weights.shape, self.filters.shape[1]
        vectors = sum(
            self.embeddings.take(buckets, axis=0) for buckets in texts.buckets.T
        )
        windows = np.lib.stride_tricks.sliding_window_view(texts.sequence, kernel_size)
        flat_filters = self.filters.reshape(num_filters, -1)
        filter_ids = np.arange(num_filters)
        pooled = np.full((len(texts.offsets) - 1, k, num_filters), -np.inf, np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        for i, (text_start, text_end) in enumerate(
            zip(texts.offsets[:-1], texts.offsets[1:] - kernel_size + 1)
        ):
            maxima, starts = [], []
            for start in range(text_start, text_end, _STRETCH):
                chunk = windows[start : min(start + _STRETCH, text_end)]
                activations = (
                    flat_filters @ vectors.take(chunk, axis=0).reshape(len(chunk), -1).T
                )
                for _ in range(k):
                    best = activations.argmax(axis=1)
                    maxima.append(activations[filter_ids, best])
                    starts.append(start + best)
                    activations[filter_ids, best] = -np.inf
            top_k = np.argsort(np.negative(maxima), axis=0, kind="stable")[:k]
            pooled[i], positions[i] = (
                np.array(maxima)[top_k, filter_ids],
                np.array(starts)[top_k, filter_ids],
            )
        return np.maximum(pooled + self.filter_biases, 0), positions

    def _descend(
        self, texts: _Texts, labels: np.ndarray, filter_mask: np.ndarray, rate: float
    ) -> None:
        """Run one SGD step on the log loss. Gradients flow only through the windows selected by pooling."""
        pooled, positions = self._pool(texts)
        grad_logits = (self._output(pooled) - labels) / len(labels)
        grad_pooled = grad_logits[:, None, None] * self.weights * (pooled > 0)
        buckets = texts.buckets[
            texts.sequence[positions[..., None] + np.arange(self.filters.shape[1])]
        ]
        grad_filters = np.einsum(
            "npf,npftd->ftd", grad_pooled, self.embeddings[buckets].sum(axis=-2)
        )
        word_updates = (rate * grad_pooled[..., None, None] * self.filters).astype(
            np.float32
        )
        # Update one dimension at a time: a 1-D scatter is many times faster in numpy than a 2-D one.
        for dimension, updates in zip(
            self.embeddings.T, np.moveaxis(word_updates, -1, 0)
        ):
            np.subtract.at(
                dimension, buckets.ravel(), np.repeat(updates, _NUM_FEATURES)
            )
        self.embeddings[0] = 0
        self.filters -= rate * grad_filters * filter_mask
        self.filter_biases -= rate * grad_pooled.sum(axis=(0, 1))
        self.weights -= rate * np.einsum("n,npf->pf", grad_logits, pooled)
        self.bias -= rate * grad_logits.sum()


def train_cnn(
    texts: Sequence[bytes],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train a network on texts labelled 0 or 1. Training is deterministic.

    Unless both classes are present, every text gets the same score: near 1 if all labels are 1, otherwise near 0.
    """
    rng = np.random.default_rng(training.seed)
    widths = np.repeat(training.widths, training.filters_per_width)
    filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), training.dimensions))
    filters[:, :, 0] += 1 / widths[:, None]
    network = TextCnn(
        embeddings=np.zeros((training.buckets, training.dimensions), np.float32),
        filters=(filters * filter_mask).astype(np.float32),
        filter_biases=np.zeros(len(widths), np.float32),
        weights=np.zeros((training.peaks, len(widths))),
        bias=float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))),
    )
    if not 0 < labels.sum() < len(labels):
        return network
    examples = _Texts.of(texts, training.buckets, widths.max())
    doc_freq = np.zeros((2, training.buckets), np.float32)
    for label, start, stop in zip(labels, examples.offsets[:-1], examples.offsets[1:]):
        doc_freq[label, examples.buckets[examples.sequence[start:stop]]] += 1
    doc_freq[:, 0] = 0
    frequent_buckets = np.flatnonzero(doc_freq.sum(axis=0) >= _COMMON_TEXTS)
    network.embeddings[frequent_buckets] = rng.normal(
        0, 0.2, (len(frequent_buckets), training.dimensions)
    )
    network.embeddings[:, 0] = _score_buckets(doc_freq, labels.mean())
    # Downsample very long texts instead of truncating them, so they cannot dominate training time.
    sample_weights = 1 / np.maximum(np.diff(examples.offsets), _STRETCH)
    batches = rng.choice(
        len(labels),
        (training.steps, training.batch_size),
        p=sample_weights / sample_weights.sum(),
    )
    for step, batch in enumerate(map(np.unique, batches)):
        lr_decay = min(1.0, 2 - 2 * step / training.steps)
        network._descend(
            examples.take(batch), labels[batch], filter_mask, training.rate * lr_decay
        )
    return network


def _score_buckets(doc_freq: np.ndarray, base_rate: float) -> np.ndarray:
    """Score how well each bucket predicts label 1, from 0 to 1.

    The score is the Wilson lower bound on the bucket's precision, rescaled against ``base_rate`` and squared. It
    initialises one embedding dimension, because pooling backpropagates only to each filter's top windows. With random
    initialisation, those rarely contain the word that explains the label, and the network memorises the training set.
    """
    count = np.maximum(doc_freq.sum(axis=0), 1)
    z = 2.0
    wilson = (
        doc_freq[1]
        + z * z / 2
        - z * np.sqrt(doc_freq[1] * doc_freq[0] / count + z * z / 4)
    ) / (count + z * z)
    return np.square(np.maximum(wilson - base_rate, 0) / (1 - base_rate))
