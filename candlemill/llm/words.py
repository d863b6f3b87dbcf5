"""Tokenises texts into lower-case words, so that the classifiers process each distinct word only once."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import sizes_to_offsets, deduplicate_segments, mix64

# Base of the polynomial hash. Any odd number has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. A word is a run of letters and combining marks."""

    letters: np.ndarray  # concatenated code points of the distinct words
    bounds: np.ndarray  # distinct word i is letters[bounds[i]:bounds[i + 1]]
    sequence: np.ndarray  # distinct-word index of each token in the texts
    offsets: np.ndarray  # text i is sequence[offsets[i]:offsets[i + 1]]


def split_words(texts: Sequence[bytes]) -> Words:
    """Tokenise UTF-8 ``texts`` into words. Invalid bytes are treated as separators."""
    decoded = [text.decode("utf-8", "replace") for text in texts]
    normalised = _fold(
        np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32)
    )
    in_word = normalised != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in decoded])
    )
    return Words(
        *deduplicate_segments(normalised[in_word], sizes_to_offsets(ends - starts)),
        offsets
    )


def hash_spans(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``letters[start:end]``."""
    powers = np.cumprod(np.full(len(letters), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(letters), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _fold(code_points: np.ndarray) -> np.ndarray:
    """Convert letters and marks to lower case, and map every other code point to zero."""
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup):
        character = chr(code_point)
        lookup[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else 0
        )
    return lookup[code_points]
