"""Encodes texts on executors using a tokenizer file from the ``tokenizers`` library.

The library encodes about 1 MB/s per core. A lowercasing BPE that drops whitespace gives a word the same ids in any
context, so with such a tokenizer each distinct word is encoded once and cached, which is several times faster.
"""

import json
import os
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlemill.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    from_binary_array,
)

# Number of words whose token ids are cached per Python worker (about 80 MB).
WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64

# The normalizers and pre-tokenizers that identify a lowercasing BPE with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A byte-level vocabulary maps non-printing Latin-1 bytes to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

_SPACE, _LETTER, _DIGIT, _SIGN, _UNUSUAL = range(5)
# The fast path covers ASCII and the UTF-8 bytes of Latin-1 letters from U+00C0 up. Unlisted bytes are _UNUSUAL,
# including the apostrophe (which can start a contraction) and "<" (which can start an added token).
_BYTES_BY_CLASS = {
    _SPACE: string.whitespace.encode(),
    _LETTER: (
        string.ascii_letters
        + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
    ).encode(),
    _DIGIT: string.digits.encode(),
    _SIGN: string.punctuation.encode().translate(None, b"'<"),
}
_BYTE_CLASS_TABLE = bytes(
    next((kind for kind in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[kind]), _UNUSUAL)
    for byte in range(256)
)
_LOWERCASE_TABLE = bytes.maketrans(
    _BYTES_BY_CLASS[_LETTER], _BYTES_BY_CLASS[_LETTER].decode().lower().encode()
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """Encodes each text to the library's token ids, without adding special tokens, and appends ``end_id``."""

    shared: Broadcast
    dtype: np.dtype
    end_id: int
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoder":
        """Load the tokenizer on the driver and broadcast it, so executors do not need the file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        # Python workers reuse broadcast values across tasks, so the word cache persists too.
        broadcast = spark.sparkContext.broadcast((tokenizer, {}))
        return cls(
            broadcast,
            dtype,
            end_id,
            _encodes_word_by_word(json.loads(tokenizer.to_str())),
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts`` without truncation and return the concatenated token ids and per-text offsets."""
        end_token = np.array([self.end_id], self.dtype).tobytes()
        if self.by_word:
            words, sequence, offsets = _split(texts)
            parts = pa.array(
                [*self._remembered_ids(words), end_token], pa.large_binary()
            )
            parts = parts.take(np.insert(sequence, offsets[1:], len(words)))
            offsets = offsets + np.arange(len(offsets))
        else:
            parts = pa.array(
                [self._ids(text) + end_token for text in texts], pa.large_binary()
            )
            offsets = np.arange(len(texts) + 1)
        ids, part_offsets = from_binary_array(parts, self.dtype)
        return ids, part_offsets[offsets]

    def _remembered_ids(self, words: np.ndarray) -> list[bytes]:
        tokenizer, cache = self.shared.value
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        tokenize = tokenizer.model.tokenize
        token_ids = list(map(cache.get, words))
        for i in [i for i, ids in enumerate(token_ids) if ids is None]:
            word = words[i]
            if _UNUSUAL in word.translate(_BYTE_CLASS_TABLE):
                token_ids[i] = self._ids(word)
            else:
                tokens = tokenize(word.decode("latin-1").translate(_BYTE_TO_CODEPOINT))
                token_ids[i] = np.array(
                    [token.id for token in tokens], self.dtype
                ).tobytes()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = token_ids[i]
        return token_ids

    def _ids(self, text: bytes) -> bytes:
        tokenizer, _ = self.shared.value
        encoding = tokenizer.encode(
            text.decode("utf-8", "replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype).tobytes()


def _split(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words of ``texts``, the word index at each position, and per-text offsets into the indices.

    Whitespace-delimited spans are lowercased and split to match ``_WORD_PATTERN``, ready for the tokenizer's model.
    Spans containing an ``_UNUSUAL`` byte are left unchanged for the library to normalise and split.
    """
    joined = b" ".join([b"", *texts, b""])
    classes, content = (
        np.frombuffer(joined.translate(table), np.uint8).copy()
        for table in (_BYTE_CLASS_TABLE, _LOWERCASE_TABLE)
    )
    non_space = classes != _SPACE
    spaces = np.flatnonzero(~non_space)
    next_space = np.unique(np.searchsorted(spaces, np.flatnonzero(classes == _UNUSUAL)))
    fallback_indices = concat_ranges(
        spaces[next_space - 1] + 1, spaces[next_space] - spaces[next_space - 1] - 1
    )
    classes[fallback_indices], content[fallback_indices] = (
        _UNUSUAL,
        np.frombuffer(joined, np.uint8)[fallback_indices],
    )
    is_word_start = non_space & ((classes != np.roll(classes, 1)) | (classes == _DIGIT))
    content = content[non_space]
    encoded = to_binary_array(
        content, np.append(np.flatnonzero(is_word_start[non_space]), len(content))
    ).dictionary_encode()
    offsets = np.searchsorted(
        np.flatnonzero(is_word_start),
        sizes_to_offsets([len(text) + 1 for text in texts]),
    )
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        offsets,
    )


def _encodes_word_by_word(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+", token["content"]) for token in config["added_tokens"]
        )
    )
