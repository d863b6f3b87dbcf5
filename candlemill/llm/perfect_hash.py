"""A minimal perfect hash function built from a cascade of bit arrays (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and sets the bits that exactly one key maps to. A key's slot is
its bit's rank, i.e. the number of set bits before it. This takes about 3.3 bits per key and 1.6 probes per lookup.
"""

from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import sizes_to_offsets, mix64

BITS_PER_UNPLACED_KEY = 2
# Each level assigns about 60% of its keys, so only keys with identical hashes reach this limit.
MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys, each represented by two uint64 hashes, to slots 0 to n - 1 without collisions."""

    level_words: np.ndarray
    marks: np.ndarray

    @classmethod
    def build(cls, hash1: np.ndarray, hash2: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys. The result is independent of key order."""
        levels = [np.zeros(0, "<u8")] * MAX_LEVELS
        for level in range(MAX_LEVELS):
            if not len(hash1):
                return cls(
                    np.array([len(words) for words in levels], "<i8"),
                    np.concatenate(levels),
                )
            num_bits = -(-BITS_PER_UNPLACED_KEY * len(hash1) // 64) * 64
            positions = _hash_positions(hash1, hash2, level, num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels[level] = np.packbits(is_unique, bitorder="little").view("<u8")
            hash1 = hash1[~is_unique[positions]]
            hash2 = hash2[~is_unique[positions]]
        raise ValueError("The keys of a perfect hash function must be distinct.")

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        return cls(
            np.frombuffer(data, "<i8", MAX_LEVELS),
            np.frombuffer(data, "<u8", offset=8 * MAX_LEVELS),
        )

    def to_bytes(self) -> bytes:
        """Serialize the number of 64-bit words per level, followed by the bit arrays."""
        return self.level_words.tobytes() + self.marks.tobytes()

    def slots(self, hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys get -1 or another key's slot, so detecting them needs a fingerprint."""
        ranks = sizes_to_offsets(np.bitwise_count(self.marks))
        level_offsets = sizes_to_offsets(self.level_words)
        slots = np.full(len(hash1), -1)
        pending = np.arange(len(hash1))
        for level in np.flatnonzero(self.level_words).tolist():
            positions = _hash_positions(
                hash1[pending], hash2[pending], level, 64 * int(self.level_words[level])
            )
            word_idx = level_offsets[level] + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self.marks[word_idx] & mask != 0
            slots[pending[is_set]] = (
                ranks[word_idx] + np.bitwise_count(self.marks[word_idx] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _hash_positions(
    hash1: np.ndarray, hash2: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (mix64(hash1 ^ mix64(hash2 + level)) % num_bits).astype(np.int64)
