"""Per-document shingling and MinHash sketches for near-deduplication, computed on executors."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

PARITY_WORDS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and MinHash LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent. Text is split into words on ASCII whitespace, and only A-Z are
    lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it is blank.

    Each half key hashes ``half_rows`` MinHash values, and each pair of the ``halves`` half keys
    forms the bucket key of one LSH table. The defaults therefore build 496 tables of 8 rows from
    128 MinHash values instead of 3,968, with a false negative rate of about one in a million at 80
    percent similarity. A lower threshold needs a smaller ``half_rows`` or a larger ``halves``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    halves: int = 32
    half_rows: int = 4
    seed: int = 0

    def miss_chance(self) -> float:
        """Return the probability that a pair at the threshold shares fewer than two half keys."""
        match_prob = (self.min_percent / 100) ** self.half_rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, text: bytes) -> dict:
        """Compute a text's shingle count, shingle set digest, half keys and parity bitmap.

        Each shingle flips one bit of the bitmap, so the Hamming distance between two bitmaps is a
        lower bound on the size of the sets' symmetric difference. This prunes most false positives
        without dropping any true match.
        """
        hashes = self._shingle_hashes(text)
        if not len(hashes):
            return {"n_shingles": 0}
        num_bits = 64 * PARITY_WORDS
        flip_counts = np.bincount(
            (hashes % num_bits).astype(np.intp), minlength=num_bits
        )
        signature = self._minhashes((hashes >> 32).astype(np.uint32))
        half_keys = np.arange(self.halves, dtype=np.uint64) << 32
        for row in signature.reshape(self.half_rows, self.halves):
            half_keys = _mix_hash_bits(half_keys + row)
        return {
            "n_shingles": len(hashes),
            "set_digest": xxh3_128_digest(hashes),
            "halves": half_keys.view(np.int64),
            "parity": np.packbits(flip_counts & 1).view(np.int64),
        }

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = _mix_hash_bits(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def _minhashes(self, hashes: np.ndarray) -> np.ndarray:
        multipliers, offsets = self._permutations
        batch_minima = []
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
            permuted += offsets
            batch_minima.append(permuted.min(axis=1))
        return np.minimum.reduce(batch_minima)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.halves * self.half_rows, 1)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**32, shape, np.uint32
        )
        return multipliers | 1, offsets


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 29)
