"""Represent texts as bags of hashed character n-grams."""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUCKET_BITS = 22
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Bags:
    """Sparse count matrix in COO format. Each entry is one occurrence of ``item[i]`` in ``bag[i]``."""

    bag: np.ndarray
    item: np.ndarray
    count: int

    def sizes(self) -> np.ndarray:
        return np.bincount(self.bag, minlength=self.count)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the item values in each bag."""
        return np.bincount(self.bag, values[self.item], self.count)


def word_bags(texts: pa.Array) -> tuple[Bags, pa.Array]:
    """Return each text's bag of lowercased, punctuation-trimmed words, along with the vocabulary."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(tokens.flatten(), punctuation)
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    return (
        Bags(text_indices, encoded.indices.to_numpy(), len(texts)),
        encoded.dictionary,
    )


def subword_bags(words: pa.Array) -> Bags:
    """Return the hash buckets of the character n-grams in each ``<word>``, ordered by word."""
    delimited = "".join(f"<{word}>" for word in words.to_numpy(False))
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2
    word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    remaining_chars = np.cumsum(lengths)[word_indices] - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = []
    for size in range(1, LONGEST_GRAM + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        if size >= SHORTEST_GRAM:
            buckets.append((hashes >> (64 - BUCKET_BITS)).astype(np.int32))
    in_bounds = remaining_chars[:, None] >= np.arange(SHORTEST_GRAM, LONGEST_GRAM + 1)
    ngram_counts = np.clip(remaining_chars - SHORTEST_GRAM + 1, 0, len(buckets))
    return Bags(
        np.repeat(word_indices, ngram_counts),
        np.column_stack(buckets)[in_bounds],
        len(words),
    )
