"""Hashed word shingles for a chunk of texts, used to compute passage-level MinHash signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import mix64, lengths_to_offsets, lengths_to_segment_ids, ranges
from adtally.llm.words import hash_strings, split_words


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes in text order. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(cls, texts: pa.Array) -> "Shingles":
        """Build single-word shingles (unigrams) from ``texts``."""
        words = split_words(texts)
        counts = np.bincount(words.row, minlength=len(texts))
        return cls(
            hash_strings(words.vocabulary)[words.entry], lengths_to_offsets(counts)
        )

    def of_text(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def widened(self, width: int) -> "Shingles":
        """Combine unigrams into shingles of ``width`` words. Shorter texts yield no shingles."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        ngram_hashes = self.hashes
        for shift in range(1, width):
            ngram_hashes = mix64(ngram_hashes[:-1]) ^ self.hashes[shift:]
        return Shingles(
            ngram_hashes[ranges(self.offsets[:-1], counts)], lengths_to_offsets(counts)
        )

    def passages(
        self, length: int, min_shingles: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts with at least ``min_shingles`` shingles into passages of ``length`` shingles.

        Returns each passage's row index and a hash matrix with one column per passage. The last
        passage of a text is padded with its final shingle, which does not affect its MinHash.
        """
        shingle_counts = np.diff(self.offsets)
        passage_counts = np.where(
            shingle_counts >= min_shingles, -(-shingle_counts // length), 0
        )
        rows = lengths_to_segment_ids(passage_counts)
        starts = self.offsets[rows] + length * ranges(0, passage_counts)
        indices = np.minimum(
            starts + np.arange(length)[:, None], self.offsets[rows + 1] - 1
        )
        return rows, self.hashes[indices]


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 64-bit hash space."""
    return mix64(np.arange(count)) | np.uint64(1)
