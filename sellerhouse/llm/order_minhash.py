"""Order MinHash sketches of word sequences (Marçais et al., Bioinformatics 2019)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sellerhouse.llm.words import hash_columns, mix

_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Computes LSH band keys from a text's k-mers, which are shingles of ``shingle_words`` words.

    A sketch takes the ``sampled`` smallest occurrence-labelled k-mers under one permutation and
    lists them in text order, so two sketches match only on shared k-mers in the same order. A band
    key combines ``sketches_per_band`` sketches. With the defaults, two texts of similarity s share
    a key with probability 1 - (1 - s^6)^32: over 0.9999 at 0.8, and 0.002 at 0.2.
    """

    shingle_words: int = 5
    sampled: int = 3
    sketches_per_band: int = 2
    bands: int = 32

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes in order. Short texts are zero-padded to one shingle."""
        padded = np.zeros(max(len(words), self.shingle_words), np.uint64)
        padded[: len(words)] = words
        count = len(padded) - self.shingle_words + 1
        return hash_columns(
            [padded[shift : shift + count] for shift in range(self.shingle_words)]
        )

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per band. Keys of different bands do not collide."""
        kmers = label_occurrences(shingles)
        batch_size = max(_MAX_BATCH_ELEMENTS // len(kmers), 1)
        batches = (
            self._multipliers[i : i + batch_size]
            for i in range(0, len(self._multipliers), batch_size)
        )
        positions = np.vstack(
            [self._least(batch * kmers.astype(np.uint32)) for batch in batches]
        )
        in_text_order = kmers[np.sort(positions)].reshape(self.bands, -1)
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return hash_columns([band_ids, *in_text_order.T]).view(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        seeds = np.arange(1, self.bands * self.sketches_per_band + 1, dtype=np.uint64)
        return (mix(seeds).astype(np.uint32) | np.uint32(1))[:, None]

    def _least(self, ranks: np.ndarray) -> np.ndarray:
        rows = np.arange(len(ranks))
        positions = np.empty((len(ranks), min(self.sampled, ranks.shape[1])), np.intp)
        for min_positions in positions.T:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[rows, min_positions] = 0xFFFFFFFF
        return positions


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make k-mers distinct by rehashing each duplicate with its number of earlier occurrences."""
    sorted_kmers = np.sort(kmers)
    duplicate_indices = np.flatnonzero(sorted_kmers[1:] == sorted_kmers[:-1]) + 1
    if not len(duplicate_indices):
        return kmers
    prior_counts = duplicate_indices - np.searchsorted(
        sorted_kmers, sorted_kmers[duplicate_indices]
    )
    labelled = kmers.copy()
    positions = np.argsort(kmers, kind="stable")[duplicate_indices]
    labelled[positions] = hash_columns(
        [sorted_kmers[duplicate_indices], prior_counts.astype(np.uint64)]
    )
    return labelled
