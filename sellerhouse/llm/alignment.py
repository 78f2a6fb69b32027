"""Similarity checks for shingle sequences using banded alignment.

Similarity is the fraction of matching columns in the best gapped alignment: c / (n + m - c) for a
longest common subsequence of length c. If shared shingles appear in the same order in both texts,
this equals their Jaccard similarity. Reordering passages lowers it.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from sellerhouse.llm.order_minhash import label_occurrences


def find_spanning_edges(
    texts: Sequence[np.ndarray], components: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar texts that form a spanning forest over ``components``.

    Texts that are already connected are not compared. Nearly all other pairs are pruned using
    parity bitmaps, in which each shingle flips one bit: every differing bit implies a gap.
    """
    components = components.copy()
    lengths = np.array([len(text) for text in texts])
    num_bits = 64 << int(lengths.mean() / 16).bit_length()
    signatures = np.array([_parity_signature(text, num_bits) for text in texts])
    for i in range(1, len(texts)):
        unconnected = np.flatnonzero(components[:i] != components[i])
        min_gaps = np.bitwise_count(signatures[unconnected] ^ signatures[i]).sum(
            axis=1, dtype=np.int64
        )
        total_lengths = lengths[unconnected] + lengths[i]
        is_candidate = min_gaps <= total_lengths - 2 * _min_required_matches(
            total_lengths, threshold
        )
        for j in unconnected[is_candidate][np.argsort(min_gaps[is_candidate])]:
            if components[j] != components[i] and is_similar(
                texts[i], texts[j], threshold
            ):
                components[components == components[i]] = components[j]
                yield i, int(j)


def is_similar(ours: np.ndarray, theirs: np.ndarray, threshold: Fraction) -> bool:
    """Return whether the similarity is at least ``threshold``. The result is exact.

    Anchors pair the i-th occurrences of a shingle. The anchor count is an upper bound on the
    matches and the longest ordered chain is a lower bound, which decides most pairs. The rest are
    aligned by dynamic programming, widening the band up to the most gaps the threshold allows.
    """
    min_matches = _min_required_matches(len(ours) + len(theirs), threshold)
    labelled = label_occurrences(ours), label_occurrences(theirs)
    _, our_pos, their_pos = np.intersect1d(
        *labelled, assume_unique=True, return_indices=True
    )
    if len(our_pos) < min_matches:
        return False
    max_band = max(len(ours), len(theirs)) - min_matches
    in_band = abs(our_pos - their_pos) <= max_band
    if (
        _longest_increasing_subsequence_length(
            their_pos[in_band][np.argsort(our_pos[in_band])]
        )
        >= min_matches
    ):
        return True
    band = min(64, max_band)
    while count_banded_matches(ours, theirs, band) < min_matches:
        if band == max_band:
            return False
        band = min(8 * band, max_band)
    return True


def count_banded_matches(ours: np.ndarray, theirs: np.ndarray, band: int) -> int:
    """Return the maximum match count of any alignment within ``band`` cells of the diagonal."""
    scores = np.zeros(len(theirs) + 1, np.int32)
    for row, symbol in enumerate(ours[: len(theirs) + band]):
        low = max(row - band, 0)
        high = min(row + band + 1, len(theirs))
        diagonal = scores[low:high] + (theirs[low:high] == symbol)
        band_scores = scores[low + 1 : high + 1]
        np.maximum.accumulate(np.maximum(diagonal, band_scores), out=band_scores)
    return int(scores.max())


def _min_required_matches(total_length, threshold: Fraction):
    return -(
        -total_length
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _longest_increasing_subsequence_length(positions: np.ndarray) -> int:
    if (np.diff(positions) > 0).all():
        return len(positions)
    tails: list[int] = []
    for position in positions.tolist():
        length = bisect_left(tails, position)
        tails[length : length + 1] = [position]
    return len(tails)


def _parity_signature(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    flip_counts = np.bincount(
        label_occurrences(shingles).view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)
