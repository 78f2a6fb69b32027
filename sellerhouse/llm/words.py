"""Tokenize a batch of texts and encode its words and word n-grams as arrays of 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sellerhouse.llm.tasks import sizes_to_offsets, positions_within_groups

# A byte table maps each UTF-8 byte to its normalized value, or to 0 if it is a word separator.
# Keeps letters, digits and all non-ASCII bytes, and lowercases A-Z:
CASEFOLD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
# Keeps everything except whitespace, preserving case and punctuation:
VERBATIM_BYTE_TABLE = bytes(
    0 if bytes([byte]).isspace() else byte for byte in range(256)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch:
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, byte_table: bytes = CASEFOLD_BYTE_TABLE):
        space_prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        text_offsets = sizes_to_offsets(pc.binary_length(space_prefixed).to_numpy())
        content = space_prefixed.buffers()[2][: text_offsets[-1]].to_pybytes()
        self._bytes = content.translate(byte_table) + bytes(8)
        is_word_byte = np.frombuffer(self._bytes, np.uint8) != 0
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.bounds = np.searchsorted(self._edges[::2], text_offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all its bytes in 8-byte blocks."""
        starts = self._edges[::2]
        lengths = self._edges[1::2] - starts
        blocks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        hashes = mix(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * (positions_within_groups(tail_counts) + 1)
        tail_blocks = (
            blocks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail_hashes = mix(mix(tail_blocks) + offsets.astype(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def spell(self, positions: np.ndarray) -> pa.Array:
        """Return the normalized bytes of the words at the given positions."""
        offsets = np.concatenate(([0], self._edges))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return separators_and_words.take(2 * positions + 1).cast(pa.binary())

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start position of each n-gram of ``length`` words that fits within one text."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(self.bounds[:-1], ngram_counts) + positions_within_groups(
            ngram_counts
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` values starting at each position, zero-padding at the end."""
    padded = np.concatenate((hashes, np.zeros(length, np.uint64)))
    return hash_columns(
        [padded[shift : shift + len(hashes)] for shift in range(length)]
    )


def hash_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on column order."""
    combined = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        combined *= _HASH_MULTIPLIER
        combined += column
    return mix(combined)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
