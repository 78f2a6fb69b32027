"""Elias-Fano encoding of non-decreasing offsets, with fixed-interval samples for random access."""

import struct

import numpy as np

# Number of values, low bits per value, total size of the high bits in bytes.
_HEADER = struct.Struct("<IBI")
_SAMPLE_INTERVAL = 128


def encode(values: np.ndarray) -> bytes:
    """Encode n values up to u in about ``2 + log2(u / n)`` bits each.

    The low bits are packed contiguously. The high bits are unary-coded: value ``i`` sets bit
    ``i + (value >> low_width)``. The position of every 128th set bit is sampled for ``select``.
    The layout is header, samples, high bits, low bits; all are little-endian.
    """
    values = np.asarray(values, np.int64)
    if not len(values) or values[0] < 0 or (np.diff(values) < 0).any():
        raise ValueError(
            "expected one or more offsets, none below 0 or its predecessor"
        )
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    set_positions = (values >> low_width) + np.arange(len(values))
    unary = np.zeros(set_positions[-1] + 1, bool)
    unary[set_positions] = True
    highs = np.packbits(unary, bitorder="little")
    lows = np.packbits((values[:, None] >> np.arange(low_width)) & 1, bitorder="little")
    samples = set_positions[::_SAMPLE_INTERVAL].astype("<u4")
    header = _HEADER.pack(len(values), low_width, len(highs))
    return header + samples.tobytes() + highs.tobytes() + lows.tobytes()


def select(encoded: bytes, first: int, last: int) -> np.ndarray:
    """Decode values ``first`` to ``last`` inclusive, scanning only between the enclosing samples."""
    num_values, low_width, high_bytes = _HEADER.unpack_from(encoded)
    if not 0 <= first <= last < num_values:
        raise IndexError(f"values {first} to {last} of {num_values}")
    samples = np.frombuffer(
        encoded, "<u4", -(-num_values // _SAMPLE_INTERVAL), _HEADER.size
    )
    payload = np.frombuffer(encoded, np.uint8, offset=_HEADER.size + samples.nbytes)
    highs = payload[:high_bytes]
    lows = payload[high_bytes:]

    ranks = np.arange(first, last + 1)
    start = int(samples[first // _SAMPLE_INTERVAL])
    next_sample = last // _SAMPLE_INTERVAL + 1
    end = int(samples[next_sample]) if next_sample < len(samples) else 8 * high_bytes
    set_positions = (
        start
        + np.flatnonzero(_bits(highs, start, end))[first % _SAMPLE_INTERVAL :][
            : len(ranks)
        ]
    )
    low_bits = _bits(lows, first * low_width, (last + 1) * low_width).reshape(
        len(ranks), low_width
    )
    return ((set_positions - ranks) << low_width) + low_bits @ (
        1 << np.arange(low_width)
    )


def _bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")
    return bits[start % 8 :][: end - start]
