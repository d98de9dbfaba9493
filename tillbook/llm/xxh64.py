"""Vectorized standard XXH64 hashing of many spans in one buffer, avoiding a Python call per span.

For inputs under 32 bytes, the sequence of operations depends only on the length, so spans of equal length are
hashed together as arrays. The few longer spans fall back to the ``xxhash`` library.
"""

import numpy as np
import xxhash

from tillbook.llm.arrays import lengths_to_bounds

# The five primes from the XXH64 specification, and the minimum input length for stripe processing.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _hash_short_inputs(
    uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash ``length`` bytes from each start offset, consuming 8-byte, then 4-byte, then single-byte chunks."""
    state = np.full(len(starts), (seed + int(_PRIME_5) + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state ^= _rotate_left(uint64_view[starts + offset] * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    tail = uint64_view[starts + (length - length % 8)]
    if length & 4:
        state = (
            _rotate_left(state ^ (tail & 0xFFFFFFFF) * _PRIME_1, 23) * _PRIME_2
            + _PRIME_3
        )
        tail >>= 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * _PRIME_5, 11) * _PRIME_1
        tail >>= 8
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def hash_spans(
    buffer: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``buffer[start:end]`` span. Spans may overlap or be empty."""
    uint64_view = np.ndarray(len(buffer) + 1, "<u8", buffer + bytes(8), strides=(1,))
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = lengths_to_bounds(np.bincount(lengths, minlength=_STRIPE_BYTES + 1))[
        1:-1
    ]
    *indices_by_length, long_indices = np.split(
        np.argsort(lengths, kind="stable"), split_points
    )

    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(indices_by_length):
        hashes[indices] = _hash_short_inputs(uint64_view, starts[indices], length, seed)
    long_spans = (
        buffer[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh64_intdigest(span, seed) for span in long_spans),
        np.uint64,
        len(long_indices),
    )
    return hashes
