"""Patched frame-of-reference (PFOR) encoding (Zukowski, Héman, Nes and Boncz, 2006) for unsigned 32-bit integers.

Each block stores 128 values as offsets from the block minimum. The offsets are bit-packed at the width needed for
the chosen percentile of the block, and the upper bits of larger offsets are stored in an exception list:

    minimum                4 bytes, little-endian
    width                  1 byte, in bits
    number of exceptions   1 byte
    size of an upper part  1 byte, in bytes
    lower bits             one 16-byte bit plane per bit of width, least significant bit and first value first
    exceptions             for each, a 1-byte position followed by its upper part, little-endian

Both encoding and decoding are vectorized across blocks.
"""

import math

import numpy as np

from tillbook.llm.arrays import lengths_to_bounds, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("upper_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's size in bytes and each byte's section: header (0), lower bits (1) or exceptions (2)."""
    width, n_exceptions, upper_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    header_bytes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    section_sizes = np.column_stack(
        [header_bytes, width * _PLANE_BYTES, n_exceptions * (1 + upper_bytes)]
    )
    return section_sizes.sum(axis=1), np.repeat(
        np.tile(np.uint8([0, 1, 2]), len(headers)), section_sizes.ravel()
    )


def _used_planes(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _used_exception_bytes(headers: np.ndarray) -> np.ndarray:
    return (
        np.arange(5)
        <= np.repeat(headers["upper_bytes"], headers["exceptions"])[:, None]
    )


def pack(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the packed bytes and block sizes. The last block is padded with the last value."""
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_lengths(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
        - sorted_blocks[:, 0]
    )
    headers["upper_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"] + 7
    ) // 8
    offsets = (blocks - sorted_blocks[:, :1]).astype("<u4", copy=False)

    used_mask = _used_planes(headers)
    planes = np.empty((*used_mask.shape, _PLANE_BYTES), np.uint8)
    byte_planes = [
        offsets.view(np.uint8)[:, byte::4].copy()
        for byte in range((used_mask.shape[1] + 7) // 8)
    ]
    for bit in range(used_mask.shape[1]):
        planes[:, bit] = np.packbits(
            byte_planes[bit // 8] & (1 << bit % 8), bitorder="little"
        ).reshape(-1, _PLANE_BYTES)

    upper_bits = offsets >> headers["width"][:, None]
    exception_idx = np.flatnonzero(upper_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_idx // BLOCK_SIZE, minlength=len(blocks)
    )
    upper_parts = (
        upper_bits.ravel()[exception_idx].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    exceptions = np.column_stack([np.uint8(exception_idx % BLOCK_SIZE), upper_parts])

    block_sizes, sections = _compute_block_layout(headers)
    packed = np.empty(len(sections), np.uint8)
    packed[sections == 0] = headers.view(np.uint8)
    packed[sections == 1] = planes[used_mask].ravel()
    packed[sections == 2] = exceptions[_used_exception_bytes(headers)]
    return packed.tobytes(), block_sizes


def unpack(data: bytes, block_sizes: np.ndarray) -> np.ndarray:
    """Decode the values of consecutive blocks, given each block's size in bytes."""
    packed = np.frombuffer(data, np.uint8)
    headers = packed[
        concat_ranges(
            lengths_to_bounds(block_sizes)[:-1],
            np.full(len(block_sizes), _HEADER_DTYPE.itemsize),
        )
    ].view(_HEADER_DTYPE)
    _, sections = _compute_block_layout(headers)

    used_mask = _used_planes(headers)
    planes = np.zeros((*used_mask.shape, _PLANE_BYTES), np.uint8)
    planes[used_mask] = packed[sections == 1].reshape(-1, _PLANE_BYTES)
    offsets = np.zeros(len(headers) * BLOCK_SIZE, "<u4")
    for first_bit in range(0, used_mask.shape[1], 8):
        byte_plane = np.zeros(len(offsets), np.uint8)
        for bit in range(first_bit, min(first_bit + 8, used_mask.shape[1])):
            byte_plane |= np.unpackbits(planes[:, bit], bitorder="little") * np.uint8(
                1 << bit % 8
            )
        offsets.view(np.uint8)[first_bit // 8 :: 4] = byte_plane

    used_mask = _used_exception_bytes(headers)
    exceptions = np.zeros(used_mask.shape, np.uint8)
    exceptions[used_mask] = packed[sections == 2]
    block_ids = np.repeat(np.arange(len(headers)), headers["exceptions"])
    offsets[block_ids * BLOCK_SIZE + exceptions[:, 0]] |= (
        exceptions[:, 1:].flatten().view("<u4") << headers["width"][block_ids]
    )
    return (offsets.reshape(-1, BLOCK_SIZE) + headers["minimum"][:, None]).ravel()
