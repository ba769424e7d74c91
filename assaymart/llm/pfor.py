"""Vectorized patched frame-of-reference (PFOR) encoding for blocks of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block of 128 values is stored as:

* a header with the block minimum, the bit width, the exception count and the number of high bytes per exception;
* the low ``width`` bits of each delta from the minimum, as ``width`` 128-bit planes, least significant plane first;
* for each exception (a delta that exceeds the bit width), its index in the block and its remaining high bits.

All fields are little-endian.
"""

import math

import numpy as np

from assaymart.llm import arrays

BLOCK_SIZE = 128
_PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(blocks: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode one block per row and return the packed bytes and block offsets.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    minimum = blocks.min(axis=1)
    deltas = blocks - minimum[:, None]
    percentile_rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1)
    width = _bit_length(
        np.partition(deltas, percentile_rank - 1, axis=1)[:, percentile_rank - 1]
    )
    high_bits = deltas >> width[:, None].astype(np.uint32)
    block_idx, value_idx = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    offsets = arrays.lengths_to_offsets(
        _exceptions_start(headers) + headers["exceptions"] * _exception_bytes(headers)
    )

    data = np.empty(offsets[-1], np.uint8)
    data[_header_positions(offsets)] = headers.view(np.uint8).reshape(
        -1, HEADER_DTYPE.itemsize
    )
    for plane in range(width.max(initial=0)):
        bits = np.packbits(
            (deltas & np.uint32(1 << plane)) != 0, bitorder="little"
        ).reshape(-1, _PLANE_BYTES)
        active_blocks = np.flatnonzero(width > plane)
        data[_plane_positions(offsets[active_blocks], plane)] = bits[active_blocks]
    exception_offsets = _exception_positions(headers, offsets)
    data[exception_offsets] = value_idx
    for byte in range(headers["high_bytes"].max(initial=0)):
        mask = headers["high_bytes"][block_idx] > byte
        data[exception_offsets[mask] + 1 + byte] = (
            high_bits[block_idx[mask], value_idx[mask]] >> 8 * byte
        ).astype(np.uint8)
    return data, offsets


def unpack(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given offsets into an array with one row per block."""
    headers = data[_header_positions(offsets)].view(HEADER_DTYPE)[:, 0]
    blocks = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for plane in range(headers["width"].max(initial=0)):
        bits = np.zeros((len(headers), _PLANE_BYTES), np.uint8)
        active_blocks = np.flatnonzero(headers["width"] > plane)
        bits[active_blocks] = data[_plane_positions(offsets[active_blocks], plane)]
        blocks |= np.unpackbits(bits, bitorder="little").reshape(
            -1, BLOCK_SIZE
        ) * np.uint32(1 << plane)

    exception_offsets = _exception_positions(headers, offsets)
    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    high_bits = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(headers["high_bytes"].max(initial=0)):
        mask = headers["high_bytes"][block_idx] > byte
        high_bits[mask] |= (
            data[exception_offsets[mask] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_idx, data[exception_offsets]] |= (
        high_bits << headers["width"][block_idx]
    )
    return blocks + headers["minimum"][:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _header_positions(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1, None] + np.arange(HEADER_DTYPE.itemsize)


def _plane_positions(block_starts: np.ndarray, plane: int) -> np.ndarray:
    return block_starts[:, None] + (
        HEADER_DTYPE.itemsize + plane * _PLANE_BYTES + np.arange(_PLANE_BYTES)
    )


def _exceptions_start(headers: np.ndarray) -> np.ndarray:
    return HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * _PLANE_BYTES


def _exception_bytes(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["high_bytes"].astype(np.int64)


def _exception_positions(headers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of every exception across all blocks."""
    counts = headers["exceptions"]
    exception_idx = arrays.concat_ranges(np.zeros(len(headers), np.int64), counts)
    list_offsets = offsets[:-1] + _exceptions_start(headers)
    return np.repeat(list_offsets, counts) + exception_idx * np.repeat(
        _exception_bytes(headers), counts
    )
