"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Values are split into blocks of `BLOCK_SIZE`. Each block stores its minimum and every value's offset from it,
bit-packed at a width that fits most offsets. Wider offsets are patched from an exception list. All numbers are
little-endian:

    minimum      4 bytes
    width        1 byte, 0 to 32
    exceptions   1 byte, the exception count
    high_bytes   1 byte, the size in bytes of an exception's high bits
    bit planes   `width` times 16 bytes; plane `b` holds bit `b` of all 128 offsets
    positions    1 byte per exception
    byte planes  `high_bytes` times 1 byte per exception, holding `offset >> width`

Encoding and decoding are vectorized: each block is a row of a padded byte matrix, and a mask selects the stored bytes.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _stored_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask over the padded block matrix that is true for stored bytes and false for padding."""
    plane_mask = np.arange(headers["width"].max()) < headers["width"][:, None]
    slot_mask = np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
    high_masks = [
        slot_mask & (i < headers["high_bytes"][:, None])
        for i in range(headers["high_bytes"].max())
    ]
    return np.hstack(
        [
            np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
            plane_mask.repeat(_PLANE_BYTES, 1),
            slot_mask,
            *high_masks,
        ]
    )


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the payload and each block's size in bytes.

    The last block is padded with its last value. Each block uses the smallest bit width that fits `percentile` percent
    of its offsets.
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    ordered = np.sort(blocks, axis=1)
    offsets = blocks - ordered[:, :1]
    widths = _bit_lengths(
        ordered[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)] - ordered[:, 0]
    )
    overflow = offsets >> widths[:, None].astype(np.uint32)
    is_exception = overflow != 0

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = ordered[:, 0], widths
    headers["exceptions"] = np.count_nonzero(is_exception, axis=1)
    headers["high_bytes"] = (
        _bit_lengths(ordered[:, -1] - ordered[:, 0]) - widths + 7
    ) // 8

    columns = [headers.view(np.uint8).reshape(len(blocks), -1)]
    for bit in range(widths.max()):
        if bit % 8 == 0:
            octets = (offsets >> bit).astype(np.uint8)
        columns.append(
            np.packbits(octets & (1 << bit % 8), bitorder="little").reshape(
                -1, _PLANE_BYTES
            )
        )

    exception_indices = np.flatnonzero(is_exception)
    slot_mask = np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
    high_bits = overflow.ravel()[exception_indices]
    for plane in (
        exception_indices % BLOCK_SIZE,
        *[high_bits >> 8 * i for i in range(headers["high_bytes"].max())],
    ):
        columns.append(np.zeros(slot_mask.shape, np.uint8))
        columns[-1][slot_mask] = plane.astype(np.uint8)

    stored_mask = _stored_bytes_mask(headers)
    return np.hstack(columns)[stored_mask].tobytes(), np.count_nonzero(
        stored_mask, axis=1
    )


def decode_blocks(payload: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode all values in `payload`, which must consist of contiguous blocks at the byte positions `block_starts`."""
    data = np.frombuffer(payload, np.uint8)
    headers = (
        data[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    stored_mask = _stored_bytes_mask(headers)
    matrix = np.zeros(stored_mask.shape, np.uint8)
    matrix[stored_mask] = data

    max_width = int(headers["width"].max())
    max_exceptions = int(headers["exceptions"].max())
    _, planes, positions, high = np.hsplit(
        matrix,
        np.cumsum([_HEADER_DTYPE.itemsize, max_width * _PLANE_BYTES, max_exceptions]),
    )
    offsets = np.zeros(len(headers) * BLOCK_SIZE, np.uint32)
    for first_bit in range(0, max_width, 8):
        octets = np.zeros(len(offsets), np.uint8)
        for bit in range(first_bit, min(first_bit + 8, max_width)):
            plane = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
            octets |= np.unpackbits(plane, bitorder="little") * np.uint8(1 << bit % 8)
        offsets |= octets.astype(np.uint32) << first_bit

    blocks, slots = np.nonzero(
        np.arange(max_exceptions) < headers["exceptions"][:, None]
    )
    exception_indices = blocks * BLOCK_SIZE + positions[blocks, slots]
    for byte_index in range(headers["high_bytes"].max()):
        high_bits = high[blocks, byte_index * max_exceptions + slots].astype(np.uint32)
        offsets[exception_indices] |= high_bits << (
            headers["width"][blocks] + 8 * byte_index
        )
    return (offsets.reshape(-1, BLOCK_SIZE) + headers["minimum"][:, None]).ravel()
