"""Golomb-Rice coding of sorted 64-bit hashes with NumPy."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code strictly increasing uint64 values: (remainder bits, quotients, remainders).

    Gaps are split at a power of two near their mean. Quotients are unary (that
    many zeros, then a one); remainders have a fixed width.
    """
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(int(values[-1]) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    low = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(low.ravel()).tobytes()


def decode(count: int, width: int, unary: bytes, low: bytes) -> np.ndarray:
    if not count:
        return np.empty(0, dtype=np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    gaps = quotients.astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(low, dtype=np.uint8), count=count * width).reshape(count, width)
    for at in range(width):
        gaps |= bits[:, at].astype(np.uint64) << np.uint64(at)
    return np.cumsum(gaps, dtype=np.uint64)
