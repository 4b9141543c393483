"""Columns of integers as compressed bytes, for shuffling many small numbers in few rows."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns of one length as a zstd frame: differences, small ones in few
    bytes whatever their sign, and the bytes of equal weight side by side."""
    steps = np.diff(np.stack(columns).astype(np.int64), prepend=0, axis=1)
    steps = (steps << 1) ^ (steps >> 63)
    return zstandard.ZstdCompressor(1).compress(steps.reshape(-1, 1).view(np.uint8).T.tobytes())


def unpack(frame: bytes, columns: int) -> np.ndarray:
    """The columns that ``pack`` wrote, as rows of an array."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(planes.T).view(np.uint64).reshape(columns, -1)
    return np.cumsum((steps >> np.uint64(1)).astype(np.int64) ^ -(steps & np.uint64(1)).astype(np.int64), axis=1)
