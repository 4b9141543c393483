"""Whole Arrow text columns as numpy arrays: words, rolling hashes, sampled positions.

Everything works on the UTF-8 bytes of many texts at once. Words are runs of
bytes other than space and the ASCII controls tab to carriage return, so word
borders never split a character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1
_MASK = (1 << 64) - 1

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=U64)
    return known[:n]


def release_memory() -> None:
    """Returns what finished slices took to the system.

    Workers live on from stage to stage, and the allocators of Arrow and of the
    C library would keep it; the latter can only be asked on Linux.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x + U64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & _MASK)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of prefix-summed sequences over [start, end), equal for equal content."""
    inverse = pow(base, -1, 1 << 64)
    return mix((prefix[end] - prefix[start]) * powers(inverse, len(prefix))[start])


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(base, len(values)), dtype=U64, out=out[1:])
    return out


class Texts:
    """Some consecutive texts of a column; nulls count as empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int) -> None:
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.first_row = first_row
        self.rows = len(offsets) - 1

    def byte_hashes(self) -> np.ndarray:
        """Prefix sums for span_hashes over bytes."""
        return prefix_sums(self.data.astype(U64) + U64(1), _BYTE_BASE)

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and per text the index of its first word."""
        space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(space, out=inside[1:-1])
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        both = cuts[inside[cuts] & inside[cuts + 1]]
        starts[both] = True
        ends[both] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        return start, end, np.searchsorted(start, self.offsets)

    def word_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return span_hashes(self.byte_hashes(), start, end, _BYTE_BASE)


def slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[Texts]:
    """The texts of a column in slices of about max_bytes; a text is never cut.

    Hashing a slice takes some 40 bytes for each of its own meanwhile.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(data, offsets[row : stop + 1], row)
        release_memory()
        row = stop


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and row of every window of `length` elements inside one row.

    first[i] .. first[i+1] are the elements of row i.
    """
    counts = np.maximum(np.diff(first) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(rows)) - before[rows] + first[rows], rows


def sliding_argmin(order: np.ndarray, width: int) -> np.ndarray:
    """For each i, the position of the smallest order value among i .. i+width-1.

    The position travels in the low bits of the value, so ties in the high
    bits go to the earlier position within a block of 2**10.
    """
    if width > 512:
        raise ValueError("windows are limited to 512 elements")
    index = np.arange(len(order), dtype=U64)
    packed = (order & ~U64(1023)) | (index & U64(1023))
    reach = 1
    while reach * 2 <= width:
        packed = np.minimum(packed[: len(packed) - reach], packed[reach:])
        reach *= 2
    if reach < width:
        packed = np.minimum(packed[: len(packed) - (width - reach)], packed[width - reach :])
    start = np.arange(len(packed))
    return start + ((packed & U64(1023)).astype(np.int64) - start) % 1024


def rolling_hashes(prefix: np.ndarray, width: int, base: int) -> np.ndarray:
    """span_hashes of every stretch of ``width`` elements."""
    if len(prefix) <= width:
        return np.zeros(0, U64)
    inverse = pow(base, -1, 1 << 64)
    return mix((prefix[width:] - prefix[:-width]) * powers(inverse, len(prefix) - width))
