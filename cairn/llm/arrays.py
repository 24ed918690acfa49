"""Hashing of whole Arrow text columns with NumPy, shared by the corpus operators.

All functions work on the flat byte buffer of a column, so a batch of documents
costs a few array passes however many words it has.  Arithmetic on ``uint64``
wraps on purpose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Symbols handled at a time; keeps working arrays small enough for the cache.
SLICE = 1 << 16

BASE = np.uint64(0x9E3779B97F4A7C15)
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_SHIFT = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> _SHIFT)
    out *= _LEFT
    out ^= out >> np.uint64(29)
    out *= _RIGHT
    out ^= out >> _SHIFT
    return out


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each ordered pair of names."""
    return mix(left * _LEFT + right * BASE)


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2**64 for ``i`` below ``n``."""
    if len(_powers[0]) < n:
        size = max(n, SLICE + 1)
        for k, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text or binary column; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def stretches(offsets: np.ndarray, overlap: int = 0, size: int = SLICE) -> Iterator[tuple[np.ndarray, ...]]:
    """Deal sequences out in portions of about ``size`` symbols.

    Yields row numbers with the bounds of their symbols.  A sequence above
    ``size`` comes in parts that share ``overlap`` symbols, so that each window
    of ``overlap + 1`` symbols lies in exactly one part.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        if offsets[j] - offsets[i] <= size + overlap:
            yield np.arange(i, j), offsets[i:j], offsets[i + 1 : j + 1]
        else:
            for at in range(offsets[i], offsets[j] - overlap, size):
                yield np.array([i]), np.array([at]), np.array([min(at + size + overlap, offsets[j])])
        i = j


def portions(batches: Iterable[pa.RecordBatch], column: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes in ``column``, or one row."""
    for batch in batches:
        offsets = flat(batch.column(column))[1]
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and one-past-last byte of every word, and where each row's words begin.

    Words are runs of bytes outside ``gaps``, by default other than space and
    the control characters from tab to carriage return; no word crosses from one
    row into the next.
    """
    lo, hi = offsets[0], offsets[-1]
    full = np.zeros(hi - lo + 2, bool)
    np.logical_not(gaps[data[lo:hi]], out=full[1:-1])
    edge = np.zeros(hi - lo + 1, bool)
    edge[offsets - lo] = True
    first = np.flatnonzero(full[1:] & (edge | ~full[:-1])) + lo
    last = np.flatnonzero(full[:-1] & (edge | ~full[1:])) + lo
    return first, last, np.searchsorted(first, offsets)


def hash_words(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out, i = np.empty(len(first), np.uint64), 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(last, first[i] + SLICE, "right")))
        lo, hi = first[i], last[j - 1]
        up, down = powers(hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(BYTES[data[lo:hi]] * up[:-1], out=total[1:])
        out[i:j] = (total[last[i:j] - lo] - total[first[i:j] - lo]) * down[first[i:j] - lo]
        i = j
    return mix(out)


def rolling(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``length`` neighbouring symbols."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = symbols[:n].copy()
    for k in range(1, length):
        total *= BASE
        total += symbols[k : k + n]
    return mix(total)
