"""Vectorized hashes of words, word runs, lines and byte ranges over Arrow text columns.

A polynomial prefix hash over the bytes of many documents at once gives the
hash of any byte range in constant time, so no Python code runs per word.
Hashes have 64 bits; equal hashes are taken as equal content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, _U)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


class ByteHash:
    """Prefix hash of a byte array; ``of(start, end)`` hashes the ranges [start, end)."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTE_CODES[data] * powers(BASE, len(data)), out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * powers(INVERSE, len(self.prefix))[start])


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about ``limit`` bytes.

    Yields (first row, bytes, offsets of each document in the bytes).  Null
    texts are empty.  A document longer than the limit comes alone and whole.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words:
    """The words (runs of bytes other than ASCII white space) of a run of documents.

    start, end: byte ranges.  hash: one value per distinct word.  first: index
    of each document's first word, with the total at the end.  doc: document of
    each word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hashes: ByteHash | None = None):
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(_SPACE[data], out=inside[1:-1])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.hash = (hashes or ByteHash(data)).of(self.start, self.end)
        self.first = np.searchsorted(self.start, offsets)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of k words inside one document, and the index of each run's first word."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, _U), np.zeros(0, np.int64)
        at = np.flatnonzero(self.doc[:n] == self.doc[k - 1 :])
        value = np.zeros(len(at), _U)
        for j in range(k):
            value = value * _U(BASE) + self.hash[at + j]
        return mix(value), at


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum values over each document, given where each document's values begin."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def repeated(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which values occur at least twice within their group."""
    key = values ^ mix(group.astype(_U) + _U(1))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def later_copies(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which values occurred earlier within their group."""
    key = values ^ mix(group.astype(_U) + _U(1))
    order = np.argsort(key, kind="stable")
    out = np.zeros(len(key), bool)
    out[order[1:][key[order[1:]] == key[order[:-1]]]] = True
    return out


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as a signed 64-bit column."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
