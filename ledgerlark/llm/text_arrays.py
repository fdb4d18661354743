"""Texts as numpy arrays: bytes, words and hashed word windows of Arrow batches.

A word is a longest run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. Hashes are 64-bit, depend on the text alone
and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are worked on in slices of about this size

_U = np.uint64
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8: a good base for sums modulo 2**64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, dtype=_U)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values (multiply and shift rounds)."""
    x = x ^ _U(salt)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * _U(pow(_BASE, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * _U(pow(_BASE, -k, 1 << 64))])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span ``values[start:end]`` (64-bit values, spans may overlap)."""
    if not len(starts):
        return np.zeros(0, _U)
    up, down = _POWERS.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all windows of ``n`` neighbouring 64-bit values."""
    if len(values) < n:
        return np.zeros(0, _U)
    out, width, rest, size = None, 0, values, 1
    # binary build-up: windows of 1, 2, 4, ... values are combined as n's bits ask
    while True:
        if n & size:
            if out is None:
                out, width = rest, size
            else:
                m = len(values) - width - size + 1
                out = out[:m] * _U(pow(_BASE, size, 1 << 64)) + rest[width:width + m]
                width += size
        if size * 2 > n:
            return mix(out[: len(values) - n + 1])
        m = len(rest) - size
        rest = rest[:m] * _U(pow(_BASE, size, 1 << 64)) + rest[size:]
        size *= 2


@dataclass
class Texts:
    """Neighbouring texts of one batch: text ``i`` of it, counted from ``first``,
    is ``data[offsets[i]:offsets[i + 1]]``. A null text is an empty one."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def words(self, lower: bool = False, tails: bytes = b"") -> Words:
        """Its words. With ``lower``, A-Z count as a-z. A character of ``tails`` after
        an ASCII letter or digit begins a word of its own."""
        data = _LOWER[self.data] if lower else self.data
        inside = _WORD_BYTE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[edges] = inside[edges]  # a word never runs on into the next text
        lasts = self.offsets[1:][self.offsets[:-1] < self.offsets[1:]] - 1
        ends[lasts] = inside[lasts]
        if tails:
            cuts = 1 + np.flatnonzero(_ALNUM[data[:-1]] & np.isin(np.arange(256), list(tails))[data[1:]])
            begins[cuts] = ends[cuts - 1] = True
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return Words(starts, stops, span_hashes(_BYTE_VALUES[data], starts, stops), np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of ``Texts``: byte spans, hashes, and ``bounds``: text ``i`` holds
    the words ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def texts_of(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, in slices of about ``slice_bytes`` bytes.
    A longer text forms a slice of its own; it is never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1)
        j = min(j, len(column))
        yield Texts(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j
