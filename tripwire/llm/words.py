"""Word hashes of whole texts, computed on the UTF-8 bytes of an Arrow column.

A word is a longest run of bytes other than ASCII white space, or than another
given set of bytes; A-Z count as a-z.  Texts are handled in slices of about ``SLICE`` bytes (a longer text makes
a slice of its own), so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACE, NOT_ALNUM = np.zeros(256, bool), np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALNUM[[i for i in range(128) if not chr(i).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES = _EXACT.copy()
_BYTES[65:91] = _BYTES[97:123]
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE + SLICE // 4)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _POWERS[key] = np.cumprod(powers, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_rows: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``SLICE`` bytes of text and ``most_rows`` rows: (rows, bytes, offsets)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8(batch.column(column))
        first = 0
        while first < len(offsets) - 1:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
            last = min(last, first + most_rows)
            yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


class Words:
    """Words of some texts: ``hashes``, byte positions ``start`` and ``end``, and ``rows``,
    so that the words of text i are those from ``rows[i]`` to ``rows[i + 1]``.
    With ``exact``, A-Z differ from a-z."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE, exact: bool = False):
        n = len(data)
        inside = ~between[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.rows = np.searchsorted(self.start, offsets)
        up, self._down = _powers(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_EXACT if exact else _BYTES)[data] * up[:n], out=self._sums[1:])
        self.hashes = self.spans(self.start, self.end)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``start`` to ``end``; equal text, equal hash."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (by sorting: quicker than np.unique for random hashes)."""
    values = np.sort(values)
    return values[np.flatnonzero(np.r_[True, values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text
    is one run, a text without words has none."""
    h, n = words.hashes, len(words.hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs + h[k:n - size + 1 + k] + np.uint64(k + 1))
    sets = []
    for first, last in zip(words.rows[:-1], words.rows[1:]):
        if last - first >= size:
            sets.append(distinct(runs[first:last - size + 1]))
        else:
            short = np.zeros(min(1, last - first), np.uint64)
            for k in range(last - first):
                short = mix(short + h[first + k] + np.uint64(1000 * int(last - first) + k + 1))
            sets.append(short)
    return sets
