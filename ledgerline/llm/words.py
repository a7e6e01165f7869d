"""Words of whole Arrow batches as numpy arrays: where each one lies and a 64-bit hash of its bytes.

Texts are handled as UTF-8. Every separator used here is a single ASCII byte, so cutting bytes and
cutting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once inside a batch; one longer text is still handled whole.
SLICE_BYTES = 1 << 18
_HASH_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15

#: 0 for space, tab, line feed, vertical tab, form feed and carriage return, 1 for all other bytes.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = 0

_BYTE = np.arange(256)
_IS_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_IS_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) & (_BYTE < 128) | (_BYTE >= 128)
#: 1 for ASCII letters and every byte of a non-ASCII character, 0 otherwise.
LETTERS = _IS_LETTER.astype(np.uint8)
#: 0 for white space, 1 for letters, 2 for digits, 3 for other signs: a word ends where the kind changes.
KINDS = np.where(NOT_SPACE == 0, 0, np.where(_IS_LETTER, 1, np.where(_IS_DIGIT, 2, 3))).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: By length, the bits of the first bytes of eight.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_powers: dict[str, np.ndarray] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) <= n:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, _HASH_BYTES) + 1, factor, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of rows `first` to `last` (exclusive) of a batch, in reading order."""

    first: int
    last: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Index of each row's first word, and the number of words at the end: row i has [row[i], row[i+1]).
    row: np.ndarray
    #: Where each row begins in `data`, and where the last one ends.
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.row)

    def rows(self) -> np.ndarray:
        """The row of every word, counted from `first`."""
        return np.repeat(np.arange(self.last - self.first), self.counts())

    def hashes(self, lower: bool = False, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z taken as a-z if `lower`, of its first bytes if `prefix`."""
        out = np.empty(len(self.start), np.uint64)
        codes = _LOWER_CODES if lower else _CODES
        i = 0
        while i < len(out):
            begin = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, begin + _HASH_BYTES, "right")))
            up, down = _powers_to(int(self.end[j - 1] - begin))
            part = self.data[begin : self.end[j - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(codes[part] * up[: len(part)], out=total[1:])
            start, end = self.start[i:j] - begin, self.end[i:j] - begin
            if prefix is not None:
                end = np.minimum(end, start + prefix)
            out[i:j] = mix((total[end] - total[start]) * down[start])
            i = j
        return out

    def lower_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z taken as a-z. Faster than `hashes` for short words, and with other values."""
        lower = np.zeros(len(self.data) + 8, np.uint8)
        lower[:-8] = _LOWER[self.data]
        eight = np.ndarray(len(self.data) + 1, "<u8", lower, strides=(1,))  # the eight bytes from each place on
        length = self.end - self.start
        out = mix((eight[self.start] & _FIRST[np.minimum(length, 8)]) + length.astype(np.uint64) * np.uint64(_BASE))
        for done in (8, 16, 24):
            at = np.flatnonzero(length > done)
            out[at] = mix(out[at] + (eight[self.start[at] + done] & _FIRST[np.minimum(length[at] - done, 8)]))
        long = np.flatnonzero(length > 32)
        if len(long):
            out[long] = replace(self, start=self.start[long], end=self.end[long]).hashes(lower=True)
        return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most `limit` bytes each, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def words_of(column: pa.Array, kinds: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Maximal runs of bytes of one kind other than 0, slice by slice."""
    data, offsets = utf8(column)
    for first, last in row_slices(offsets):
        begin = offsets[first]
        part = data[begin : offsets[last]]
        kind = kinds[part]
        cut = np.ones(len(part) + 1, bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        bounds = offsets[first : last + 1] - begin
        cut[bounds] = True
        at = np.flatnonzero(cut)
        keep = kind[at[:-1]] != 0 if len(at) > 1 else np.zeros(0, bool)
        start, end = at[:-1][keep], at[1:][keep]
        yield Words(first, last, part, start, end, np.searchsorted(start, bounds), bounds)


def windows(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A hash of each `size` consecutive hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * factors[i]
    return mix(total)
