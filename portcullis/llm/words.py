"""Words and word n-grams of whole Arrow batches as flat numpy arrays.

A batch's texts lie one after another in a single byte buffer.  Words are
found and hashed on that buffer with a fixed number of vector operations per
byte, so no Python object is made per word.  A word's hash is a 64-bit
polynomial over its bytes (ASCII capitals count as small letters unless
``FIRM`` is asked for), passed through a mixing step.

Batches are cut into pieces of about ``PIECE_BYTES``; a text is never cut, so
a longer text makes a longer piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so that powers can be undone modulo 2**64
_BASE_UNDONE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
FIRM = _values * np.uint64(2) + np.uint64(1)
FOLDED = FIRM.copy()
FOLDED[65:91] = FIRM[97:123]

#: Bytes that end a word: ASCII white space, or all ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Piece(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch and their words."""

    first: int
    last: int
    words: np.ndarray    # a hash per word, in order
    bounds: np.ndarray   # words of row first + r: bounds[r] to bounds[r + 1]
    starts: np.ndarray   # byte at which each word starts in ``data``
    ends: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row, counted from ``first``, of each word."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_UNDONE)):
            table = np.full(max(n, PIECE_BYTES * 2), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def spans(bounds: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes, at least one row each."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def pieces(texts: pa.Array, gaps: np.ndarray = SPACES, values: np.ndarray = FOLDED) -> Iterator[Piece]:
    """The words of a batch's texts, piece by piece."""
    data, bounds = buffers(texts)
    for first, last in spans(bounds):
        yield _piece(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], gaps, values)


def _piece(first, last, data, bounds, gaps, values) -> Piece:
    n = len(data)
    inside = np.zeros(n + 2, bool)  # one byte of margin on either side
    np.logical_not(gaps[data], out=inside[1:-1])
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    power, undone = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * power[:n], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * undone[starts])
    return Piece(first, last, words, np.searchsorted(starts, bounds), starts, ends, data)


def ngrams(piece: Piece, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the row of each."""
    rows = piece.rows()
    count = len(piece.words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + piece.words[k:k + count]
    whole = rows[:count] == rows[n - 1:]
    return mix(total[whole]), rows[:count][whole]
