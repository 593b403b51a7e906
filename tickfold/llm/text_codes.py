"""Words and substrings of many texts as numbers, on one buffer of UTF-8 bytes.

A batch of texts is one byte array plus offsets, so a whole batch is hashed
with a few numpy passes instead of a Python loop over words.  Codes are 64-bit
polynomial hashes: equal strings have equal codes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds the memory
# of the temporary arrays whatever the size of an Arrow batch.
SLICE_BYTES = 400_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes (splitmix64 finaliser); a bijection for each seed."""
    x = codes + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random-looking 64-bit value per byte, never zero.
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64), 7)


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for positions up to ``size``."""
    size = 1 << max(16, int(size).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for factor in (_MULTIPLIER, _INVERSE):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[size] = tuple(tables)
    return _powers[size]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into (first row, end row, bytes, offsets) of about ``limit`` bytes.

    Null texts count as empty.  A single longer text makes a slice of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class PrefixCodes:
    """Codes of any substrings of a byte buffer, in constant time each."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        powers, self._inverse = _power_table(len(data) + 1)
        table = mix(_BYTE_CODES, seed) if seed else _BYTE_CODES
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * powers[: len(data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Code of each substring [start, end)."""
        raw = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(raw + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Code of the ``width`` bytes from every position that has so many after it."""
        count = len(self._sums) - width
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        raw = (self._sums[width:] - self._sums[:count]) * self._inverse[:count]
        return mix(raw + np.uint64(width))


def is_space(data: np.ndarray) -> np.ndarray:
    """ASCII white space: space, tab, newline, vertical tab, form feed, return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray | None = None):
    """(text number, start, end) of every word: maximal runs of non-break bytes.

    ``breaks`` marks the bytes between words; white space by default.
    """
    word = ~(is_space(data) if breaks is None else breaks)
    if not word.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before = np.concatenate(([False], word[:-1]))
    before[inner] = False
    after = np.concatenate((word[1:], [False]))
    after[inner - 1] = False
    start = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def shingles(codes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, code) of each run of ``width`` words that lies inside one text."""
    count = len(codes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(text[:count] == text[width - 1 :])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        total = mix(total + codes[first + k], k + 1)
    return first, total
