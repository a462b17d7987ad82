"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A block of texts is one byte array with row offsets. Words are found by comparing neighbouring
bytes, and a word's 64-bit hash comes from prefix sums of a polynomial over its bytes, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

# Words end at white space: tab, line feed, vertical tab, form feed, carriage return and space.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False
# Words are ASCII letters and digits and everything outside ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[0x30:0x3A] = LETTERS_AND_DIGITS[0x41:0x5B] = LETTERS_AND_DIGITS[0x61:0x7B] = True
LETTERS_AND_DIGITS[0x80:] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]  # A-Z hash like a-z
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, 2 * BLOCK_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of a block of texts: byte spans, hashes, and per text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry per text and a last one, the number of words

    def windows(self, size: int) -> np.ndarray:
        """A hash for the ``size`` words from each word on; entries that leave the text mean nothing."""
        total = np.zeros(len(self.hashes), np.uint64)
        for j in range(size):
            total *= _WINDOW_BASE
            total[:len(total) - j or None] += self.hashes[j:]
        return mixed(total + np.uint64(size))

    def window_starts(self, size: int) -> np.ndarray:
        """Marks the words from which a window of ``size`` words stays inside the text."""
        inside = np.ones(len(self.hashes), bool)
        for back in range(1, size):
            at = self.first[1:] - back
            inside[at[at >= self.first[:-1]]] = False
        return inside


def runs(texts: pa.Array, size: int, rows: int | None = None) -> Iterator[tuple[int, int]]:
    """Cuts a column of texts into runs of whole rows ``[row, stop)`` of about ``size`` bytes, and ``rows`` rows at most."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + size, "right")))
        stop = min(stop, row + rows) if rows else stop
        yield row, stop
        row = stop


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, and offsets within them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    for row, stop in runs(texts, size):
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """The words of a block; ``kind`` marks the bytes that belong to words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = kind[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = False, inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * inverse[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


class SortedKeys:
    """Sorted distinct 64-bit hashes with a directory of their leading bits, for fast lookups."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = min(20, max(4, len(keys).bit_length() + 4))
        self.shift = np.uint64(64 - bits)
        slots = np.arange((1 << bits) + 1, dtype=np.uint64)[:-1] << self.shift
        self.first = np.append(np.searchsorted(keys, slots), len(keys)).astype(np.int32)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value among the keys, or -1."""
        found = np.full(len(values), -1)
        slot = (values >> self.shift).astype(np.int64)
        at, stop = self.first[slot], self.first[slot + 1]
        rows = np.flatnonzero(at < stop)
        at, stop = at[rows], stop[rows]
        while len(rows):
            same = self.keys[at] == values[rows]
            found[rows[same]] = at[same]
            more = ~same & (at + 1 < stop)
            rows, at, stop = rows[more], at[more] + 1, stop[more]
        return found
