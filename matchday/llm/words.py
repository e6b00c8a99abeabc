"""Words of a batch of texts as numpy arrays, for Arrow functions that run inside Spark tasks.

All texts of a batch lie in one UTF-8 buffer; words, lines and n-grams are
offsets and 64-bit hashes over it, so no Python object is made per word. The
hashes are the same in every process and can be joined on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 20

#: The same for work that gains from many texts side by side.
LARGE_SLICE = 4 << 20

#: White space that ends a word: tab, line feed, vertical tab, form feed, carriage return, blank.
WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"

#: Every ASCII character but letters and digits.
NON_WORD = bytes(c for c in range(128) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes that are hashed at a time, so that powers need no table as long as the text.
_BLOCK = 1 << 14


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


@cache
def _powers(base: int) -> np.ndarray:
    """Powers of an odd number, modulo 2^64, from the 0th to the last of a block."""
    powers = np.full(_BLOCK, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each bound and the next."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of `text` at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < len(sizes):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(first, last - first)
            first = last


class Words:
    """Words of the texts of an Arrow string column; a null text has none."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False):
        column = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer and len(column) else np.zeros(0, np.uint8)
        if lower:  # ASCII letters only
            data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        self.data = data
        #: Where each text begins in the buffer, and the end of the last.
        self.texts = offsets - offsets[0] if len(column) else np.zeros(1, np.int64)
        #: Whether a byte belongs to a word.
        self.inside = ~byte_table(separators)[data]
        edges = self.texts[self.texts < len(data)]
        before = np.zeros(len(data), bool)
        before[1:] = self.inside[:-1]
        before[edges] = False
        self.starts = np.flatnonzero(self.inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = self.inside[1:]
        after[edges[edges > 0] - 1] = False
        self.ends = np.flatnonzero(self.inside & ~after) + 1
        #: Index of each text's first word, and the number of words.
        self.bounds = np.searchsorted(self.starts, self.texts)

    @cached_property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _prefix(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        for first in range(0, len(self.data), _BLOCK):
            part = self.data[first : first + _BLOCK] + np.uint64(1)
            total[first + 1 : first + 1 + len(part)] = part * _powers(_BASE)[: len(part)] * np.uint64(pow(_BASE, first, 1 << 64))
        return np.cumsum(total, out=total)

    @cached_property
    def _block_inverses(self) -> np.ndarray:
        return np.array([pow(_INVERSE, first, 1 << 64) for first in range(0, len(self.data) + 1, _BLOCK)], np.uint64)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes from each start to its end."""
        down = self._block_inverses[starts // _BLOCK] * _powers(_INVERSE)[starts % _BLOCK]
        return mix((self._prefix[ends] - self._prefix[starts]) * down)

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of each run of n words within a text."""
        size = len(self.starts) - n + 1
        if size <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.rows[:size] == self.rows[n - 1 :])
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hashes[k : k + size]
        return first, mix(total[first])


def occurrences(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, hash): whether it occurs again or did before in its row, and whether it did before."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later


class HashTable:
    """Values by 64-bit key; most absent keys are ruled out by one look at a small table."""

    BITS = 21

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[self.keys >> np.uint64(64 - self.BITS)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `keys` that have a value, and the values."""
        at = np.flatnonzero(self.seen[keys >> np.uint64(64 - self.BITS)])
        place = np.searchsorted(self.keys, keys[at])
        place[place == len(self.keys)] = 0
        hit = self.keys[place] == keys[at] if len(self.keys) else np.zeros(0, bool)
        return at[hit], self.values[place[hit]]
