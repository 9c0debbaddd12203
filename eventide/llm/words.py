"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A text's words are its longest stretches of bytes outside a separator set. Word
and word-sequence hashes are differences of running sums over odd powers, so a
hash of any span costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLANKS = bytes([*range(0x09, 0x0E), 0x20])
#: ASCII characters other than lower-case letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

_BASE = 0x9E3779B97F4A7C1B
_BYTES = np.random.default_rng(20250303).integers(1, 2**64, 256, dtype=np.uint64)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(2**bits, factor, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Spans:
    """Hashes of spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.power, self.inverse = _powers(max(16, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[:len(values)], out=self.sums[1:])

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))


class Words:
    """The words of a column of texts.

    `start` and `end` are byte positions in `data`; the words of row i are
    `first[i]` to `first[i + 1]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = BLANKS, fold_case: bool = False):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held is not None else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        if fold_case:
            table = np.arange(256, dtype=np.uint8)
            table[65:91] += 32
            data = table[data]
        self.data = data
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = inside[data]
        start, end = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(data))]
        joined = cuts[word[cuts] & word[cuts + 1]]
        start[joined] = end[joined] = True
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end)
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self, stretch: int = 1 << 19) -> np.ndarray:
        """A hash of each word, computed over `stretch` bytes at a time to bound memory."""
        found = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(found):
            begin = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.end, begin + stretch, "right")))
            start, end = self.start[at:stop] - begin, self.end[at:stop] - begin
            found[at:stop] = Spans(_BYTES[self.data[begin:begin + end[-1]]]).hash(start, end)
            at = stop
        return found

    def texts(self, which: np.ndarray) -> pa.Array:
        """The words with these numbers, as strings."""
        length = self.end[which] - self.start[which]
        ends = np.concatenate([[0], np.cumsum(length)])
        return text_array(self.data[np.repeat(self.start[which] - ends[:-1], length) + np.arange(ends[-1])], ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and row of every window of `width` words of one text; of a
        shorter text its whole sequence, if asked for."""
        n = np.maximum(self.counts - width + 1, ((self.counts > 0) & whole_if_shorter).astype(np.int64))
        row = np.repeat(np.arange(len(n)), n)
        begin = self.first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        return begin, np.minimum(begin + width, self.first[row + 1]), row


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a piece have about `size` bytes or are a single one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(np.asarray(pa.compute.binary_length(lengths)))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Strings out of UTF-8 bytes and the places where they begin and end."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(np.ascontiguousarray(data)))


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, equal rows together, by the value's upper 44 bits.

    One sort of a combined key is several times faster than a sort by two keys.
    Row numbers stay below 2**20, as in any record batch.
    """
    order = np.argsort((row.astype(np.uint64) << np.uint64(44)) | (value >> np.uint64(20)))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return row[new], value[new]
