"""FM-index of a word sequence: counts and finds phrases by backward search."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """`sequence` has word numbers from 1; 0 stands between stretches and matches no phrase.

    The Burrows-Wheeler transform is held as a wavelet matrix, one bit row for
    each bit of a word number with its running sums. Every `step`-th text
    position is sampled for locating. All methods take arrays of queries.
    """

    def __init__(self, sequence: np.ndarray, step: int = 8):
        text = np.r_[sequence.astype(np.int64) + 1, 0]  # the end is smaller than any word and unique
        n = len(text)
        order = _suffix_order(text)
        last = text[order - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.below = np.searchsorted(np.sort(text), np.arange(2**self.levels + 1))
        self.ones, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (last >> level) & 1
            self.ones.append(np.r_[0, np.cumsum(bit)])
            self.zeros.append(n - int(self.ones[-1][-1]))
            last = np.r_[last[bit == 0], last[bit == 1]]
        sampled = order % step == 0
        self.sampled, self.sample, self.rank = sampled, order[sampled], np.r_[0, np.cumsum(sampled)]
        self.size = n

    def _count_before(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Occurrences of each word in the transform above each row."""
        start = np.zeros_like(row)
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = ((word >> (self.levels - 1 - k)) & 1).astype(bool)
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return row - start

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one word earlier."""
        word, at, start = np.zeros_like(row), row, np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[at + 1] - ones[at]
            word = 2 * word + bit
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
            start = np.where(bit == 1, zeros + ones[start], start - ones[start])
        return self.below[word] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase (one a row, equal lengths)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        known = (phrases + 1 < 2**self.levels).all(1)
        for word in np.where(known[:, None], phrases + 1, 1).T[::-1]:
            low = self.below[word] + self._count_before(word, low)
            high = self.below[word] + self._count_before(word, high)
        return low, np.where(known, np.maximum(high, low), low)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row."""
        position, steps = np.full(len(row), -1), 0
        open_ = np.arange(len(row))
        while len(open_):
            hit = self.sampled[row]
            position[open_[hit]] = self.sample[self.rank[row[hit]]] + steps
            open_, row = open_[~hit], self._previous(row[~hit])
            steps += 1
        return position


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling."""
    rank, width = np.unique(text, return_inverse=True)[1] + 1, 1
    while True:
        key = rank * (len(text) + 2)
        key[:-width] += rank[width:]
        order = np.argsort(key, kind="stable")
        new = np.r_[1, 1 + np.cumsum(np.diff(key[order]) > 0)]
        rank = np.empty_like(new)
        rank[order] = new
        width *= 2
        if new[-1] == len(text) or width >= len(text):
            return order
