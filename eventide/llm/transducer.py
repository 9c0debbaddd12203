"""Minimal acyclic transducer: words to lists of numbers, in one mappable array."""

from __future__ import annotations

import numpy as np


class Transducer:
    """Words (as bytes) with id lists.

    Words share prefixes and suffixes as paths of a minimal automaton. Outputs on
    its arcs add up to a word's number, which points to its ids. `array` holds all
    parts one after another, so that a file of it can be memory-mapped.
    """

    def __init__(self, array: np.ndarray):
        ends = np.cumsum(array[:5]) + 5
        self.arcs, self.target, self.output, self.final, self.first = (
            array[b:e] for b, e in zip((5, *ends), ends))
        self.ids = array[ends[-1]:]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for words that are not held."""
        length = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        begin = np.cumsum(length) - length
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(length > 0)
        step = 0
        while len(alive) and len(self.arcs):
            wanted = state[alive] * 256 + data[begin[alive] + step]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            state[alive] = np.where(found, self.target[arc], -1)
            number[alive] += self.output[arc]
            step += 1
            alive = alive[found & (length[alive] > step)]
        held = (state >= 0) & (length > 0)
        held[held] = self.final[state[held]] == 1
        return np.where(held, number, -1)

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.first[number]:self.first[number + 1]]


def compile_words(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The array of a transducer for `entries`; the empty word is left out."""
    words = sorted(w for w in entries if w)
    register: dict[tuple, int] = {}
    nodes: list[tuple] = []  # (final, ((byte, node), ...))
    path: list[list] = [[False, []]]  # states of the last word that may still change

    def close(depth: int) -> None:
        """Replace the path's states below `depth` by equal ones that exist, or keep them."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in register:
                register[state] = len(nodes)
                nodes.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], register[state])

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    nodes.append((path[0][0], tuple(path[0][1])))
    below = []  # words that end in a state or behind it; targets come before their sources
    arcs = []
    number_of = lambda node: len(nodes) - 1 - node  # the root is state 0
    for node, (final, out) in enumerate(nodes):
        count = int(final)
        for byte, target in out:
            arcs.append((number_of(node) * 256 + byte, number_of(target), count))
            count += below[target]
        below.append(count)
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    final = np.array([int(f) for f, _ in reversed(nodes)])
    ids = [entries[w] for w in words]
    first = np.r_[0, np.cumsum([len(x) for x in ids], dtype=np.int64)]
    parts = [table[:, 0], table[:, 1], table[:, 2], final, first]
    return np.concatenate([np.array([len(p) for p in parts]), *parts, [i for x in ids for i in x]]).astype(np.int64)
