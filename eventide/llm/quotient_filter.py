"""Counting quotient filters: compact, lossless and mergeable counters of integer keys.

A key is permuted invertibly, so that keys spread evenly whatever they were. The
upper bits of the result, its quotient, are not stored but told by a bitmap of how
many keys each quotient has; the lower bits, the whole remainder, are. So a filter
is sorted by permuted key, two filters merge like sorted lists, and every key and
count comes back exactly.
"""

from __future__ import annotations

import numpy as np

KEY_BITS = 63
_ALL = np.uint64(2**KEY_BITS - 1)
_FACTOR = 0x1E3779B97F4A7C15
_BACK = np.uint64(pow(_FACTOR, -1, 2**KEY_BITS))
_HALF = np.uint64(32)  # a shift by at least half the bits undoes itself


def permute(keys: np.ndarray) -> np.ndarray:
    """A bijection of the integers below 2**63."""
    for _ in range(2):
        keys = keys * np.uint64(_FACTOR) & _ALL
        keys = keys ^ (keys >> _HALF)
    return keys


def restore(permuted: np.ndarray) -> np.ndarray:
    """The keys that `permute` was given."""
    for _ in range(2):
        permuted = permuted ^ (permuted >> _HALF)
        permuted = permuted * _BACK & _ALL
    return permuted


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted keys of sorted filters, in order, and their summed counts."""
    keys, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(keys, kind="stable")  # finds and merges the sorted runs
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in one byte each, and those from 255 on in eight more."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<i8").tobytes()


def unpack_counts(data: bytes, n: int, at: int = 0) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    large = counts == 255
    counts[large] = np.frombuffer(data, "<i8", int(large.sum()), at + n)
    return counts


def pack(keys: np.ndarray, counts: np.ndarray, known_bits: int = 0) -> bytes:
    """The filter of sorted, distinct permuted keys that agree in their `known_bits` upper bits."""
    rest = KEY_BITS - known_bits
    quotient_bits = min(rest, max(1, len(keys).bit_length()))
    remainder_bits = rest - quotient_bits
    quotient = (keys & np.uint64(2**rest - 1)) >> np.uint64(remainder_bits)
    # A one for each key and a zero after each quotient's last key.
    ends = np.zeros(len(keys) + 2**quotient_bits, np.uint8)
    ends[quotient.astype(np.int64) + np.arange(len(keys))] = 1
    width = -(-remainder_bits // 8)
    remainders = (keys & np.uint64(2**remainder_bits - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    header = np.array([len(keys), quotient_bits], "<i8")
    return b"".join(x.tobytes() for x in (header, np.packbits(ends), remainders.T)) + pack_counts(counts)


def unpack(data: bytes, known_bits: int = 0, upper: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Permuted keys and counts of a filter whose keys have `upper` as their `known_bits` upper bits."""
    n, quotient_bits = np.frombuffer(data, "<i8", 2).tolist()
    rest = KEY_BITS - known_bits
    remainder_bits = rest - quotient_bits
    width, bits = -(-remainder_bits // 8), n + 2**quotient_bits
    at = 16 + -(-bits // 8)
    ends = np.unpackbits(np.frombuffer(data, np.uint8, at - 16, 16), count=bits)
    quotient = np.flatnonzero(ends) - np.arange(n)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T
    return (np.uint64(upper << rest) | (quotient.astype(np.uint64) << np.uint64(remainder_bits))
            | remainders.view("<u8").ravel()), unpack_counts(data, n, at + n * width)
