"""Counters come back exactly, alone and merged."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from eventide.llm.quotient_filter import KEY_BITS, merged, pack, permute, restore, unpack


def test_permutation_is_invertible():
    keys = np.r_[np.arange(1000), 2**63 - 1 - np.arange(1000), np.random.default_rng(1).integers(0, 2**63, 1000)].astype(np.uint64)
    assert (restore(permute(keys)) == keys).all() and (permute(keys) < 2**KEY_BITS).all()
    assert len(set((permute(np.arange(4096, dtype=np.uint64)) >> np.uint64(51)).tolist())) > 2000


@pytest.mark.parametrize("known_bits", [0, 5])
@pytest.mark.parametrize("n", [0, 1, 3, 5000])
def test_round_trip(known_bits, n):
    rng = np.random.default_rng(n)
    upper = 2**known_bits - 1
    keys = np.unique(rng.integers(0, 2**(KEY_BITS - known_bits), n).astype(np.uint64) | np.uint64(upper << (KEY_BITS - known_bits)))
    counts = rng.choice([1, 2, 254, 255, 256, 2**40], len(keys))
    back = unpack(pack(keys, counts, known_bits), known_bits, upper)
    assert (back[0] == keys).all() and (back[1] == counts).all()


def test_merging_adds_counts():
    rng = np.random.default_rng(2)
    parts = [np.unique(permute(rng.integers(0, 300, 200).astype(np.uint64)), return_counts=True) for _ in range(4)]
    plain = Counter()
    for keys, counts in parts:
        plain.update(dict(zip(restore(keys).tolist(), counts.tolist())))
    keys, counts = merged(parts)
    assert dict(zip(restore(keys).tolist(), counts.tolist())) == plain and (np.diff(keys.astype(np.int64)) > 0).all()
