"""Repeated windows against a count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventide.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages

SCHEMA = "doc_id long, text string, key string, places string"


def expected(rows: list, window: int = 35) -> list:
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    count = Counter(tuple(w[k:k + window]) for _, w in texts for k in range(len(w) - window + 1))
    out = []
    for i, w in texts:
        gone = {k + x for k in range(len(w) - window + 1) if count[tuple(w[k:k + window])] > 1 for x in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("limits", [{}, {"group_bytes": 5000, "fan": 8}])
def test_removed_words_equal_a_full_count(spark, limits):
    rng = random.Random(4)
    word = lambda: rng.choice(["é", "The", "the", "x", "yy", "zzz"]) + str(rng.randrange(40))
    shared = [[word() for _ in range(n)] for n in (34, 35, 36, 57, 300)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            part = rng.choice(shared)
            a = rng.randrange(max(1, len(part) - 36))
            words += part[a:a + rng.randint(30, 300)] + [word() for _ in range(rng.randrange(4))]
        rows.append((i, rng.choice([" ", "  ", "\n", "\t "]).join(words) + rng.choice(["", " "]), "k", "p"))
    rows += [(None, None, None, None), (900, "", "", ""), (901, " \n", "", ""), (902, "a " * 20000, "", ""),
             (903, " ".join(f"w{k}" for k in range(40)), "", ""), (903, " ".join(f"w{k}" for k in range(40)), "", ""),
             (904, "b " * 35, "", ""), (905, "c " * 36, "", "")]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), **limits).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
