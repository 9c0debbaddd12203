"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventide.llm.near_duplicates import (BANDS, ROWS, _block_counts, _in_turn, coarse, keep_one_of_each_group,
                                          near_duplicates, registers, similarity)

SCHEMA = "doc_id long, text string, n string, id string, component long"


def shingles(text: str | None) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows: list) -> dict:
    """doc_id -> (set size, smallest id reachable), by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    return {i: (len(s), top(i)) for i, s in sets}


def varied_copies(seed: int, groups: int, copies: int) -> list:
    """Texts with one to a few changed words each, around the link threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(rng.randint(3, 150))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(text) // 30)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows) + 1, " ".join(text), "x", "y", 0))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [7, 4000])
def test_components_equal_all_pairs(spark, block):
    rows = varied_copies(block, 12, 25) + [
        (900, None, None, None, None), (901, "", "", "", 1), (902, " \t\n", "", "", 1), (903, "one two", "", "", 1),
        (904, "ONE  two", "", "", 1), (905, "One two", "", "", 1), (906, "Ä b c d e f", "", "", 1),
        (907, "ä b c d e f", "", "", 1), (908, "word " * 30000, "", "", 1), (909, "word " * 9, "", "", 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", "", "", 1), (None, "a b c d e f", "", "", 1), (3, "a b c d e f", "", "", 1),
            (3, "a b c d e f", "", "", 1), (2, "a b c d e f", "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, 0, True), (0, 0, True), (2, 2, True), (3, 2, False), (3, 2, False)]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2]


def test_repeated_row_stays_once(spark):
    docs = spark.createDataFrame([(1, "a b c", "", "", 1)] * 3 + [(2, "d e f", "", "", 1)], SCHEMA)
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == [1, 2]


def test_long_texts_make_more_blocks(spark):
    members = spark.createDataFrame([(1, i, 1000) for i in range(10)] + [(2, 20 + i, 10) for i in range(10)],
                                    "cluster long, id long, n long")
    counts = _block_counts(members.select("cluster", "id"), members.select("id", "n"), 4000, 2500).collect()
    assert {r.cluster: r.blocks for r in counts} == {1: 4, 2: 1}
    waiting = members.withColumn("component", members.id)
    assert sorted(r.id // 20 for r in _in_turn(waiting, 32, 4000, 2500).collect()) == [0] * 2 + [1] * 10
    assert _in_turn(waiting.filter("cluster = 1"), 32, 4000, 500).count() == 1


def test_components_of_clusters_split_by_shingles(spark):
    rows = varied_copies(3, 6, 20)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), block_shingles=300).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_unrelated_sets_hardly_share_buckets():
    sizes = np.random.default_rng(1).integers(50, 400, 5000)
    values = np.random.default_rng(2).integers(0, 2**64, sizes.sum(), dtype=np.uint64)
    fine = registers(values, np.cumsum(sizes) - sizes).reshape(-1, BANDS, ROWS)
    shared = sum(len(fine) - len(np.unique(fine[:, band], axis=0)) for band in range(BANDS))
    assert shared <= 5  # of 100,000


def test_estimates_are_close_for_sets_of_unequal_size():
    values = np.random.default_rng(3).integers(0, 2**64, 200 * 1000, dtype=np.uint64).reshape(200, 1000)
    whole = coarse(registers(values.ravel(), np.arange(200) * 1000))
    part = coarse(registers(values[:, :800].ravel(), np.arange(200) * 800))
    found = similarity(whole, part, np.full(200, 1000.0), np.full(200, 800.0))
    assert abs(found.mean() - 0.8) < 0.02 and found.min() > 0.6


def test_rows_of_one_id_connect_their_texts(spark):
    texts = {1: "a b c d e f", 2: "g h i j k l", 3: "m n o p q r"}
    rows = [(1, texts[1]), (2, texts[2]), (5, texts[1]), (5, texts[2]), (5, ""), (6, texts[3]), (4, texts[3]), (6, None)]
    docs = spark.createDataFrame([(i, t, "", "", 1) for i, t in rows], SCHEMA)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(1, 2, 1), (2, 2, 1), (4, 2, 4), (5, 0, 1), (5, 2, 1), (5, 2, 1), (6, 0, 4), (6, 2, 4)]
