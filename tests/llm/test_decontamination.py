"""FM-index and benchmark passages against plain searches."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventide.llm.decontamination import find_benchmark_passages, without_benchmark_passages
from eventide.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, n_words string, row int, items string, n_chars int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list) -> tuple:
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        for k in range(max(1, len(w) - 9) if w and item is not None else 0):
            part = w[k:k + 10]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("seed", range(12))
def test_index_finds_every_place(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, rng.integers(2, 9), rng.integers(1, 400))
    index = FMIndex(text)
    for n in (1, 2, 5):
        phrases = rng.integers(1, 10, (30, n))
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            places = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b))) == places


@pytest.mark.parametrize("part_bytes", [10**7, 900])
def test_spans_equal_a_plain_search(spark, part_bytes):
    rng = random.Random(5)
    word = lambda: rng.choice(["Ab", "cd", "é", "x1", "ef", "gh"]) + str(rng.randrange(9))
    items = [(k, " ".join(word() for _ in range(rng.randint(8, 40)))) for k in range(25)]
    items += [(100, "Solo-word"), (101, None), (102, ""), (103, " . "), (None, "zz yy"), (9, items[3][1])]
    texts = [None, "", "--", "solo, Word solo", "x" * 100000, "solo word" * 3000]
    for _ in range(120):
        part = words(rng.choice(items[:25])[1])
        a = rng.randrange(len(part))
        texts.append(", ".join([word() for _ in range(rng.randrange(20))] + part[a:a + rng.randint(5, 30)]
                               + [word() for _ in range(rng.randrange(3))] + part[:rng.randrange(15)]))
    docs = spark.createDataFrame([(i, t, "w", 1, "i", 5) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark, part_bytes=part_bytes).collect()
    assert len(found) == len(texts)
    for r in found:
        hit = [i for b, e in zip(r.begins, r.ends) for i in range(b, e)]
        assert (r.n_words, hit, r["items"]) == expected(r.row.text, items)
        assert (r.clean is None) == (not hit)
        if hit:
            assert words(r.clean) == [w for i, w in enumerate(words(r.row.text)) if i not in set(hit)]


def test_clean_documents_stay_as_they_are(spark):
    phrase = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Aa {phrase}!", "", 1, "", 9), (2, "Ünï one two", "", 1, "", 9),
                                  (None, None, None, None, None, None)], SCHEMA)
    benchmark = spark.createDataFrame([(7, phrase.upper())], "item_id long, text string")
    left = without_benchmark_passages(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [
        (1, "Aa !", "", 1, "", 4), (2, "Ünï one two", "", 1, "", 9), (None,) * 6]
    assert without_benchmark_passages(docs.limit(0), benchmark.limit(0)).collect() == []
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == 3
