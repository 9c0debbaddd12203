"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm.collocations import collocations, document_phrases
from eventide.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, word string, n string, key int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple[str, str]], top: int = 2000, least: int = 10) -> list:
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in 1, 2, 3:
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        hidden = {part for phrase, a in candidates.items() if len(phrase) == 3
                  for part in (phrase[:2], phrase[1:]) if 2 * a >= candidates[part]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in hidden:
                score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("lexicon", [2**21 - 1, 6, 0])
def test_equals_plain_counting(spark, lexicon):
    rng = random.Random(4)
    alphabet = ["the", "The", "of", "a", "é", "É", "new", "york city", "x.y", "\t", "end\n", "|", " ", *"bcdefgh"]
    rows = [(i, " ".join(rng.choices(alphabet, weights=range(40, 40 - 2 * len(alphabet), -2), k=rng.randint(0, 60))),
             rng.choice(["en", "en", "de", None, "und", ""]), "", "", 1) for i in range(150)]
    rows += [(500, None, "en", "", "", 1), (501, "  ", "xx", "", "", 1), (502, "red green blue " * 3000, "fr", "", "", 1)]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=40, lexicon=lexicon)
    assert sorted(map(tuple, found.collect())) == expected([r[1:3] for r in rows], top=40)


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "", "", 1)], SCHEMA)
    assert collocations(docs).collect() == [] and collocations(docs.limit(0)).collect() == []


def test_document_report(spark, root):
    rows = [(r.text, r.lang) for r in read_table(spark, root, "documents").select("text", "lang").collect()]
    assert sorted(map(tuple, document_phrases(spark, root).collect())) == expected(rows)
