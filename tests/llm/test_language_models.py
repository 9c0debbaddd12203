"""Losses against plain counting, and separation of held-out good and bad documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from eventide.llm.language_models import AFTER, ALONE, cross_entropy_difference
from eventide.llm.quality import held_out
from eventide.sources.tables import read_table
from tests.llm.test_quality import ranked_above

SCHEMA = "doc_id long, text string, score string, n_tokens int"


def pairs(text: list[str]) -> list[tuple[str, str]]:
    return list(zip(["^", *text], text))


def loss(text: list[str], everything: list[list[str]], own: list[list[str]]) -> float:
    """Loss per word in a model of the texts `own`, which are some of `everything`."""
    word, all_words = (Counter(w for t in texts for w in t) for texts in (own, everything))
    before, pair = Counter(w for t in own for w in ["^", *t]), Counter(p for t in own for p in pairs(t))
    total = 0.0
    for a, b in pairs(text):
        share = max(all_words[b], 1) / (all_words.total() + 1)
        alone = (word[b] + ALONE * share) / (word.total() + ALONE)
        total -= math.log2((pair[a, b] + AFTER * alone) / (before[a] + AFTER))
    return total / len(text)


def test_losses_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randint(1, 30))) for _ in range(60)]
    texts += ["only here here", "J i"]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (90, None, "", 1), (91, " ", "", 1)], SCHEMA).repartition(3)
    trusted = spark.createDataFrame([(i,) for i in (*range(0, 62, 3), 3, None)], "doc_id long")
    words = [t.lower().split() for t in texts]
    scored = cross_entropy_difference(docs, trusted).collect()
    assert sorted(r.row.doc_id for r in scored) == [*range(62), 90, 91]
    for r in scored:
        i = r.row.doc_id
        if i < 62:
            others = [t for k, t in enumerate(words) if k != i]
            assert r.n_tokens == len(words[i])
            assert r.background_loss == pytest.approx(loss(words[i], others, others))
            assert r.target_loss == pytest.approx(
                loss(words[i], others, [t for k, t in enumerate(words) if k != i and k % 3 == 0]))
            assert r.score == pytest.approx(r.background_loss - r.target_loss)
        else:
            assert (r.n_tokens, r.target_loss, r.score) == (0, None, None)


def test_held_out_good_documents_score_higher(spark, root):
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    trusted = labels.filter(~held_out()).filter("quality = 1")
    rows = (cross_entropy_difference(docs, trusted).selectExpr("row.doc_id", "score").join(labels, "doc_id")
            .filter(held_out()).filter("score is not null").collect())
    assert ranked_above([(r.score, r.quality) for r in rows]) > 0.8


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "", 1)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long")
    assert cross_entropy_difference(docs.limit(0), none).collect() == []
    assert cross_entropy_difference(docs, none).first().n_tokens == 2
