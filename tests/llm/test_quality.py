"""Quality scores on documents whose labels were held out."""

from __future__ import annotations

from eventide.llm.quality import GOOD, good_documents, held_out, in_share, score_quality
from eventide.sources.tables import read_table

SCHEMA = "doc_id long, text string, score string, quality int"


def ranked_above(scored: list[tuple[float, int]]) -> float:
    """Share of pairs of a good and a bad document in which the good one scores higher."""
    good, bad = ([s for s, q in scored if q == k] for k in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_accuracy(spark, root):
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    rows = (score_quality(docs, labels).selectExpr("row.doc_id", "score").join(labels.select("doc_id", "quality"), "doc_id")
            .filter(held_out()).collect())
    assert len(rows) > 50
    assert ranked_above([(r.score, r.quality) for r in rows]) > 0.97
    assert sum((r.score >= GOOD) == r.quality for r in rows) / len(rows) > 0.95


def test_odd_texts_and_missing_labels(spark, root):
    labels = read_table(spark, root, "labels")
    odd = [(-1, None, "", 1), (-2, "", "", 1), (-3, " \n", "", 1), (None, "x", "", 1), (-4, "word " * 50000, "", 1)] * 2
    docs = read_table(spark, root, "documents").selectExpr("doc_id", "text", "lang score", "1 quality")
    scored = score_quality(docs.unionByName(spark.createDataFrame(odd, SCHEMA)), labels)
    found = scored.filter("row.doc_id < 0 or row.doc_id is null").collect()
    assert len(found) == 10 and all(0 <= r.score <= 1 for r in found)
    unlabelled = spark.createDataFrame(odd, SCHEMA)
    assert good_documents(unlabelled, labels.limit(0)).count() == 10
    assert good_documents(unlabelled.limit(0), labels).collect() == []


def test_small_shares_are_kept(spark):
    rows = spark.range(20_000_000)
    assert 5 <= rows.filter(in_share("id", 1e-6, 1)).count() <= 50
    assert rows.filter(in_share("id", 1.0, 1)).count() == 20_000_000
