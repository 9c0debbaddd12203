"""Quality of web documents, learnt from good examples and unlabelled text.

The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: unlabelled documents count as bad ones, the share of good documents
among them (the class prior) is taken out again with the help of the trusted good
ones, and the estimated risk of bad documents is kept from falling below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import annotate
from eventide.llm.words import Spans, Words, distinct
from eventide.sources.tables import read_table

#: Good and unlabelled documents to learn from, about as many of each, and the score from which a document counts as good.
SAMPLE, GOOD = 20_000, 0.7

_MARKS = (b".,;:", b"!?", b"#$%&*@^~", b"|<>{}[]\\/=_", b"0123456789", b"\n", bytes(range(65, 91)))


def features(texts: pa.Array) -> np.ndarray:
    """Numbers that describe how a text is written, a row for each text."""
    words = Words(texts)
    size = np.diff(words.offsets)
    n, row, value = np.maximum(words.counts, 1), words.rows(), words.hashes()
    columns = [np.log1p(words.counts), np.log1p(size) - np.log1p(words.counts)]
    full = np.flatnonzero(size)
    for marks in _MARKS:
        kind = np.zeros(256, np.uint8)
        kind[list(marks)] = 1
        share = np.zeros(len(n))
        if len(full):
            share[full] = np.add.reduceat(kind[words.data], words.offsets[full], dtype=np.int64) / size[full]
        columns.append(np.sqrt(share))
    for back in (1, 2):
        same = (value[back:] == value[:-back]) & (row[back:] == row[:-back])
        columns.append(np.sqrt(np.bincount(row[back:][same], minlength=len(n)) / n))
    begin, end, of = words.windows(3)
    for own, hashes, count in ((row, value, words.counts), (of, Spans(value).hash(begin, end), words.counts - 2)):
        different = np.bincount(distinct(own, hashes)[0], minlength=len(n))
        columns.append(np.log((different + 1) / (np.maximum(count, 0) + 1)))
    return np.stack(columns, 1)


class QualityModel:
    """One hidden layer over standardised features."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 1500):
        rng = np.random.default_rng(11)
        everything = np.concatenate([good, unlabelled])
        self.mean, self.scale = everything.mean(0), everything.std(0) + 1e-6
        good, unlabelled = self._standard(good), self._standard(unlabelled)
        self.weights = [rng.normal(0, 0.3, (good.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden),
                        np.array(np.log(prior / (1 - prior)))]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            p, u = (x[rng.integers(0, len(x), min(len(x), 2048))] for x in (good, unlabelled))
            slopes = self._slopes(p, u, prior)
            for k, (w, slope) in enumerate(zip(self.weights, slopes)):
                first, second = moments[k]
                first = 0.9 * first + 0.1 * slope
                second = 0.999 * second + 0.001 * slope**2
                moments[k] = first, second
                rate = 0.01 * (1 - step / (steps + 1))
                self.weights[k] = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def _slopes(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> list[np.ndarray]:
        """Gradient of prior * loss(good as good) + max(0, loss(unlabelled as bad) - prior * loss(good as bad))."""
        a, b, c, d = self.weights
        x = np.concatenate([good, unlabelled])
        layer = np.tanh(x @ a + b)
        margin = layer @ c + d
        score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        n, m = len(good), len(unlabelled)
        as_bad = np.logaddexp(0, margin)
        slope = np.zeros(n + m)
        if as_bad[n:].mean() - prior * as_bad[:n].mean() >= 0:
            slope[:n] = prior * (score[:n] - 1) / n - prior * score[:n] / n
            slope[n:] = score[n:] / m
        else:  # the estimate has gone below zero: step back on that part alone
            slope[:n] = prior * score[:n] / n
            slope[n:] = -score[n:] / m
        back = slope[:, None] * c * (1 - layer**2)
        return [x.T @ back + 1e-4 * a, back.sum(0), layer.T @ slope + 1e-4 * c, slope.sum()]

    def score(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return 1 / (1 + np.exp(-np.clip(np.tanh(self._standard(x) @ a + b) @ c + d, -30, 30)))


def held_out(id_column: str = "doc_id") -> Column:
    """Rows that never lend a label: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string")) % 4 == 2, F.lit(False))


def in_share(column: str, share: float, salt: int) -> Column:
    """True for this share of a column's values, chosen by all 64 bits of a hash: no share above 2**-64 is lost."""
    return F.xxhash64(column, F.lit(salt)) < F.lit(min(int(share * 2**64), 2**64 - 1) - 2**63)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on about `sample` documents labelled good and as many of all documents, held-out ones excepted.

    The class prior is the share of good ones among the labels. None if there is nothing to learn from.
    """
    own = labels.filter(~held_out()).filter("quality is not null and doc_id is not null")
    n, good = own.agg(F.count("*"), F.sum((F.col("quality") == 1).cast("long"))).first()
    if not good:
        return None

    def chosen(ids: DataFrame, salt: int) -> DataFrame:
        return ids.select("doc_id").distinct().filter(in_share("doc_id", min(1.0, sample / max(1, ids.count())), salt))
    sets = []
    for ids in (chosen(own.filter("quality = 1"), 1), chosen(docs.filter(~held_out()).filter("doc_id is not null"), 2)):
        texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
        rows = annotate(texts, "text", lambda t: {"x": pa.array(list(features(t)), pa.list_(pa.float64()))},
                        "x array<double>", keep=["doc_id"]).select("x").toArrow().column("x")
        sets.append(np.array(rows.to_pylist(), float))
    if not len(sets[0]) or not len(sets[1]):
        return None
    return QualityModel(*sets, prior=min(max(good / n, 0.01), 0.99))


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """`row` (the document, or its columns `keep`) and score, 0 to 1, higher for good documents.

    Only the text counts. Null texts score as empty ones. Without labels of good
    documents nothing can be told apart, and every score is 1. Other columns may
    have any names.
    """
    model = learn(docs, labels)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {"score": pa.array(model.score(features(texts)) if model else np.ones(len(texts)))}
    return annotate(docs, "text", compute, "score double", keep)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ["doc_id"])
    return scored.select(F.col("row.doc_id").alias("doc_id"), "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score counts as good."""
    return score_quality(docs, labels).filter(F.col("score") >= GOOD).select("row.*")
