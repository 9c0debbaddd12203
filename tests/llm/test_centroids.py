"""Clusters against a plain loop over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from eventide.llm.centroids import embedding_centroids, lloyd
from eventide.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<double>, cluster string, id string, `group` int"


def expected(rows: list, dimensions: int, k: int = 8, rounds: int = 10) -> tuple[list, list]:
    """(id, cluster, distance) of each vector and the centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None
            and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    return sorted((i, *reversed(nearest(v))) for i, v in kept), centroids


@pytest.mark.parametrize("size", [1.0, 3e6, 1e18])
def test_equals_a_plain_loop(spark, size):
    rng = random.Random(5)
    rows = [(i, [size * rng.choice([-1, 0.1, 0.5, rng.random()]) for _ in range(5)]) for i in range(200)]
    rows += [(i, [size] * 5) for i in range(300, 380)] + [(7, rows[7][1])] * 3
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [math.nan] * 5),
           (904, [-math.inf] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame([(*r, "", "", 1) for r in rows + odd], SCHEMA).repartition(3)
    found = lloyd(table, dimensions=5, width=2, group=32)
    assigned, centroids = expected(rows + odd, 5)
    assert found.centroids == centroids
    fits = lambda d: d if d < 2**63 else None
    assert sorted((tuple(r) for r in found.assigned.collect()), key=lambda r: r[0]) == [(i, c, fits(d)) for i, c, d in assigned]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5], "", "", 1), (2, [2.0], "", "", 1)], SCHEMA)
    found = lloyd(table, dimensions=1)
    assert sorted(r.distance for r in found.assigned.collect()) == [0, 0] and len(found.centroids) == 2
    assert lloyd(table.limit(0)).assigned.collect() == []


def test_embedding_report(spark, root):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    assigned, centroids = expected(rows, 64)
    inertia = [sum(d for _, c, d in assigned if c == n) for n in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted(map(tuple, embedding_centroids(spark, root).collect())) == [
        (i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in assigned]
