"""Top-k search against sorting all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from eventide.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<double>, rank string, score string, query_id int"


def expected(rows: list, k: int) -> list:
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, a in usable:
        if q % 5 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            found += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 7])
@pytest.mark.parametrize("size", [1.0, 3e4, 7e4, 4e6])
def test_equals_sorting_all_scores(spark, block, size):
    rng = random.Random(block)
    rows = [(i, [size * rng.choice([0.1, -0.2, 0.5, rng.random()]) for _ in range(4)], "", "", 1) for i in range(150)]
    rows += [(i, [0.25 * size] * 4, "", "", 1) for i in range(200, 240)]
    rows += [(300, None, "", "", 1), (305, [], "", "", 1), (310, [1.0, None, 1.0, 1.0], "", "", 1), (None, [1.0] * 4, "", "", 1),
             (315, [math.nan] * 4, "", "", 1), (320, [math.inf, 0.0, 0.0, 0.0], "", "", 1), (325, [0.5, 0.5], "", "", 1)]
    found = top_k(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(0, [1.0], "", "", 1), (1, [2.0], "", "", 1)], SCHEMA)
    assert [tuple(r) for r in top_k(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 512 * 256)]
    assert top_k(docs.limit(0), F.col("vec_id") == 0).collect() == []
    assert top_k(docs, F.col("vec_id") == 9).collect() == []
