"""The vector index after changes against an index built anew, and against sorting all similarities."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
from eventide.session import run_dir
from eventide.sources.vector_index import VectorIndex

SCHEMA = "id long, version timestamp, vec array<float>"


def test_search_after_changes_equals_all_similarities(spark):
    rng = random.Random(5)
    time = lambda n: datetime(2024, 1, 1) + timedelta(hours=n)
    vector = lambda: [float(rng.randint(-9, 9)) for _ in range(4)]
    changes = [(rng.randrange(60), time(n), None if rng.random() < 0.2 else vector()) for n in range(300)]
    late = changes[:]
    rng.shuffle(late)
    late += [(None, time(1), vector()), (3, None, vector()), (70, time(1), [0.0] * 4)]
    index = VectorIndex(spark, run_dir(spark, "index_test")).create(spark.createDataFrame(
        [(i, vector()) for i in range(80)], "id long, vec array<float>"), nlist=6)
    batches = [spark.createDataFrame(late[n::4], SCHEMA) for n in range(4)]
    for batch_id in (0, 1, 1, 2, 3, 3):
        index.apply(batches[batch_id], batch_id)
    latest = {i: v for i, _, v in changes} | {70: [0.0] * 4}
    latest = {i: np.array(v) / (np.linalg.norm(v) or 1) for i, v in latest.items() if v}
    held = {r.id: r.vec for r in index.live().collect()}
    assert index.live().count() == len(held) and held.keys() == latest.keys()
    assert all(np.allclose(held[i], latest[i]) for i in held)
    queries = [(i, vector()) for i in range(20)]
    found = index.search(spark.createDataFrame(queries, "id long, vec array<float>"), 3, nprobe=6).collect()
    for i, q in queries:
        best = sorted((q @ v / (np.linalg.norm(q) or 1) for v in latest.values()), reverse=True)[:3]
        own = sorted((r for r in found if r.id == i), key=lambda r: r.rank)
        assert np.allclose([r.similarity for r in own], best)
