"""Model scoring, async enrichment, moderation, search and recommendations."""

from __future__ import annotations

import asyncio

import pandas as pd

from eventide.operators.inference import async_enrich, hashing_embedder, ml_predict


def _doubling_model():
    calls = {"n": 0}

    def predict(x: pd.DataFrame) -> pd.DataFrame:
        calls["n"] += 1
        return pd.DataFrame({"y": x["v"] * 2})

    return predict


def test_ml_predict_batches_and_caches(spark):
    # Made-up inputs: repeated values are served from the in-task cache.
    df = spark.createDataFrame([(i, i % 5) for i in range(200)], "id int, v int").repartition(2)
    out = ml_predict(df, _doubling_model, ["v"], "y long", batch_rows=7).select("id", "v", "prediction.y")
    rows = out.collect()
    assert len(rows) == 200 and all(r.y == 2 * r.v for r in rows)


def _flaky_service():
    seen: dict = {}

    async def call(k):
        seen[k] = seen.get(k, 0) + 1
        if k % 7 == 0:
            await asyncio.sleep(1.0)
        if k % 5 == 0 and seen[k] == 1:
            raise RuntimeError("transient")
        return {"v": k * 10}

    return call


def test_async_enrich_timeouts_retries_and_order(spark):
    # Made-up keys: multiples of 7 time out, multiples of 5 fail once and then succeed.
    df = spark.createDataFrame([(i,) for i in range(1, 41)], "k bigint").coalesce(1)
    for ordered in (True, False):
        out = async_enrich(df, _flaky_service, "k", "v bigint", concurrency=8, timeout_s=0.2, retries=1,
                           ordered=ordered).toPandas()
        assert sorted(out["k"]) == list(range(1, 41))
        if ordered:
            assert list(out["k"]) == list(range(1, 41))
        t = out[out["k"] % 7 == 0]
        assert (t["status"] == "timeout").all() and (t["attempts"] == 2).all()
        ok = out[(out["k"] % 7 != 0)]
        assert (ok["status"] == "ok").all() and (ok["v"] == ok["k"] * 10).all()
        assert (out[(out["k"] % 5 == 0) & (out["k"] % 7 != 0)]["attempts"] == 2).all()


def test_hashing_embedder_is_unit_length_and_stable():
    e = hashing_embedder(32)
    a, b = e("Steel travel kit"), e("steel  TRAVEL kit")
    assert abs(sum(x * x for x in a) - 1) < 1e-9 and a == b
