"""Model inference, async enrichment and text embedding inside Spark tasks.

Models are caller-supplied factories: each task builds its model once and
scores Arrow batches through it, with an in-task cache of repeated inputs and
an optional rate limit on model calls.
"""

from __future__ import annotations

import asyncio
import collections
import hashlib
import math
import re
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class RateLimiter:
    """Token bucket: at most `rate` calls per second (None = unlimited)."""

    def __init__(self, rate: float | None):
        self.rate, self.tokens, self.last = rate, rate or 0.0, time.monotonic()

    def acquire(self, n: int = 1) -> None:
        if not self.rate:
            return
        while True:
            now = time.monotonic()
            self.tokens = min(self.rate, self.tokens + (now - self.last) * self.rate)
            self.last = now
            if self.tokens >= n:
                self.tokens -= n
                return
            time.sleep((n - self.tokens) / self.rate)


class LruCache:
    def __init__(self, size: int):
        self.size, self.data = size, collections.OrderedDict()

    def get(self, k):
        if k in self.data:
            self.data.move_to_end(k)
            return self.data[k]
        return None

    def put(self, k, v):
        self.data[k] = v
        self.data.move_to_end(k)
        if len(self.data) > self.size:
            self.data.popitem(last=False)


def ml_predict(df: DataFrame, model_factory: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
               inputs: list[str], output: str | T.StructType, out_col: str = "prediction", cache_size: int = 10_000,
               calls_per_second: float | None = None, batch_rows: int = 1024) -> DataFrame:
    """Add `out_col`, a struct of the model's typed outputs, to every row.

    model_factory() runs once per task and returns fn(pandas inputs) -> pandas
    outputs with the columns of `output`. Rows are sent to the model in
    batches of `batch_rows`; inputs seen before in the task are served from
    the cache; `calls_per_second` limits model calls per task.
    """
    out_type = output if isinstance(output, T.StructType) else T._parse_datatype_string(output)
    names = out_type.names

    @F.pandas_udf(out_type)
    def score(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        cache, limiter = LruCache(cache_size), RateLimiter(calls_per_second)
        for batch in it:
            keys = list(batch.itertuples(index=False, name=None))
            results: list = [cache.get(k) for k in keys]
            todo = [i for i, r in enumerate(results) if r is None]
            for lo in range(0, len(todo), batch_rows):
                idx = todo[lo: lo + batch_rows]
                limiter.acquire()
                got = model(batch.iloc[idx].reset_index(drop=True))
                for j, i in enumerate(idx):
                    r = tuple(got.iloc[j][n] for n in names)
                    results[i] = r
                    cache.put(keys[i], r)
            yield pd.DataFrame(results, columns=names)

    return df.withColumn(out_col, score(F.struct(*[F.col(c) for c in inputs])))


def async_enrich(df: DataFrame, service_factory: Callable[[], Callable], key: str, output: str,
                 concurrency: int = 16, timeout_s: float = 1.0, retries: int = 2, ordered: bool = True,
                 cache_size: int = 10_000) -> DataFrame:
    """Call an async service once per row with bounded concurrency, timeouts, retries and a cache.

    service_factory() runs once per task and returns `async fn(key) -> dict`.
    Adds the `output` fields plus `attempts` and `status` (ok, timeout or
    error). ordered=False emits rows as calls complete.
    """
    out_type = T._parse_datatype_string(output)
    full = T.StructType(list(df.schema.fields) + list(out_type.fields) + [
        T.StructField("attempts", T.IntegerType()), T.StructField("status", T.StringType())])
    names = out_type.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        service = service_factory()
        cache = LruCache(cache_size)
        loop = asyncio.new_event_loop()
        try:
            for pdf in batches:
                yield loop.run_until_complete(_enrich_batch(pdf, service, cache, key, names, concurrency,
                                                            timeout_s, retries, ordered))
        finally:
            loop.close()

    return df.mapInPandas(run, full)


async def _enrich_batch(pdf, service, cache, key, names, concurrency, timeout_s, retries, ordered):
    sem = asyncio.Semaphore(concurrency)

    async def one(i, k):
        hit = cache.get(k)
        if hit is not None:
            return i, hit, 0, "ok"
        attempts = 0
        async with sem:
            while attempts <= retries:
                attempts += 1
                try:
                    res = await asyncio.wait_for(service(k), timeout_s)
                    cache.put(k, res)
                    return i, res, attempts, "ok"
                except asyncio.TimeoutError:
                    status = "timeout"
                except Exception:
                    status = "error"
        return i, {}, attempts, status

    tasks = [asyncio.ensure_future(one(i, k)) for i, k in enumerate(pdf[key].tolist())]
    done = []
    if ordered:
        done = await asyncio.gather(*tasks)
    else:
        for fut in asyncio.as_completed(tasks):
            done.append(await fut)
    order = [d[0] for d in done]
    out = pdf.iloc[order].reset_index(drop=True)
    for n in names:
        out[n] = [d[1].get(n) for d in done]
    out["attempts"] = [d[2] for d in done]
    out["status"] = [d[3] for d in done]
    return out


_TOKEN = re.compile(r"\w+", re.UNICODE)


def hashing_embedder(dim: int = 64) -> Callable[[str | None], list[float] | None]:
    """A text embedding model: signed feature hashing of lower-cased word tokens
    and character trigrams, scaled to unit length."""

    def embed(text: str | None) -> list[float] | None:
        if text is None:
            return None
        v = np.zeros(dim)
        toks = _TOKEN.findall(text.lower())
        grams = [t[i:i + 3] for t in toks for i in range(max(1, len(t) - 2))]
        for tok in toks + grams:
            h = int.from_bytes(hashlib.blake2b(tok.encode(), digest_size=8).digest(), "little")
            v[h % dim] += 1.0 if (h >> 32) & 1 else -1.0
        n = math.sqrt(float(v @ v))
        return (v / n).tolist() if n else v.tolist()

    return embed


def embed_text(col: Column, dim: int = 64) -> Column:
    """Vectorized embedding of a text column (array<float>) with the hashing model."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def emb(s: pd.Series) -> pd.Series:
        model = hashing_embedder(dim)
        return s.map(model)

    return emb(col)
