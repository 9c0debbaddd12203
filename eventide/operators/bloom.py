"""Probabilistic deduplication with Bloom filters of bounded size."""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.folds import Processor, keyed_fold


class BloomFilter:
    """A Bloom filter sized for `capacity` items at false-positive rate `fpp`."""

    def __init__(self, capacity: int, fpp: float):
        self.m = max(64, int(math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))))
        self.k = max(1, int(round(self.m / capacity * math.log(2))))
        self.bits = np.zeros((self.m + 7) // 8, dtype=np.uint8)

    def _positions(self, item: int):
        b = int(item).to_bytes(8, "little", signed=True)
        h1 = xxhash.xxh64_intdigest(b, seed=0)
        h2 = xxhash.xxh64_intdigest(b, seed=1) | 1
        return [(h1 + i * h2) % self.m for i in range(self.k)]

    def add_if_new(self, item: int) -> bool:
        """True when the item was (probably) not seen; it is recorded either way."""
        new = False
        for p in self._positions(item):
            byte, bit = p >> 3, 1 << (p & 7)
            if not self.bits[byte] & bit:
                new = True
                self.bits[byte] |= bit
        return new


class _BloomDedup(Processor):
    def __init__(self, capacity: int, fpp: float, id_col: str):
        self.capacity, self.fpp, self.id_col = capacity, fpp, id_col
        self.filter, self.held, self.last = BloomFilter(capacity, fpp), 0, None

    def process(self, row):
        item = row[self.id_col]
        if self.held and item == self.last:
            return
        if self.held == self.capacity:
            # Rows come sorted by id, so ids in the full filter do not return.
            self.filter, self.held = BloomFilter(self.capacity, self.fpp), 0
        self.last = item
        if self.filter.add_if_new(item):
            self.held += 1
            yield row


def bloom_dedup(df: DataFrame, id_col: str, reset_col: str, fpp: float = 0.01, capacity: int = 1_000_000,
                buckets: int = 64) -> DataFrame:
    """Drop repeated ids with one Bloom filter per (hash bucket, reset period).

    Memory is buckets x periods-in-flight x filter size, independent of the
    number of ids. A filter starts empty every period of `reset_col` (for
    example the arrival day), which bounds its fill; repeats within a period are
    dropped, and a new id is dropped with probability at most `fpp`: a filter that
    has taken `capacity` ids is replaced by an empty one.
    """
    cols = df.columns
    d = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int"))
    schema = d.schema
    out = keyed_fold(d, ["_bucket", reset_col], [id_col], lambda k: _BloomDedup(capacity, fpp, id_col), schema,
                     partitions=buckets)
    return out.select(*cols)
