"""Shards hold every record once, evenly and in random order."""

from __future__ import annotations

from collections import Counter

import pytest

from eventide.llm.sharding import shuffle_into_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, slot string, bucket string, row int"


@pytest.mark.parametrize("n", [0, 1, 5, 8, 1003])
def test_every_record_has_its_own_slot(spark, n):
    rows = [(i if i % 3 else None, None if i % 3 == 0 else "x" * (i % 50), "a", "b", "c", i % 3) for i in range(n)]
    found = shuffle_into_shards(spark.createDataFrame(rows, SCHEMA).repartition(3), bucket_bytes=500).collect()
    assert Counter(tuple(r.row) for r in found) == Counter(rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) <= set(range(8)) and (n < 8 or max(counts.values()) - min(counts.values()) <= 1)
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in sorted(counts) for k in range(counts[s])]


def test_order_is_random_and_repeatable(spark):
    docs = spark.range(0, 4000, numPartitions=4).selectExpr("id doc_id", "'t' text")
    first, again, other = (
        [r.row.doc_id for r in shuffle_into_shards(docs, seed=s).orderBy("shard", "slot").collect()] for s in (1, 1, 2))
    assert first == again != other
    for order in (first, other):
        mean = sum(i * x for i, x in enumerate(order)) / 4000 / 1999.5**2
        assert abs(mean - 1) < 0.03  # 1 where places and ids are unrelated, 4/3 where sorted


def test_written_shards(spark, tmp_path):
    docs = spark.range(100).selectExpr("id doc_id", "cast(id as string) text")
    write_shards(shuffle_into_shards(docs, shards=3), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(100))
    assert back.groupBy("_shard").count().count() == 3
