"""Declared tables, repartitioning strategies, side outputs and dead-letter routing."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.routing import distribute, split, validate
from eventide.sources.tables import SCHEMAS, declared_table, table_path


def test_declared_table_with_computed_and_metadata_columns(spark, root):
    t = declared_table(spark, table_path(root, "shop_orders"), SCHEMAS["shop_orders"],
                       computed={"event_date": F.to_date("event_time")}, metadata=True)
    r = t.select("event_date", "_file").first()
    assert r.event_date is not None and r._file.endswith(".parquet")


def test_distribution_strategies_keep_rows(spark, root):
    df = spark.read.parquet(table_path(root, "ticks"))
    n = df.count()
    for how in ("hash", "rebalance", "rescale", "shuffle", "global", "broadcast"):
        out = distribute(df, how, n=4, keys=["symbol"])
        assert out.count() == n
    assert distribute(df, "global").rdd.getNumPartitions() == 1


def test_split_and_validate(spark):
    # Made-up rows: amounts with a null and a negative value.
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, -1.0), (4, 2000.0)], "id int, amount double")
    outs = split(df, {"big": F.col("amount") >= 1000, "missing": F.col("amount").isNull()})
    assert [r.id for r in outs["big"].collect()] == [4] and [r.id for r in outs["missing"].collect()] == [2]
    good, bad = validate(df, [("missing_amount", F.col("amount").isNull()), ("negative", F.col("amount") < 0)])
    assert sorted(r.id for r in good.collect()) == [1, 4]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(2, "missing_amount"), (3, "negative")]


def test_generated_sequential_and_keyed(spark):
    from eventide.sources.generated import generate
    ids = [r.id for r in generate(spark, 10).collect()]
    assert ids == list(range(1, 11))
    keys = generate(spark, 1000, key_space=50).select("key").collect()
    assert all(0 <= r.key < 50 for r in keys) and len({r.key for r in keys}) > 40


def test_decode_json_modes(spark):
    import pytest
    from eventide.sources.codec import decode_json, encode_json
    # Made-up payloads: one valid, one truncated, one missing.
    df = spark.createDataFrame([(1, '{"page": "/p/1", "n": 3}'), (2, '{"page": "/p'), (3, None)],
                               "id int, props string")
    d = decode_json(df, "props", "page string, n bigint")
    assert [(r.id, r.record.page if r.record else None) for r in d.orderBy("id").collect()] == [
        (1, "/p/1"), (2, None), (3, None)]
    good, bad = decode_json(df, "props", "page string, n bigint", on_error="route")
    assert sorted(r.id for r in good.collect()) == [1, 3] and [r.id for r in bad.collect()] == [2]
    with pytest.raises(Exception, match="unparsable record"):
        decode_json(df, "props", "page string", on_error="fail").collect()
    assert encode_json(good.where("id = 1"), ["id"]).first().value == '{"id":1}'


def test_word_udtf_matches_flat_map(spark):
    from eventide.operators.routing import word_table_udtf
    Words = word_table_udtf()
    # Made-up texts with repeated and leading spaces.
    df = spark.createDataFrame([(1, "  eco kit  kit"), (2, None)], "id int, text string")
    out = df.lateralJoin(Words(F.col("text").outer())).select("id", "position", "word").collect()
    assert [(r.id, r.position, r.word) for r in out] == [(1, 1, "eco"), (1, 2, "kit"), (1, 3, "kit")]


def test_count_and_time_evictors(spark):
    import datetime as dt
    from eventide.operators.windows import evict
    t0 = dt.datetime(2025, 1, 1)
    # Made-up rows: one key, a row every minute.
    df = spark.createDataFrame([("k", t0 + dt.timedelta(minutes=i), i) for i in range(10)], "k string, ts timestamp, i int")
    assert sorted(r.i for r in evict(df, "k", ["ts"], keep_last=3).collect()) == [7, 8, 9]
    assert sorted(r.i for r in evict(df, "k", ["ts"], within_us=90_000_000).collect()) == [8, 9]
