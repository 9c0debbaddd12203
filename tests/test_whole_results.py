"""Results stay whole beyond filter sizes, file order and missing partners."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.columns import json_field, json_is_object
from eventide.operators.bloom import bloom_dedup
from eventide.operators.schema import evolve
from eventide.plans import cdc, orders


def test_full_bloom_filters_are_replaced(spark):
    ids = spark.range(20_000).selectExpr("id", "'d' day")
    found = bloom_dedup(ids.unionByName(ids), "id", "day", capacity=100, buckets=4)
    assert found.count() == found.distinct().count() >= 0.98 * 20_000


def test_json_with_trailing_text_is_invalid(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} junk', '{"a": 1},{"b": 2}', '{"a": 1}] x', '{"a": 1', "", "[1]", "1", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", json_is_object("t").alias("ok"), json_field("t", "a", "bigint").alias("a")).orderBy("i").collect()
    assert [r.ok for r in rows] == [True, True] + [False] * 7 + [None]
    assert [r.a for r in rows] == [1, 1] + [None] * 8


def test_numbers_are_widened(spark):
    both = evolve(spark.sql("select 1 k, 2 n"), spark.sql("select 2 k, 5000000000 n"), "try")
    assert sorted(map(tuple, both.collect())) == [(1, 2), (2, 5_000_000_000)]


def test_decoded_changes_have_the_image_columns(spark, root):
    assert cdc.cdc_change_decode(spark, root).columns == [
        "position", "kind", "id", "customer_id", "amount", "status", "coupon", "source_table"]


def test_summary_counts_every_order_of_many_files(spark, root):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = orders.user_order_summary_table(spark, root).agg(F.sum("orders")).first()[0]
    finally:
        spark.conf.set(setting, "true")
    wanted = orders.read_table(spark, root, "shop_orders").select("order_id", "user_id").dropna().distinct().count()
    assert found == wanted
