"""Streams that wait for the watermark give the batch jobs' rows; temporal joins equal a plain loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.functions import norm_lower
from eventide.operators.joins import as_of_join
from eventide.plans import actions
from eventide.session import run_dir
from eventide.sources.tables import read_table
from eventide.streaming.event_time import temporal_join_stream, timed_matches_stream
from eventide.streaming.runner import run_available
from tests.compare import diff, spark_rows
from tests.conftest import data_root

VERSIONS, FACTS = "k long, vt timestamp, price int", "id long, k long, t timestamp"


@pytest.fixture(scope="module")
def sides(spark):
    """Made-up versions and facts; key 1 holds most of both, key 9 has no version."""
    rng = random.Random(8)
    versions = {(rng.choice([1, 1, 1, 2]), rng.randrange(100_000)): i for i in range(150)}
    facts = [(i, rng.choice([1, 1, 1, 2, 9]), rng.randrange(100_000)) for i in range(400)]
    facts += [(500 + i, k, s) for i, (k, s) in enumerate(list(versions)[:20])]
    want = [(i, k, max(((vs, p) for (vk, vs), p in versions.items() if vk == k and vs <= s), default=(0, None))[1])
            for i, k, s in facts]
    frame = lambda rows, names, time: spark.createDataFrame(rows, names).withColumn(time, F.timestamp_seconds(time))
    return (frame([(k, s, p) for (k, s), p in versions.items()], "k long, vt long, price int", "vt"),
            frame(facts, "id long, k long, t long", "t"), sorted(want))


def test_busy_key_is_joined_in_spans(spark, sides):
    versions, facts, want = sides
    joined = as_of_join(facts, versions, ["k"], "t", "vt", ["price"])
    assert sorted(tuple(r) for r in joined.select("id", "k", "price").collect()) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = as_of_join(facts, versions, ["k"], "t", "vt", ["price"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(k" in line and "LEAST" in line.upper()]
    assert shuffles, plan


def batches(rows, path: str, parts: list, schema: str, spark):
    """Write the parts one by one and stream them in that order."""
    for part in parts:
        rows.where(part).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_facts_wait_for_late_versions(spark, sides):
    versions, facts, want = sides
    base, end = run_dir(spark, "test_temporal"), "timestamp '2030-01-01'"
    day = lambda c, low, high: f"unix_seconds({c}) >= {low} and unix_seconds({c}) < {high}"
    # Versions come two files later than facts of their time; a last row on each side lets all time pass.
    v = versions.unionByName(spark.sql(f"select 0L k, {end} vt, 0 price"))
    f = facts.unionByName(spark.sql(f"select -1L id, 0L k, {end} t"))
    fs = batches(f, f"{base}/facts", [day("t", 0, 30_000), day("t", 30_000, 60_000), day("t", 60_000, 10**5), f"t = {end}", "false"], FACTS, spark)
    vs = batches(v, f"{base}/versions", ["false", day("vt", 0, 30_000), day("vt", 30_000, 60_000), day("vt", 60_000, 10**5), f"vt = {end}"], VERSIONS, spark)
    run_available(temporal_join_stream(fs, vs, "k", "t", "vt", "18 hours"), f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
    found = spark.read.parquet(f"{base}/out").where("id >= 0")
    assert sorted(tuple(r) for r in found.select("id", "k", "version.price").collect()) == want


def action_stream(spark, base: str, root: str, where: str = "true"):
    """The actions in two parts, and a made-up row far in the future that lets all deadlines pass."""
    a = read_table(spark, root, "user_actions").select("action_id", "user_id", "product_id", norm_lower("action").alias("action"), "event_time")
    a = a.where("event_time is not null").where(where)
    last = spark.sql("select -1L action_id, 0L user_id, 0L product_id, 'view' action, timestamp '2030-01-01' event_time")
    schema = "action_id long, user_id long, product_id long, action string, event_time timestamp"
    return batches(a.unionByName(last), f"{base}/in", ["action_id >= 0 and action_id % 3 = 0", "action_id % 3 > 0", "action_id = -1"], schema, spark)


def test_funnel_times_out_with_the_watermark(spark):
    root, base = data_root("sf0.001"), run_dir(spark, "test_funnel")
    step = F.when(F.col("action") == "view", 0).when(F.col("action") == "add_to_cart", 1).when(F.col("action") == "purchase", 2)
    matches = timed_matches_stream(action_stream(spark, base, root, "product_id is not null"), ["user_id", "product_id"], "event_time", step,
                                   86_400_000_000, 3, "60 days", tie=F.col("action_id"))
    run_available(matches, f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
    found = spark.read.parquet(f"{base}/out").select(
        F.col("action_id").alias("view_id"), F.get("times", F.lit(0)).alias("cart_time"), F.get("times", F.lit(1)).alias("purchase_time"))
    want = actions.purchase_funnel_timeouts(spark, root).select(*found.columns)
    assert want.where("cart_time is not null").count() > 0
    assert diff(spark_rows(found.where("view_id >= 0")), spark_rows(want)) is None


def test_carts_are_abandoned_with_the_watermark(spark):
    root, base = data_root("sf0.001"), run_dir(spark, "test_carts")
    step = F.when(F.col("action") == "add_to_cart", 0).when(F.col("action") == "purchase", 1)
    matches = timed_matches_stream(action_stream(spark, base, root), ["user_id"], "event_time", step, 3_600_000_000, 2, "60 days")
    run_available(matches, f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
    found = spark.read.parquet(f"{base}/out").where(F.size("times") == 0).select("action_id")
    want = actions.abandoned_carts(spark, root).select("action_id")
    assert want.count() > 0 and diff(spark_rows(found), spark_rows(want)) is None
