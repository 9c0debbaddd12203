"""Tables that streams keep current: column-wise merging, and extremes under deletions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.joins import field_history
from eventide.plans import cdc, customers
from eventide.session import run_dir
from eventide.sources import sinks
from eventide.sources.merged_table import MergedTable, Stream, largest, latest, smallest, total
from eventide.sources.tables import read_table
from eventide.streaming.contributions import contributions, live_counts
from eventide.streaming.landing import land_by_arrival, landing_schema
from eventide.streaming.runner import run_available
from tests.compare import diff, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events (k, id, t, v), a third of them sent twice, null values among them."""
    rng = random.Random(3)
    rows = [(rng.choice("abc"), i, 1_700_000_000 + 40_000 * (i % 9), rng.choice([None, 1, 5, 7])) for i in range(60)]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "k string, id long, s long, v int").withColumn("t", F.timestamp_seconds("s"))


def table(spark) -> MergedTable:
    return MergedTable(spark, run_dir(spark, "test_merged"), "k", {
        "sums": Stream({"n": total(F.lit(1)), "v": total(F.col("v"))}, "id", "t"),
        "marks": Stream({"top": largest(F.col("v")), "low": smallest(F.col("v")), "last": latest(F.col("v"), F.col("t"))})})


def expected(rows: list) -> list:
    found = []
    for k in sorted({r[0] for r in rows}):
        own = {r[1]: r for r in rows if r[0] == k}.values()
        values = [r[3] for r in own if r[3] is not None]
        found.append((k, len(own), sum(values), max(values), min(values), max((r[2], r[3]) for r in own if r[3] is not None)[1]))
    return found


def test_replayed_and_reordered_batches_change_nothing(spark, events):
    rows, df = events
    batches = [df.where(F.pmod("id", F.lit(3)) == b) if b else df.where("id % 3 = 0 or id % 5 = 0") for b in range(3)]
    for order in ([0, 1, 2], [2, 0, 2, 1, 1]):
        merged = table(spark)
        for stream in ("marks", "sums"):
            for b in order:
                merged.write(stream, batches[b], b)
        assert sorted(map(tuple, merged.read().select("k", "n", "v", "top", "low", "last").collect())) == expected(rows)
        merged.compact("sums", 1)
        merged.write("sums", batches[2], 2)
        assert sorted(map(tuple, merged.read().select("k", "n", "v", "top", "low", "last").collect())) == expected(rows)


def test_a_key_of_one_stream_only(spark, events):
    merged = table(spark)
    merged.write("sums", events[1].limit(0), 0)
    merged.write("marks", events[1].where("v = 5 and k = 'a'").limit(1), 0)
    merged.write("sums", events[1].where("k = 'b' and v is null").limit(1), 1)
    rows = {r.k: r for r in merged.read().collect()}
    assert (rows["a"].n, rows["a"].top, rows["b"].n, rows["b"].v, rows["b"].top) == (0, 5, 1, 0, None)


def test_next_largest_takes_the_place_of_a_removed_one(spark):
    # Made-up changes of two rows: 9 is lowered to 2, then deleted; one change is replayed.
    rows = [(1, 1, "x", 9), (2, 2, "x", 5), (1, 3, "x", 2), (1, 1, "x", 9), (1, 4, None, None)]
    base = run_dir(spark, "test_extremes")
    for at, largest_value in enumerate([9, 9, 5, 5, 5]):
        spark.createDataFrame(rows[at:at + 1], "id long, position long, g string, v int").write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema("id long, position long, g string, v int").parquet(f"{base}/in")
        image = F.when(F.col("g").isNotNull(), F.struct("g", "v"))
        run_available(contributions(stream, "id", "position", image), f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
        live = live_counts(spark.read.parquet(f"{base}/out"), ["g", "v"])
        assert live.agg(F.max("v")).first()[0] == largest_value
    assert [tuple(r) for r in live.collect()] == [("x", 5, 1)]


def test_open_orders_kept_over_many_batches(spark, root):
    raw = read_table(spark, root, "order_cdc").withColumn("captured", F.timestamp_millis("ts_ms"))
    base = run_dir(spark, "test_open_orders")
    land = land_by_arrival(raw, f"{base}/landing.parquet", "captured")
    c = cdc.with_position(spark.readStream.schema(landing_schema(raw)).option("maxFilesPerTrigger", 40).parquet(land))
    image = F.when(F.col("op") != "d", F.col("after"))
    run_available(contributions(c.where("id is not null"), "id", "position", image), f"{base}/checkpoint", fmt="parquet",
                  path=f"{base}/signed")
    signed = spark.read.parquet(f"{base}/signed")
    assert signed.where("sign < 0").count() > 0
    assert diff(spark_rows(cdc.open_order_table(signed)), spark_rows(cdc.customer_open_orders(spark, root))) is None


def test_days_follow_changed_hours(spark):
    root, base = data_root("sf0.001"), run_dir(spark, "test_rollup")
    a, segments = read_table(spark, root, "user_actions"), field_history(
        read_table(spark, root, "accounts"), "user_id", "updated_at", ["segment"])
    hourly = customers.hourly_activity_table(spark, f"{base}/hourly")
    sink = customers.segment_rollup_sink(hourly, segments, f"{base}/daily")
    for batch_id, part in enumerate([1, 0, 2, 1]):  # the last batch repeats the first one's rows
        sink(a.where(F.pmod("action_id", F.lit(3)) == part), batch_id)
    found = sinks.read_upsert_table(spark, f"{base}/daily", ["day", "segment"])
    want = customers.segment_activity_rollup(spark, root)
    assert want.count() > 20 and diff(spark_rows(found), spark_rows(want)) is None
