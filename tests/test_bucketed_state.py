"""Stateful streams that keep many keys in one bucket of state, over two batches of made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.state import counter_job
from eventide.session import run_dir
from eventide.streaming.contributions import contributions, live_counts
from eventide.streaming.keyed import KeyedFunction, keyed_process
from eventide.streaming.landing import land_by_arrival
from eventide.streaming.runner import run_available, state_partitions
from eventide.streaming.state import running_counter_stream, running_counts, state_metadata

KEYS = 3_000


def run_batches(spark, name, batches, job):
    """Run `job` over each batch in turn; returns its folder and the number of entries in its keyed state."""
    base = run_dir(spark, name)
    for rows in batches:
        rows.write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(rows.schema).parquet(f"{base}/in")
        query = run_available(job(stream), f"{base}/checkpoint", fmt="parquet", path=f"{base}/out")
    return base, query.lastProgress["stateOperators"][0]["numRowsTotal"]


def actions(spark, first, n=2 * KEYS):
    return spark.range(first, first + n).select(F.col("id").alias("at"), (F.col("id") % KEYS).alias("user"))


class Numbered(KeyedFunction):
    """Tells each row's place among those of its key."""

    order = ["at"]
    states = {"seen": ("value", T.StructType([T.StructField("n", T.LongType())]))}

    def process(self, key, row, ctx):
        seen = ctx.value("seen")
        seen.update((seen.get()[0] + 1 if seen.exists() else 1,))
        return [{"user": key[0], "at": row["at"], "n": seen.get()[0]}]


def test_keyed_function_handles_many_keys_in_one_call(spark):
    base, entries = run_batches(spark, "numbered", [actions(spark, 0), actions(spark, 2 * KEYS)], lambda s: keyed_process(
        s, "user", Numbered, "user long, at long, n long", "None"))
    assert entries <= 512
    assert {tuple(r) for r in spark.read.parquet(f"{base}/out").select("user", "at", "n").collect()} == {
        (at % KEYS, at, at // KEYS + 1) for at in range(4 * KEYS)}


def test_counters_go_on_from_seeded_ones(spark):
    seed = spark.range(KEYS + 5).select(F.col("id").alias("user"), F.lit(10).cast("long").alias("count"))
    base, entries = run_batches(spark, "seeded", [actions(spark, 0)], lambda s: running_counter_stream(
        s, "user", ["at"], "at", seed))
    assert entries <= 512
    assert {tuple(r) for r in running_counts(spark, f"{base}/checkpoint", "user").collect()} == {
        (user, 12 if user < KEYS else 10) for user in range(KEYS + 5)}
    assert {(r.at, r.running_count) for r in spark.read.parquet(f"{base}/out").collect()} == {
        (at, 11 + at // KEYS) for at in range(2 * KEYS)}


def test_changed_rows_of_many_keys_are_taken_back(spark):
    image = F.when(F.col("user") % 3 != 0, F.struct((F.col("at") % 2).alias("kind")))
    changes = lambda s: contributions(s.withColumn("position", F.col("at")), "user", "position", image)
    base, entries = run_batches(spark, "taken_back", [actions(spark, 0, KEYS), actions(spark, KEYS + 0, KEYS)], changes)
    assert entries <= 512
    live = {r.kind: r.n for r in live_counts(spark.read.parquet(f"{base}/out"), ["kind"]).collect()}
    assert live == {0: KEYS // 3, 1: KEYS // 3}


def test_saved_counters_have_one_row_per_key(spark):
    base, entries = run_batches(spark, "counted", [actions(spark, 0), actions(spark, 2 * KEYS, 7)],
                                lambda s: running_counter_stream(s, "user", ["at"], "at"))
    assert entries <= 512
    assert sorted(map(tuple, running_counts(spark, f"{base}/checkpoint", "user").collect())) == [
        (user, 3 if user < 7 else 2) for user in range(KEYS)]


@pytest.fixture
def many_partitions(spark):
    """A session set up for large batch shuffles."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "120")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_contributions_keep_few_partitions_of_state(spark, many_partitions):
    image = F.struct((F.col("at") % 2).alias("kind"))
    base, _ = run_batches(spark, "few_stores", [actions(spark, 0, KEYS)], lambda s: contributions(
        s.withColumn("position", F.col("at")), "user", "position", image))
    assert {r.numPartitions for r in state_metadata(spark, f"{base}/checkpoint").collect()} == {state_partitions(spark)}
    assert state_partitions(spark) < 120 and spark.conf.get("spark.sql.shuffle.partitions") == "120"
    assert {r.kind: r.n for r in live_counts(spark.read.parquet(f"{base}/out"), ["kind"]).collect()} == {
        0: KEYS // 2, 1: KEYS // 2}


def test_counter_job_saves_few_partitions_of_state(spark, many_partitions):
    arrived = F.timestamp_seconds(F.col("at") + 1_700_000_000)
    rows = actions(spark, 0).select(F.col("at").alias("action_id"), F.col("user").alias("user_id"), arrived.alias("arrival_time"))
    base = run_dir(spark, "few_counters")
    counter_job(spark, land_by_arrival(rows, f"{base}/in", "arrival_time"), rows, f"{base}/checkpoint", f"{base}/out")
    stores = state_metadata(spark, f"{base}/checkpoint").collect()
    assert len(stores) > 1 and {r.numPartitions for r in stores} == {state_partitions(spark)}
    assert {tuple(r) for r in running_counts(spark, f"{base}/checkpoint", "user_id").collect()} == {(u, 2) for u in range(KEYS)}
