"""Streaming forms equal their batch results; sinks are replay-safe."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from eventide.operators.matcher import match_recognize
from eventide.plans import actions, markets, operations
from eventide.session import run_dir
from eventide.sources import sinks
from eventide.sources.tables import read_table
from eventide.streaming.landing import land_by_arrival, landing_schema
from eventide.streaming.runner import run_available
from eventide.streaming.windows import hourly_action_counts_stream
from tests.compare import diff, spark_rows


def test_hourly_counts_stream_equals_batch(spark, root):
    a = read_table(spark, root, "user_actions")
    base = run_dir(spark, "test_stream_windows")
    land = land_by_arrival(a, f"{base}/landing", "arrival_time")
    schema = landing_schema(a)
    out, ck = f"{base}/out", f"{base}/ck"

    def run():
        s = spark.readStream.schema(schema).parquet(land)
        run_available(hourly_action_counts_stream(s), ck, fmt="parquet", path=out)

    run()
    # A far-future row, made up for the test, arrives later and closes every real window.
    closer = a.limit(1).withColumns({"action_id": F.lit(-1).cast("bigint"),
                                     "event_time": F.lit("2030-01-01 00:00:00").cast("timestamp"),
                                     "arrival_time": F.lit("2030-01-01 00:00:00").cast("timestamp")})
    (closer.withColumn("_arrived", F.lit("2030-01-01T00")).write.mode("append").partitionBy("_arrived")
           .parquet(land))
    run()
    got = spark.read.parquet(out).where(F.col("window_start") < "2030-01-01")
    want = actions.hourly_action_counts(spark, root)
    assert diff(spark_rows(got.select(*want.columns)), spark_rows(want)) is None


def test_upsert_table_replay_is_idempotent(spark, root):
    o = read_table(spark, root, "shop_orders").select("order_id", "user_id", "amount")
    path = run_dir(spark, "test_upsert")
    sinks.write_upsert_table(o, path, ["order_id"], 0)
    first = spark_rows(sinks.read_upsert_table(spark, path, ["order_id"]))
    sinks.write_upsert_table(o, path, ["order_id"], 0)
    sinks.write_upsert_table(o.limit(100), path, ["order_id"], 1)
    sinks.write_upsert_table(o.limit(100), path, ["order_id"], 1)
    assert diff(spark_rows(sinks.read_upsert_table(spark, path, ["order_id"])), first) is None
    assert len(first) == o.select("order_id").distinct().count()


def test_file_sink_restart_adds_nothing(spark, root):
    a = read_table(spark, root, "user_actions").select("action_id", "user_id", "arrival_time")
    base = run_dir(spark, "test_file_sink")
    land = land_by_arrival(a, f"{base}/landing", "arrival_time")
    s = spark.readStream.schema(landing_schema(a)).option("maxFilesPerTrigger", 50).parquet(land)
    for _ in range(2):
        run_available(s, f"{base}/ck", fmt="parquet", path=f"{base}/out")
    assert spark.read.parquet(f"{base}/out").count() == a.count()


def test_delivery_audit_fails_on_empty_input(spark):
    empty = spark.createDataFrame([], "id bigint, committed_at timestamp")
    with pytest.raises(Exception, match="no ids were delivered"):
        operations.audit_sequence(empty, "id").collect()


def test_delivery_audit_small_case(spark):
    # Made-up ids: 1..6 with 4 missing and 2 delivered twice.
    d = spark.createDataFrame([(i,) for i in [1, 2, 2, 3, 5, 6]], "id bigint")
    r = operations.audit_sequence(d, "id").collect()[0]
    assert (r.min_id, r.max_id, r.total_rows, r.distinct_ids, r.duplicated_ids, r.extra_deliveries,
            r.missing_ids, r.passed) == (1, 6, 6, 5, 1, 1, 1, False)


def test_general_matcher_equals_v_shapes(spark, root):
    a = spark_rows(markets.row_pattern_match_general(spark, root))
    b = spark_rows(markets.price_v_shapes(spark, root))
    assert diff(a, b) is None


def test_busy_symbol_is_matched_in_segments(spark, root):
    ticks = markets.v_shape_segments(markets.clean_ticks(spark, root), ends=True)
    longest = ticks.groupBy("symbol", "_seg").count().agg({"count": "max"}).first()[0]
    assert longest * 4 < ticks.groupBy("symbol").count().agg({"count": "max"}).first()[0]


def test_general_matcher_contiguity_examples(spark):
    from eventide.operators.matcher import one, one_or_more, times
    t0 = dt.datetime(2025, 1, 1)
    # Made-up prices: up, down three times, up. The fall starts at the second price: A B B B C.
    rows = [("s", t0 + dt.timedelta(minutes=i), p) for i, p in enumerate([61.0, 74.5, 70.0, 66.5, 58.0, 63.0])]
    df = spark.createDataFrame(rows, "k string, ts timestamp, price double")
    define = {"B": lambda r, m: r["price"] < m.prev()["price"],
              "C": lambda r, m: r["price"] > m.prev()["price"]}
    out = match_recognize(df, "k", ["ts"], [one("A"), one_or_more("B"), one("C")], define,
                          {"start": lambda m: m.first("A")["price"], "bottom": lambda m: m.last("B")["price"],
                           "end": lambda m: m.last("C")["price"]}, "start double, bottom double, end double",
                          max_rows=100).collect()
    assert [(r.start, r.bottom, r.end) for r in out] == [(74.5, 58.0, 63.0)]
    # Made-up door states: of five openings no three are adjacent.
    doors = [("s", t0 + dt.timedelta(seconds=i), x) for i, x in enumerate(["open", "shut", "open", "open", "shut", "open", "open"])]
    ldf = spark.createDataFrame(doors, "k string, ts timestamp, state string")
    none = match_recognize(ldf, "k", ["ts"], [times("E", 3)], {"E": lambda r, m: r["state"] == "open"},
                           {"n": lambda m: len(m.rows)}, "n int", max_rows=10).collect()
    assert none == []


def test_cdc_replica_stream_equals_batch_across_restart(spark, root):
    from eventide.plans import cdc
    from eventide.streaming.replicas import cdc_replica_sink, read_cdc_replica
    raw = read_table(spark, root, "order_cdc").withColumn("captured", F.timestamp_millis("ts_ms"))
    base = run_dir(spark, "test_cdc_stream")
    land = land_by_arrival(raw, f"{base}/landing", "captured")
    schema = landing_schema(raw)
    sink = cdc_replica_sink(spark, f"{base}/replica")
    for _ in range(2):
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 7).parquet(land).drop("captured", "_arrived")
        run_available(s, f"{base}/ck", sink)
    got = read_cdc_replica(spark, f"{base}/replica")
    want = cdc.cdc_orders_to_lake(spark, root)
    assert diff(spark_rows(got.select(*want.columns)), spark_rows(want)) is None


def test_dedup_stream_passes_each_order_once(spark, root):
    from eventide.plans import orders
    from eventide.streaming.enrichment import dedup_stream
    o = read_table(spark, root, "shop_orders")
    base = run_dir(spark, "test_dedup_stream")
    land = land_by_arrival(o, f"{base}/landing", "arrival_time")
    s = dedup_stream(spark.readStream.schema(landing_schema(o)).parquet(land), "order_id", "arrival_time")
    run_available(s.drop("_arrived"), f"{base}/ck", fmt="parquet", path=f"{base}/out")
    got = spark.read.parquet(f"{base}/out")
    want = orders.order_dedup_first_seen(spark, root)
    assert diff(spark_rows(got.select(*want.columns)), spark_rows(want)) is None


def test_order_entity_stream_equals_batch(spark, root):
    from eventide.plans import commands
    from eventide.streaming.keyed import OrderEntity, keyed_process
    c = commands.commands(spark, root)
    base = run_dir(spark, "test_order_entity")
    land = land_by_arrival(c, f"{base}/landing", "issued_at")
    s = (spark.readStream.schema(landing_schema(c)).parquet(land)
         .select("order_id", "request_id", "command", (F.unix_micros("issued_at") / 1000).alias("issued_ms")))
    out = keyed_process(s, "order_id", OrderEntity,
                        "order_id bigint, request_id string, command string, event string, state_after string",
                        time_mode="None")
    run_available(out, f"{base}/ck", fmt="parquet", path=f"{base}/out")
    got = spark.read.parquet(f"{base}/out")
    want = commands.event_sourced_orders(spark, root)
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_hourly_top_products_stream_equals_batch(spark, root):
    from eventide.streaming.windows import hourly_purchase_counts_stream, rank_closed_windows
    a = read_table(spark, root, "user_actions")
    base = run_dir(spark, "test_top_stream")
    land = land_by_arrival(a, f"{base}/landing", "arrival_time")

    def sink(df, batch_id):
        sinks.write_upsert_table(df, f"{base}/top", ["window_start", "rank"], batch_id)

    def run():
        s = spark.readStream.schema(landing_schema(a)).parquet(land)
        run_available(hourly_purchase_counts_stream(s), f"{base}/ck", rank_closed_windows(sink))

    run()
    # A far-future purchase, made up for the test, closes every real window.
    closer = a.where("lower(trim(action)) = 'purchase' AND product_id IS NOT NULL").limit(1).withColumns(
        {"action_id": F.lit(-1).cast("bigint"), "event_time": F.lit("2030-01-01 00:00:00").cast("timestamp"),
         "arrival_time": F.lit("2030-01-01 00:00:00").cast("timestamp")})
    closer.withColumn("_arrived", F.lit("2030-01-01T00")).write.mode("append").partitionBy("_arrived").parquet(land)
    run()
    got = sinks.read_upsert_table(spark, f"{base}/top", ["window_start", "rank"]).where(
        F.col("window_start") < "2030-01-01")
    want = actions.hourly_top_products(spark, root)
    assert diff(spark_rows(got.select(*want.columns)), spark_rows(want)) is None


def test_interval_join_stream_equals_batch(spark, root):
    from eventide.plans import orders
    from eventide.streaming.windows import interval_join_stream
    o = read_table(spark, root, "shop_orders")
    p = read_table(spark, root, "card_payments")
    base = run_dir(spark, "test_interval_stream")
    lo = land_by_arrival(o, f"{base}/orders", "arrival_time")
    lp = land_by_arrival(p.withColumn("arrival_time", F.col("event_time")), f"{base}/payments", "arrival_time")
    os_ = (spark.readStream.schema(landing_schema(o)).parquet(lo).dropDuplicates(["order_id"])
           .select("order_id", "user_id", F.col("event_time").alias("ot")))
    ps = (spark.readStream.schema(landing_schema(p.withColumn("arrival_time", F.col("event_time")))).parquet(lp)
          .dropDuplicates(["txn_id"]).select("txn_id", F.col("user_id").alias("pu"), F.col("event_time").alias("pt")))
    j = interval_join_stream(os_, ps).select(
        "order_id", "txn_id", "user_id",
        ((F.unix_micros("pt") - F.unix_micros("ot")) / 1e6).alias("seconds_after"))
    run_available(j, f"{base}/ck", fmt="parquet", path=f"{base}/out")
    got = spark.read.parquet(f"{base}/out")
    want = orders.payment_order_interval_join(spark, root)
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_expired_commits_keep_current_rows(spark, root):
    from eventide.operators.changelog import with_position
    from eventide.plans import cdc
    chg = with_position(read_table(spark, root, "order_cdc")).where(F.col("id").isNotNull()).withColumn(
        "commit_day", F.to_date(F.timestamp_millis(F.col("source.ts_ms"))))
    log = run_dir(spark, "test_expire")
    chg.select("commit_day", "id", "position", "op", "after").write.partitionBy("commit_day").parquet(log)
    before = spark_rows(sinks.read_log_current(spark, log, "id", "position", "commit_day").select("id", "after"))
    sinks.expire_commits(spark, log, "id", "position", "commit_day", "2025-03-20")
    cur = sinks.read_log_current(spark, log, "id", "position", "commit_day")
    assert diff(spark_rows(cur.select("id", "after")), before) is None
    want = cdc.cdc_orders_to_lake(spark, root)
    got = cur.select("id", *[F.col(f"after.{c}").alias(c) for c in want.columns if c != "id"])
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_rules_reloaded_each_batch_without_restart(spark, root):
    from eventide.operators.rules import apply_rules
    from eventide.streaming.enrichment import enrich_each_batch
    o = read_table(spark, root, "shop_orders").dropDuplicates(["order_id"])
    rules = read_table(spark, root, "alert_rules")
    base = run_dir(spark, "test_rule_reload")
    cut = F.lit("2025-03-17 00:00:00").cast("timestamp")
    land = f"{base}/orders"
    rules_path = f"{base}/rules"
    first_ids = sorted(r.rule_id for r in rules.select("rule_id").distinct().collect())[:3]
    rules.where(F.col("rule_id").isin(first_ids)).write.parquet(rules_path)
    land_by_arrival(o.where(F.col("arrival_time") < cut), land, "arrival_time")
    schema = landing_schema(o)

    def sink(df, batch_id):
        sinks.write_upsert_table(df, f"{base}/alerts", ["order_id", "rule_id"], batch_id)

    def run():
        s = spark.readStream.schema(schema).parquet(land).drop("_arrived")
        q = enrich_each_batch(s, lambda: spark.read.parquet(rules_path), apply_rules, sink)
        q.option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).start().awaitTermination()

    run()
    # The rule table gains the other rules while the stream's checkpoint is kept.
    rules.where(~F.col("rule_id").isin(first_ids)).write.mode("append").parquet(rules_path)
    late = o.where(F.col("arrival_time") >= cut).withColumn(
        "_arrived", F.date_format(F.date_trunc("day", "arrival_time"), "yyyy-MM-dd'T'HH"))
    late.write.mode("append").partitionBy("_arrived").parquet(land)
    run()
    got = sinks.read_upsert_table(spark, f"{base}/alerts", ["order_id", "rule_id"])
    early = apply_rules(o.where(F.col("arrival_time") < cut), rules.where(F.col("rule_id").isin(first_ids)))
    later = apply_rules(o.where(F.col("arrival_time") >= cut), rules)
    want = early.unionByName(later)
    assert diff(spark_rows(got.select(*want.columns)), spark_rows(want)) is None


def test_matcher_all_rows_skip_and_reluctant(spark):
    from eventide.operators.matcher import match_recognize, one, one_or_more
    t0 = dt.datetime(2025, 1, 1)
    # Made-up events, with relaxed steps written as explicit patterns.
    ev = ["C", "A", "C", "B", "A", "A", "C", "B"]
    df = spark.createDataFrame([("u", t0 + dt.timedelta(seconds=i), e, i) for i, e in enumerate(ev)],
                               "k string, ts timestamp, e string, i int")
    define = {"A": lambda r, m: r["e"] == "A", "B": lambda r, m: r["e"] == "B", "Y": lambda r, m: r["e"] != "B"}
    pat = [one("A"), one_or_more("Y", greedy=False), one("B")]
    rows = match_recognize(df, "k", ["ts"], pat, define, {}, "", max_rows=10, rows_per_match="all").collect()
    # Reluctant Y stops at the first B, and takes the A within the second match.
    assert [(r.match_number, r.i, r.classifier) for r in rows] == [
        (1, 1, "A"), (1, 2, "Y"), (1, 3, "B"), (2, 4, "A"), (2, 5, "Y"), (2, 6, "Y"), (2, 7, "B")]
    nxt = match_recognize(df, "k", ["ts"], pat, define, {"start": lambda m: m.rows[0]["i"],
                                                          "end": lambda m: m.rows[-1]["i"]},
                          "start int, end int", skip="next_row", max_rows=10).collect()
    assert sorted((r.start, r.end) for r in nxt) == [(1, 3), (4, 7), (5, 7)]


def test_compaction_keeps_rows_in_fewer_files(spark, root):
    a = read_table(spark, root, "user_actions").select("action_id", "user_id", "arrival_time")
    table = run_dir(spark, "test_compact")
    first = sinks.create_pointer_table(spark, a, table, files=40, by=["arrival_time"])
    new = sinks.compact(spark, table, 2)
    assert sinks.count_files(spark, new) < sinks.count_files(spark, first)
    assert sinks.current_location(spark, table) == new
    assert diff(spark_rows(spark.read.parquet(new)), spark_rows(a)) is None


def test_partition_commit_markers(spark, root):
    import os
    from eventide.plans import sinks as sink_jobs
    from eventide.session import shared_dir
    report = sink_jobs.hourly_partition_commit(spark, root)
    committed = {r.h for r in report.where("committed").select(
        F.date_format("partition_start", "yyyy-MM-dd'T'HH").alias("h")).collect()}
    base = max(glob.glob(os.path.join(shared_dir(spark), "hourly_partition_commit-*")), key=os.path.getmtime)
    marked = {os.path.basename(os.path.dirname(p)).split("=", 1)[1]
              for p in glob.glob(os.path.join(base, "actions", "hour=*", "_SUCCESS"))}
    assert committed and marked == committed


def test_keyed_function_sessions_agree_with_batch_sessions(spark, root):
    from eventide.plans import state
    got = state.keyed_process_function(spark, root)
    want = actions.user_sessions(spark, root)
    g, w = got.toPandas(), want.toPandas()
    assert (g["actions"] >= 1).all() and (g["session_end"] > g["session_start"]).all()
    # The keyed function keeps event times in milliseconds.
    for df in (g, w):
        for c in ("session_start", "session_end"):
            df[c] = df[c].dt.floor("ms")
    # Every session the keyed function closed is one of the batch sessions.
    key = ["user_id", "session_start", "session_end", "actions"]
    merged = g[key].merge(w[key], on=key, how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert len(g) == len(w)


def test_busy_arrival_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).withColumn("at", F.timestamp_seconds(F.lit(1_700_006_400) + F.col("id")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        land_by_arrival(rows, str(tmp_path / "landing"), "at")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(str(tmp_path / "landing" / "*" / "*.parquet"))) >= 8
    assert spark.read.parquet(str(tmp_path / "landing")).count() == 20_000
