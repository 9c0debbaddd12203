"""Stateful streaming jobs: a durable keyed counter, inspecting its saved state,
and seeding a new job's state from an old one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir
from eventide.sources.tables import read_table
from eventide.streaming.landing import land_by_arrival, landing_schema
from eventide.streaming.runner import run_available, state_partitions
from eventide.streaming.state import running_counter_stream, running_counts


def _action_stream(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return (spark.readStream.schema(landing_schema(like)).parquet(path)
            .withWatermark("arrival_time", "2 days").dropDuplicatesWithinWatermark(["action_id"])
            .select("action_id", "user_id", "arrival_time"))


def counter_job(spark: SparkSession, landing: str, like: DataFrame, checkpoint: str, out: str,
                initial_state: DataFrame | None = None) -> None:
    """Run the keyed action counter over a landing folder until it has caught up."""
    s = running_counter_stream(_action_stream(spark, landing, like), "user_id", ["arrival_time", "action_id"],
                               "action_id", initial_state)
    run_available(s, checkpoint, fmt="parquet", path=out)


def state_inspection(spark: SparkSession, root: str) -> DataFrame:
    """Run the keyed counter over the action stream, stop it, and read its saved state.

    One row per user: the counter value kept in the state store, which equals
    the user's number of distinct actions.
    """
    a = read_table(spark, root, "user_actions")
    base = run_dir(spark, "action_counter")
    land = land_by_arrival(a, f"{base}/landing", "arrival_time")
    counter_job(spark, land, a, f"{base}/checkpoint", f"{base}/out")
    return running_counts(spark, f"{base}/checkpoint", "user_id")


def state_bootstrap_migration(spark: SparkSession, root: str, cutover: str = "2025-03-17 00:00:00") -> DataFrame:
    """Seed a new counter job from an old job's saved state, then continue on newer data.

    The old job counts actions that arrived before the cutover. Its state is read
    back, reshaped (adding the cutover as a column, as a schema change would) and
    given as initial state to a new job with its own checkpoint and a different
    number of state partitions. The new job's final state equals counting every
    action once.
    """
    a = read_table(spark, root, "user_actions")
    cut = F.lit(cutover).cast("timestamp")
    base = run_dir(spark, "counter_migration")
    old_land = land_by_arrival(a.where(F.col("arrival_time") < cut), f"{base}/old_landing", "arrival_time")
    new_land = land_by_arrival(a.where(F.col("arrival_time") >= cut), f"{base}/new_landing", "arrival_time")
    counter_job(spark, old_land, a, f"{base}/old_checkpoint", f"{base}/old_out")
    seed = running_counts(spark, f"{base}/old_checkpoint", "user_id").withColumn("migrated_at", cut)
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(1, state_partitions(spark) // 2)))
    try:
        counter_job(spark, new_land, a, f"{base}/new_checkpoint", f"{base}/new_out",
                    initial_state=seed.select("user_id", "count"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    return running_counts(spark, f"{base}/new_checkpoint", "user_id")


class SessionSummary:
    """Per user: closes a session after 30 minutes without actions (event-time timer)
    and reports its length, action count, most frequent action and last actions.

    Uses value state (session bounds), list state (recent actions) and map
    state (counts per action).
    """

    GAP_MS = 30 * 60 * 1000
    RECENT = 5

    @staticmethod
    def make():
        from pyspark.sql import types as T

        from eventide.streaming.keyed import KeyedFunction

        class _Fn(KeyedFunction):
            states = {
                "bounds": ("value", T.StructType([T.StructField("start", T.LongType()),
                                                   T.StructField("last", T.LongType())])),
                "recent": ("list", T.StructType([T.StructField("action", T.StringType())])),
                "counts": ("map", T.StructType([T.StructField("action", T.StringType())]),
                           T.StructType([T.StructField("n", T.LongType())])),
            }
            order = ["event_ms", "action_id"]

            def _close(self, key, ctx):
                b = ctx.value("bounds")
                if not b.exists():
                    return []
                start, last = b.get()
                counts = {k[0]: v[0] for k, v in ctx.value("counts").iterator()}
                recent = [r[0] for r in ctx.value("recent").get()]
                top = max(sorted(counts), key=lambda a: counts[a]) if counts else None
                for ts in ctx.timers():
                    ctx.delete_timer(ts)
                b.clear()
                ctx.value("recent").clear()
                ctx.value("counts").clear()
                return [{"user_id": key[0], "session_start_ms": start, "session_end_ms": last + SessionSummary.GAP_MS,
                         "actions": int(sum(counts.values())), "top_action": top, "recent": recent}]

            def process(self, key, row, ctx):
                out = []
                b = ctx.value("bounds")
                t = int(row["event_ms"])
                if b.exists() and t - b.get()[1] > SessionSummary.GAP_MS:
                    out.extend(self._close(key, ctx))
                if b.exists():
                    start, last = b.get()
                    ctx.delete_timer(last + SessionSummary.GAP_MS)
                    b.update((start, max(last, t)))
                else:
                    b.update((t, t))
                ctx.register_timer(b.get()[1] + SessionSummary.GAP_MS)
                rec = ctx.value("recent")
                items = [r[0] for r in rec.get()] + [row["action"]]
                rec.put([(a,) for a in items[-SessionSummary.RECENT:]])
                cm = ctx.value("counts")
                k = (row["action"],)
                cm.updateValue(k, ((cm.getValue(k)[0] if cm.containsKey(k) else 0) + 1,))
                return out

            def on_timer(self, key, ts_ms, ctx):
                return self._close(key, ctx)

        return _Fn


def keyed_process_function(spark: SparkSession, root: str) -> DataFrame:
    """User sessions from a general keyed process function with value, list and map state and timers.

    When all actions are processed, a marker three days after the last one follows.
    It lifts the watermark over all sessions, so none stays open; its own one is not reported.
    """
    from eventide.functions import norm_lower
    from eventide.streaming.keyed import keyed_process
    a = read_table(spark, root, "user_actions").where(F.col("event_time").isNotNull())
    end = a.agg((F.max("event_time") + F.expr("INTERVAL 3 DAYS")).alias("event_time"),
                F.min("user_id").alias("user_id")).where(F.col("event_time").isNotNull())
    base = run_dir(spark, "keyed_sessions")
    land = land_by_arrival(a, f"{base}/landing", "arrival_time")
    s = (spark.readStream.schema(landing_schema(a)).parquet(land)
         .withWatermark("event_time", "2 days").dropDuplicatesWithinWatermark(["action_id"])
         .select("user_id", "action_id", "event_time", norm_lower("action").alias("action"),
                 (F.unix_micros("event_time") / 1000).cast("bigint").alias("event_ms")))
    out = keyed_process(s, "user_id", SessionSummary.make(),
                        "user_id bigint, session_start_ms bigint, session_end_ms bigint, actions bigint, "
                        "top_action string, recent array<string>")
    path = f"{base}/sessions"
    run_available(out, f"{base}/checkpoint", fmt="parquet", path=path)
    end.withColumn("_arrived", F.lit("end")).write.mode("append").partitionBy("_arrived").parquet(land)
    run_available(out, f"{base}/checkpoint", fmt="parquet", path=path)
    r = spark.read.parquet(path)
    return r.select("user_id", F.timestamp_millis("session_start_ms").alias("session_start"),
                    F.timestamp_millis("session_end_ms").alias("session_end"), "actions", "top_action", "recent")
