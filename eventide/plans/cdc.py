"""Change-data-capture jobs over the sharded orders table's change log (order_cdc)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import lsn_position, pack_row
from eventide.operators.changelog import IMAGE_FIELDS, decode_changes, materialize, retract_aggregate, with_position
from eventide.session import run_dir
from eventide.sources.evolving_table import EvolvingTable
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.contributions import contributions, live_counts
from eventide.streaming.runner import run_available


def _ms(ts: str) -> int:
    return int(dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes with their key and log position; a keyed replica has no row for a null key."""
    return with_position(read_table(spark, root, "order_cdc")).where(F.col("id").isNotNull())


def current_orders(chg: DataFrame) -> DataFrame:
    """The replicated table: per id the change with the largest position, deletes removed."""
    img = F.struct(*[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS if f != "id"])
    return materialize(chg, ["id"], "position", value=img)


def cdc_change_decode(spark: SparkSession, root: str) -> DataFrame:
    """Change envelopes as row kinds: +I, -U/+U pairs and -D."""
    fields = [f for f in IMAGE_FIELDS if f != "created_at"]
    return decode_changes(read_table(spark, root, "order_cdc"), fields)


def cdc_orders_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot plus change log applied into the keyed table of current rows."""
    cur = current_orders(changes(spark, root))
    return cur.select(*IMAGE_FIELDS)


def cdc_orders_as_of(spark: SparkSession, root: str, as_of: str = "2025-03-17 00:00:00") -> DataFrame:
    """The source orders table as it stood at a past instant."""
    chg = changes(spark, root).where(F.col("source.ts_ms") <= _ms(as_of))
    return current_orders(chg).select("id", "status", "amount", "created_at", "coupon")


def order_status_retract_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order count and amount per status, where updates and deletes retract earlier images."""
    chg = with_position(read_table(spark, root, "order_cdc"))
    adds = chg.where(F.col("op").isin("r", "c", "u")).select(F.col("after.status").alias("status"),
                                                             F.col("after.amount").alias("amount"),
                                                             F.lit(1).alias("sign"))
    subs = chg.where(F.col("op").isin("u", "d")).select(F.col("before.status").alias("status"),
                                                        F.col("before.amount").alias("amount"),
                                                        F.lit(-1).alias("sign"))
    agg = retract_aggregate(adds.unionByName(subs), ["status"], {"amount": F.col("amount")}, F.col("sign"))
    return agg.select("status", F.col("_n").cast("bigint").alias("orders"),
                      F.col("amount").cast("decimal(38,2)").alias("amount"))


def cdc_soft_delete_transform(spark: SparkSession, root: str, min_amount: int = 100) -> DataFrame:
    """Filtered replica keeping deletes as flags; an update leaving the filter counts as a delete."""
    chg = changes(spark, root)
    passes = (F.col("op") != "d") & F.coalesce(F.col("after.amount") >= min_amount, F.lit(False))
    g = chg.groupBy("id").agg(
        F.max_by(F.when(passes, F.col("after")), F.when(passes, F.col("position"))).alias("_p"),
        F.max_by(passes, F.col("position")).alias("_last_passes"))
    return g.where(F.col("_p").isNotNull()).select(
        "id", F.col("_p.status").alias("status"), F.col("_p.amount").alias("amount"),
        (~F.col("_last_passes")).alias("is_deleted"))


def route_target(table: str | F.Column) -> F.Column:
    """Routing rule: public.orders_NN shards merge into `orders`; others keep their table name."""
    t = F.col(table) if isinstance(table, str) else table
    return F.when(t.rlike(r"^public\.orders_[0-9]{2}$"), F.lit("orders")).otherwise(
        F.regexp_replace(t, r"^[^.]*\.", ""))


def cdc_shard_routing(spark: SparkSession, root: str) -> DataFrame:
    """Change events of shard tables routed into merged targets; each target's current rows."""
    chg = changes(spark, root).withColumn("target", route_target(F.col("source.table")))
    cur = materialize(chg, ["target", "id"], "position",
                      value=F.struct(F.col("source.table").alias("source_table"),
                                     F.col("after.status").alias("status"), F.col("after.amount").alias("amount")))
    # Each target has a folder of its own.
    path = run_dir(spark, "shard_routing")
    cur.repartition("target", F.pmod("id", F.lit(8))).write.partitionBy("target").parquet(path)
    return spark.read.schema(cur.schema).parquet(path).select("target", "id", "source_table", "status", "amount")


def cdc_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Replica kept running when the source gains a column: the coupon becomes a column when it first appears."""
    base = run_dir(spark, "evolving_orders")
    c = keyed_changes(stream_table(spark, root, "order_cdc"))
    image = F.when(F.col("op") != "d", F.struct("after.status", "after.amount", "after.coupon"))
    table = EvolvingTable(spark, f"{base}/orders", "status STRING, amount DECIMAL(10,2)")
    run_available(c.select("id", "position", "op", pack_row(image).alias("record")), f"{base}/checkpoint", table.sink("record"))
    rows = table.read("id BIGINT, position BIGINT, op STRING")
    if "coupon" not in rows.columns:
        rows = rows.withColumn("coupon", F.lit(None).cast("string"))
    return materialize(rows, ["id"], "position", value=F.struct("status", "amount", "coupon"))


def keyed_changes(stream: DataFrame) -> DataFrame:
    """Change events of a stream with their key and log position; events without either are left out."""
    return stream.withColumns({
        "id": F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id")),
        "position": lsn_position(F.col("source.lsn"))}).where(F.col("id").isNotNull() & F.col("position").isNotNull())


def incremental_changes_since(spark: SparkSession, root: str, after_day: str = "2025-03-23") -> DataFrame:
    """Only the orders changed in commits after a given day, with their latest image.

    The replica's change log is written with one commit per UTC day of the
    commit time; the read filters on that partition column, so older commits
    are pruned at file listing.
    """
    path = run_dir(spark, "order_commits")
    chg = changes(spark, root).withColumn(
        "commit_day", F.to_date(F.timestamp_millis(F.col("source.ts_ms"))))
    (chg.select("commit_day", "id", "position", "op", "after").write.partitionBy("commit_day").parquet(path))
    # Older commits are folded into a snapshot; current rows stay readable (read_log_current).
    from eventide.sources.sinks import expire_commits
    expire_commits(spark, path, "id", "position", "commit_day", after_day)
    log = spark.read.parquet(path).where(F.col("commit_day") > F.lit(after_day).cast("date"))
    last = log.groupBy("id").agg(F.max_by(F.struct("op", "after"), "position").alias("_l"))
    return last.select("id", F.col("_l.op").alias("last_op"), F.col("_l.after.status").alias("status"),
                       F.col("_l.after.amount").alias("amount"))


def upsert_log_read(spark: SparkSession, root: str) -> DataFrame:
    """Write the changes as a keyed upsert log of JSON values, then read it back: last value wins."""
    from eventide.sources.upsert_log import read_upsert_log, to_upsert_log
    chg = changes(spark, root)
    log = to_upsert_log(chg, key="id", value=F.when(F.col("op") != "d", F.col("after")), offset="position")
    path = run_dir(spark, "order_upsert_log")
    log.write.json(path)
    back = spark.read.schema("key BIGINT, value STRING, offset BIGINT").json(path)
    cur = read_upsert_log(back, "offset", "id BIGINT, status STRING, amount DECIMAL(10,2)")
    return cur.select("id", "status", "amount")


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Which status each source order had, from when to when."""
    c = changes(spark, root).where(F.col("position").isNotNull()).select(
        "id", "position", (F.col("op") == "d").alias("deleted"), F.col("after.status").alias("status"),
        F.timestamp_millis("source.ts_ms").alias("valid_from"))
    w = Window.partitionBy("id").orderBy("position")
    gone = F.coalesce(F.lag("deleted").over(w), F.lit(True))
    c = c.withColumn("opens", ~F.col("deleted") & (gone | ~F.col("status").eqNullSafe(F.lag("status").over(w))))
    edges = c.where(F.col("opens") | F.col("deleted")).withColumns({
        "valid_to": F.lead("valid_from").over(w), "is_current": F.lead("position").over(w).isNull(),
        "version": F.sum(F.col("opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")})
    return edges.where("opens").select("id", "version", "status", "valid_from", "valid_to", "is_current")


OPEN_STATUSES = ["pending", "paid"]


def open_order_table(signed: DataFrame) -> DataFrame:
    """Per customer: count, amount, largest amount and oldest creation time of the open orders."""
    live = live_counts(signed.where(F.col("status").isin(OPEN_STATUSES)), ["customer_id", "amount", "created_at"])
    return live.groupBy("customer_id").agg(
        F.sum("n").alias("open_orders"),
        F.coalesce(F.sum(F.col("amount") * F.col("n")), F.lit(0)).cast("decimal(38,2)").alias("open_amount"),
        F.max("amount").alias("largest_amount"), F.min("created_at").alias("oldest_order"))


def customer_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders per customer, kept current from the stream of change events."""
    base = run_dir(spark, "customer_open_orders")
    c = keyed_changes(stream_table(spark, root, "order_cdc"))
    image = F.when(F.col("op") != "d", F.struct(*[F.col(f"after.{f}").alias(f)
                                                  for f in ("customer_id", "amount", "status", "created_at")]))
    run_available(contributions(c, "id", "position", image), f"{base}/checkpoint", fmt="parquet", path=f"{base}/signed")
    return open_order_table(spark.read.parquet(f"{base}/signed"))
