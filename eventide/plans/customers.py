"""Jobs that bring several streams together per customer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import as_of_join, field_history
from eventide.session import run_dir
from eventide.sources.merged_table import MergedTable, Stream, largest, latest, total
from eventide.sources.sinks import read_upsert_table, write_upsert_table
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.runner import run_available


def customer_table(spark: SparkSession, path: str) -> MergedTable:
    """The customer table: what accounts, actions, orders and payments each tell of a user."""
    money = "decimal(38,2)"
    return MergedTable(spark, path, "user_id", {
        "accounts": Stream({"segment": latest(F.col("segment"), F.col("updated_at"))}),
        "user_actions": Stream({"actions": total(F.lit(1)), "last_seen": largest(F.col("event_time"))},
                               "action_id", "event_time"),
        "shop_orders": Stream({"orders": total(F.lit(1)), "spend": total(F.col("amount").cast(money), money),
                               "last_order": largest(F.col("event_time"))}, "order_id", "event_time"),
        "card_payments": Stream({"payments": total(F.lit(1)), "largest_payment": largest(F.col("amount"))},
                                "txn_id", "event_time"),
    })


def customer_360_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per user, merged column by column from four streams."""
    base = run_dir(spark, "customer_360")
    table = customer_table(spark, f"{base}/table")
    for name in table.streams:
        run_available(stream_table(spark, root, name), f"{base}/checkpoint-{name}", table.sink(name))
    return table.read().select("user_id", "segment", "actions", "last_seen", "orders", "spend", "last_order", "payments",
                               "largest_payment")


def hourly_activity_table(spark: SparkSession, path: str) -> MergedTable:
    """Actions and spend per user and hour."""
    money = "decimal(38,2)"
    return MergedTable(spark, path, ["user_id", "hour"], {"user_actions": Stream(
        {"events": total(F.lit(1)), "spend": total(F.col("amount").cast(money), money)}, "action_id", "event_time")})


def segment_days(hours: DataFrame, segments: DataFrame) -> DataFrame:
    """Activity per day and segment; each hour counts for the segment that the user had at its start."""
    known = as_of_join(hours, segments, ["user_id"], "hour", "updated_at", ["segment"], how="inner")
    return known.groupBy(F.to_date("hour").alias("day"), "segment").agg(
        F.sum("events").alias("total_events"), F.sum("spend").cast("decimal(38,2)").alias("total_spend"))


def segment_rollup_sink(hourly: MergedTable, segments: DataFrame, path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch body that keeps the hourly table, and from it the days whose hours a batch changed."""
    def body(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("event_time").isNotNull()).withColumn("hour", F.date_trunc("hour", "event_time"))
        hourly.write("user_actions", timed, batch_id)
        days = [r[0] for r in hourly.changed("user_actions", batch_id).select(F.to_date("hour")).distinct().collect()]
        if days:
            changed = hourly.read().where(F.to_date("hour").isin(days))
            write_upsert_table(segment_days(changed, segments), path, ["day", "segment"], batch_id)
    return body


def segment_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per customer segment, a table kept current from an hourly table per user."""
    base = run_dir(spark, "segment_rollup")
    segments = field_history(read_table(spark, root, "accounts"), "user_id", "updated_at", ["segment"])
    sink = segment_rollup_sink(hourly_activity_table(spark, f"{base}/hourly"), segments, f"{base}/daily")
    run_available(stream_table(spark, root, "user_actions"), f"{base}/checkpoint", sink)
    return read_upsert_table(spark, f"{base}/daily", ["day", "segment"])
