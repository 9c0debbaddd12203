"""Event-time windows on streams: emitted once the watermark passes the window end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import norm_lower


def hourly_action_counts_stream(actions: DataFrame, delay: str = "2 days") -> DataFrame:
    """Streaming form of hourly action counts (append mode: one final row per window).

    Exact distinct counts are not available on streams; the set of users per
    window is kept in state and counted when the window closes.
    """
    a = (actions.where(F.col("event_time").isNotNull())
                .withWatermark("event_time", delay)
                .dropDuplicatesWithinWatermark(["action_id"])
                .withColumn("action", norm_lower("action")))
    g = a.groupBy(F.window("event_time", "1 hour").alias("w"), "action").agg(
        F.count(F.lit(1)).alias("events"), F.collect_set("user_id").alias("_users"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action",
                    "events", F.size("_users").cast("bigint").alias("users"))


def daily_currency_totals_stream(orders: DataFrame) -> DataFrame:
    """Continuously updated per-day, per-currency aggregate (update output mode)."""
    o = orders.withColumns({"day": F.to_date("event_time"), "currency": F.upper(F.trim("currency"))})
    return o.groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount_sum"),
        F.avg(F.col("amount").cast("double")).alias("amount_avg"), F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"))


def interval_join_stream(orders: DataFrame, payments: DataFrame, within: str = "10 minutes",
                         delay: str = "1 hour") -> DataFrame:
    """Stream-stream interval join; both watermarks bound the join state."""
    o = orders.withWatermark("ot", delay)
    p = payments.withWatermark("pt", delay)
    return o.join(p, F.expr(f"user_id = pu AND pt >= ot AND pt <= ot + INTERVAL {within}"))


def windows_with_lateness_stream(priced_orders: DataFrame, keys: list[str], size: str = "1 minute",
                                 delay: str = "30 seconds", lateness: str = "10 minutes") -> DataFrame:
    """Windowed revenue in update mode: a window is emitted when it changes, late
    orders within the allowed lateness re-emit it, and state is dropped once the
    watermark (delay + lateness behind) passes the window end."""
    o = priced_orders.withWatermark("event_time", f"{_seconds(delay) + _seconds(lateness)} seconds")
    g = o.groupBy(*keys, F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "units", "revenue")


def _seconds(text: str) -> int:
    n, unit = text.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def hourly_purchase_counts_stream(actions: DataFrame, delay: str = "2 days") -> DataFrame:
    """Purchases per (hour, product), emitted once per window when the watermark passes its end."""
    a = (actions.where(F.col("event_time").isNotNull())
                .withWatermark("event_time", delay)
                .dropDuplicatesWithinWatermark(["action_id"])
                .where((norm_lower("action") == "purchase") & F.col("product_id").isNotNull()))
    g = a.groupBy(F.window("event_time", "1 hour").alias("w"), "product_id").agg(F.count(F.lit(1)).alias("purchases"))
    return g.select(F.col("w.start").alias("window_start"), "product_id", "purchases")


def rank_closed_windows(sink, n: int = 3):
    """foreachBatch body ranking the windows a batch closes (append mode delivers each
    closed window complete, in one batch) and passing the top n to `sink`."""
    from pyspark.sql import Window

    def body(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window_start").orderBy(F.desc("purchases"), "product_id")
        top = batch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        sink(top.select("window_start", "rank", "product_id", "purchases"), batch_id)

    return body


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union of streams keeping duplicates; with the default watermark policy
    (spark.sql.streaming.multipleWatermarkPolicy=min) the slowest input sets the watermark."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def early_firing_counts_stream(orders: DataFrame, size: str = "1 hour", delay: str = "20 seconds") -> DataFrame:
    """Window counts in update mode: run with a trigger interval, each trigger emits
    the partial count of every changed window, and the last emission is final."""
    o = orders.withWatermark("event_time", delay)
    g = o.groupBy(F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("orders"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders")
