"""Jobs over commands sent to the order service (order_commands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import norm_lower
from eventide.operators.folds import pair_with_timeout, retracting_left_join, run_commands
from eventide.session import run_dir
from eventide.sources.sinks import write_upsert_table
from eventide.sources.tables import read_table

HOUR_US = 3_600_000_000
#: In the order in which an order passes through them.
ORDER_STATES = ["none", "PLACED", "PAID", "CANCELLED"]


def commands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_commands").withColumn("command", norm_lower("command"))


def event_sourced_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order commands through an idempotent state machine; the resulting event per command.

    The events are stored, and from them each order's current state as a keyed table.
    """
    base = run_dir(spark, "order_events")
    events = run_commands(commands(spark, root))
    events.write.parquet(f"{base}/events")
    stored = spark.read.schema(events.schema).parquet(f"{base}/events")
    write_upsert_table(current_states(stored), f"{base}/states", ["order_id"], batch_id=0)
    return stored


def current_states(events: DataFrame) -> DataFrame:
    """Each order's state after all its events: states only advance, so it is the furthest one."""
    states = F.array(*map(F.lit, ORDER_STATES))
    return events.groupBy("order_id").agg(F.max_by("state_after", F.array_position(states, F.col("state_after"))).alias("state"))


def place_pay_pairing(spark: SparkSession, root: str, timeout_us: int = 2 * HOUR_US) -> DataFrame:
    """One-to-one pairing of place and pay commands per order with a two-hour timeout."""
    c = commands(spark, root).dropDuplicates().where(F.col("command").isin("place", "pay"))
    base = run_dir(spark, "place_pay_pairs")
    # Matched pairs and timed-out commands land in separate outputs.
    pair_with_timeout(c, timeout_us).write.partitionBy("outcome").parquet(base)
    return spark.read.parquet(base).select("order_id", "place_request", "pay_request", "outcome")


def place_pay_retracting_join(spark: SparkSession, root: str, ttl_us: int = 24 * HOUR_US) -> DataFrame:
    """Left join of places with pays as a retracting changelog with one day of state."""
    c = commands(spark, root).dropDuplicates().where(F.col("command").isin("place", "pay"))
    return retracting_left_join(c, ttl_us)
