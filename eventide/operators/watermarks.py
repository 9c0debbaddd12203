"""Replaying event-time watermarks over an arrival order.

A row's bounded-delay watermark is the largest event time among rows that
arrived before it (or up to and including it), minus a delay. Computing that
prefix maximum as one window over the whole table would put every row in a
single task. Instead rows are cut into arrival blocks: each block's maximum is
aggregated (one row per block, bounded by the time span, not the data), a
prefix maximum over that small block table gives everything before a block, and
a window partitioned by block finishes the prefix inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000


def replay_watermark(df: DataFrame, event_time: str, order: list[str], delay_us: int, inclusive: bool = False,
                     block_us: int = 60 * US, out: str = "watermark") -> DataFrame:
    """Add `out` = max(event_time of earlier rows) - delay, null when there are none.

    `order` is the arrival order; its first column must be a timestamp that
    orders the blocks. inclusive=True also counts the row itself.
    """
    first = order[0]
    d = df.withColumn("_blk", F.floor(F.unix_micros(F.col(first)) / F.lit(block_us)).cast("bigint"))
    blocks = d.groupBy("_blk").agg(F.max(F.unix_micros(F.col(event_time))).alias("_bmax"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(wb).alias("_before"))
    wi = Window.partitionBy("_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_within", F.max(F.unix_micros(F.col(event_time))).over(wi))
    d = d.join(blocks, "_blk", "left")
    m = F.greatest(F.col("_before"), F.col("_within"))
    return d.withColumn(out, F.timestamp_micros(m - F.lit(delay_us))).drop("_blk", "_before", "_within")


def replay_watermark_pair(df: DataFrame, event_time: str, order: list[str], delay_us: int,
                          block_us: int = 60 * US, before: str = "wm_before", after: str = "wm_after") -> DataFrame:
    """Both watermarks of each row in one pass: before it arrived and after it."""
    first = order[0]
    t = F.unix_micros(F.col(event_time))
    d = df.withColumn("_blk", F.floor(F.unix_micros(F.col(first)) / F.lit(block_us)).cast("bigint"))
    blocks = d.groupBy("_blk").agg(F.max(t).alias("_bmax"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", F.max("_bmax").over(wb).alias("_prior"))
    w = Window.partitionBy("_blk").orderBy(*order)
    d = d.withColumns({"_in_b": F.max(t).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                       "_in_a": F.max(t).over(w.rowsBetween(Window.unboundedPreceding, 0))})
    d = d.join(blocks, "_blk", "left")
    return d.withColumns({
        before: F.timestamp_micros(F.greatest("_prior", "_in_b") - F.lit(delay_us)),
        after: F.timestamp_micros(F.greatest("_prior", "_in_a") - F.lit(delay_us)),
    }).drop("_blk", "_prior", "_in_b", "_in_a")


def thresholds_passed(df: DataFrame, before: str, after: str, step_us: int, offset_us: int = 0,
                      lowest: Column | None = None, out: str = "threshold") -> DataFrame:
    """Explode each row into the step boundaries its watermark moved past.

    For boundaries B = k*step + offset, returns rows where before < B <= after.
    The first row (before null) passes every boundary from `lowest` (a
    timestamp, e.g. the earliest event time as a scalar subquery) up to its
    watermark. Every boundary is passed by exactly one row, so the result is
    bounded by the time span.
    """
    b = F.unix_micros(F.col(before))
    a = F.unix_micros(F.col(after))
    k_hi = F.floor((a - F.lit(offset_us)) / F.lit(step_us))
    k_first = (F.floor((F.unix_micros(lowest) - F.lit(offset_us)) / F.lit(step_us)) if lowest is not None
               else k_hi)
    k_lo = F.when(b.isNull(), F.least(k_first, k_hi)).otherwise(
        F.floor((b - F.lit(offset_us)) / F.lit(step_us)) + 1)
    moved = df.where(a.isNotNull() & (b.isNull() | (a > b)))
    return (moved.where(k_lo <= k_hi)
                 .withColumn("_k", F.explode(F.sequence(k_lo, k_hi)))
                 .withColumn(out, F.timestamp_micros(F.col("_k") * F.lit(step_us) + F.lit(offset_us)))
                 .drop("_k"))
